"""Test that value counting scales by adding tasks rather than increasing task size."""

import pytest

from starloom.operators import counting, discovery, profiling
from tests.support.answers import row_multiset, final_plan
from tests.support.frames import create_dataframe


@pytest.mark.parametrize("anchor", [(), ("a",)])
def test_key_discovery_scales_partition_count_with_number_of_values(
    spark, monkeypatch, anchor
):
    monkeypatch.setattr(counting, "VALUES_PER_TASK", 100)
    df = spark.range(1000).selectExpr("id % 500 AS a", "id AS b", "id % 2 AS c")
    duplicates_df = discovery._shared_values(df, [("a", "b"), ("a", "c")], anchor)
    assert ", 20), REPARTITION_BY_NUM" in final_plan(duplicates_df)
    assert row_multiset(duplicates_df["key_columns", "a", "size"]) == row_multiset(
        ["a,c", a, 2] for a in range(500)
    )


@pytest.mark.parametrize("value", ["x", "string(x)", "array(x)"])
def test_merged_partial_counts_match_group_by_count(spark, monkeypatch, value):
    monkeypatch.setattr(counting, "_BYTES_PER_TALLY", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [[x] for x in [None, 0.0, -0.0, float("nan"), 1.5] * 6]
    values_df = (
        create_dataframe(session, "x double", rows)
        .coalesce(1)
        .selectExpr(f"{value} AS x")
    )
    counts_df = counting.value_counts(values_df, len(rows), "count")
    select_exprs = ["string(x)", "count"]
    assert row_multiset(counts_df.selectExpr(select_exprs)) == row_multiset(
        values_df.groupBy("x").count().selectExpr(select_exprs)
    )


def test_column_profile_scales_partition_count_with_number_of_values(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "VALUES_PER_TASK", 100)
    df = spark.range(1000).selectExpr("id AS a", "if(id < 900, 'hot', NULL) AS b")
    profile_df = profiling.column_profile({"t": df})
    assert ", 20), REPARTITION_BY_NUM" in final_plan(profile_df)
    stats_df = profile_df[
        "column_name", "null_rows", "distinct_values", "top_value", "top_rows"
    ]
    assert row_multiset(stats_df) == row_multiset(
        [["a", 0, 1000, "0", 1], ["b", 100, 1, "hot", 900]]
    )
