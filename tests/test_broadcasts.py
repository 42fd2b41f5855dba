"""Test that small file size estimates never cause unbounded data to be collected on the driver."""

import pytest
from pyspark.sql import DataFrameWriter

from starloom.operators import joins
from starloom.operators.star import Star
from starloom.queries.catalog import all_queries
from starloom.specs.retail import DIMENSIONS, FACTS, KEYS, RETAIL
from starloom.storage.scratch import materialize
from tests.support.answers import row_multiset, final_plan
from tests.support.frames import create_dataframe

QUERIES = [
    "cohort_retention",
    "constrained_append",
    "constrained_update",
    "customer_clusters",
    "customer_order_gaps",
    "customer_range_lookup",
    "customer_summary",
    "customer_upsert",
    "fact_recluster",
    "layout_report",
    "load_reconciliation",
    "master_key_merge",
    "product_pairs",
    "product_recommendations",
    "quarantine_replay",
    "repeat_purchase_model",
    "revenue_rollup",
    "similar_customer_names",
    "size_report",
    "star_archive",
    "star_prepare",
    "star_sample",
    "top_products_by_province",
    "version_cleanup",
]


def count_auto_broadcast_joins(df):
    """Count the broadcast joins that Spark plans without a hint, before execution."""
    execution = df._jdf.queryExecution()
    hint_count = execution.optimizedPlan().toString().count("strategy=broadcast")
    return execution.sparkPlan().toString().count("BroadcastHashJoin") - hint_count


@pytest.mark.parametrize("query", QUERIES)
def test_query_does_not_broadcast_based_on_estimated_size(
    spark, folders, monkeypatch, query
):
    join_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        join_counts.append(count_auto_broadcast_joins(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = all_queries()[query](spark, str(folders["awkward"]))
    assert max([*join_counts, count_auto_broadcast_joins(result_df)]) <= 0


@pytest.mark.parametrize(("length", "broadcast"), [(50, True), (20_000, False)])
def test_adaptive_join_broadcasts_by_runtime_size_not_compressed_size(
    spark, length, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    df = materialize(session.range(0, length, 1, 1).selectExpr("int(id) AS k"))
    joined_df = joins.adaptive_lookup_join(df, df.selectExpr("k", "-k AS v"), "k")
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == broadcast
    assert row_multiset(joined_df) == row_multiset([k, -k] for k in range(length))


@pytest.mark.parametrize(
    ("key_type", "bits"), [("smallint", 15), ("int", 31), ("bigint", 63)]
)
def test_bitmap_lookup_distinguishes_true_false_and_missing_keys(spark, key_type, bits):
    flags = {
        -(2**bits): True,
        -64: False,
        -1: True,
        0: True,
        63: False,
        2**bits - 1: True,
    }
    keys = [*flags, None, -65, -63, 0, 1, 62, 64, 127, 2**bits - 2]
    df = create_dataframe(spark, f"k {key_type}", [[key] for key in keys])
    result_df = joins.bitmap_lookup(
        df, create_dataframe(spark, f"k {key_type}, flag boolean", flags.items())
    )
    assert row_multiset(result_df) == row_multiset(
        [key, flags.get(key)] for key in keys
    )


@pytest.mark.parametrize("bound", [2, 3])
def test_fact_filtering_is_consistent_across_bitmap_threshold(
    spread_spark, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    dimension_keys = [[0], [1], [2], [2], [700], [None]]
    tables = {
        t.name: create_dataframe(spread_spark, f"{t.key_column} int", dimension_keys)
        for t in DIMENSIONS
    }
    valid_rows = [[0, 1, 700, 0], [0, 1, 700, 0], [1, 1, 1, 1]]
    invalid_rows = [[2, 1, 1, 1], [1, None, 1, 1], [1, 1, 3, 1], [1, 1, 1, 64]]
    tables[FACTS.name] = create_dataframe(
        spread_spark, ", ".join(f"{key} int" for key in KEYS), valid_rows + invalid_rows
    )
    facts_df = Star(RETAIL, tables, enforced=False).facts()
    assert ("Broadcast" in final_plan(facts_df)) == (bound == 3)
    assert row_multiset(facts_df) == row_multiset(valid_rows)
