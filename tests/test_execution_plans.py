"""Test the execution plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.keys import to_key
from starloom.operators import constraints, discovery, joins, sketches
from starloom.operators.cleaning import cast_to_schema
from starloom.operators.frames import filter_without_pushdown
from starloom.operators.joins import prefilter_by_keys, lookup_join
from starloom.operators.ordering import top_per_group
from starloom.operators.screening import validate_table
from starloom.operators.star import Star
from starloom.sources.tables import read_table, read_tables
from starloom.specs.retail import DIMENSIONS, FACTS, ORDERS, RETAIL
from starloom.storage.scratch import Scratch, materialize
from tests.support.answers import row_multiset, final_plan
from tests.support.frames import create_dataframe


@pytest.fixture
def skew_spark(spark):
    """Return a session with the AQE skewed-partition threshold lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.mark.parametrize("key_type", ["int", "string"])
@pytest.mark.parametrize("stored_keys", [False, True])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    skew_spark, key_type, stored_keys
):
    skewed_df = skew_spark.range(0, 60_000, 1, 8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 1, id % 1000)) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = (
        skew_spark.range(1000).groupBy(col("id").cast(key_type).alias("k")).count()
    )
    joined_df = lookup_join(skewed_df, lookup_df, "k", stored_keys=stored_keys)
    joined_df = joined_df.groupBy("k").agg(F.max("payload"), F.sum("count").alias("n"))
    assert "skew=true" in final_plan(joined_df)
    assert sum(row.n for row in joined_df.collect()) == 60_000


def count_id_cleaning_operators(plan, column):
    """Count the plan operators that convert a raw ID column to a key."""
    return sum(f"regexp_replace({column}" in line for line in plan.splitlines())


def test_cast_to_schema_uses_one_scan_without_shuffle_or_python_udfs(spark, folders):
    raw_df = read_table(spark, str(folders["sf0.001"]), ORDERS.name)
    plan = final_plan(cast_to_schema(raw_df, ORDERS).select("ord_id", "order_date"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<ord_id:string,order_date:string>" in plan


def test_raw_star_cleans_each_id_once_and_prunes_unused_columns(spark, folders):
    raw_tables = read_tables(spark, str(folders["sf0.001"]), RETAIL.table_names)
    plan = final_plan(Star.from_raw(raw_tables, RETAIL).facts("order_date"))
    assert count_id_cleaning_operators(plan, "cust_id") == 2
    assert "order_note" not in plan and "email" not in plan


def test_wide_dimension_rows_are_shuffled_once(spread_spark, folders, monkeypatch):
    raw_tables = read_tables(spread_spark, str(folders["sf0.001"]), RETAIL.table_names)
    wide_df = Star.from_raw(raw_tables, RETAIL).wide()
    plan = final_plan(wide_df)
    assert plan.count("FileScan") == len(RETAIL.tables)
    assert plan.count("Exchange hashpartitioning") == 2 * len(DIMENSIONS)

    monkeypatch.setattr(constraints, "MAX_BROADCAST_BAD_KEYS", 0)
    no_broadcast_df = Star.from_raw(raw_tables, RETAIL).wide()
    assert "Broadcast" not in final_plan(no_broadcast_df) and row_multiset(
        no_broadcast_df
    ) == row_multiset(wide_df)


def test_key_filter_on_stored_star_is_pushed_down_to_both_scans(spread_spark):
    keys_df = spread_spark.range(200).selectExpr(
        *[f"int(id) AS {t.key_column}" for t in DIMENSIONS]
    )
    dimensions = {
        t.name: keys_df.selectExpr(t.key_column, f"0 AS of_{t.name}")
        for t in DIMENSIONS
    }
    stored_tables = {
        name: materialize(df)
        for name, df in {**dimensions, FACTS.name: keys_df}.items()
    }
    plan = final_plan(
        Star(RETAIL, stored_tables).wide().filter("cust_id BETWEEN 20 AND 99")
    )
    assert plan.count("GreaterThanOrEqual(cust_id,20)") == 2


def test_quarantine_reads_use_partition_pruning(spark, folders):
    raw_df = read_table(spark, str(folders["sf0.001"]), ORDERS.name)
    with Scratch(spark) as scratch:
        staged = validate_table(raw_df, ORDERS, {}).staged(scratch)
        for df in (staged.rejected(), staged.flawed()):
            assert re.search(r"PartitionFilters: \[[^]]*_flawed", final_plan(df))


def test_candidate_key_search_groups_only_potential_duplicates(spark, monkeypatch):
    row_counts = {}
    original_shared_values = discovery._shared_values

    def spy_shared_values(df, subsets, anchor):
        row_counts.update(dict.fromkeys(map("".join, subsets), df.count()))
        return original_shared_values(df, subsets, anchor)

    monkeypatch.setattr(discovery, "_shared_values", spy_shared_values)
    df = spark.range(1000).selectExpr("id % 7 AS a", "id % 995 AS b", "id % 2 AS c")
    keys_df = (
        discovery.profile_candidate_keys(df, "abc")
        .filter("is_key")
        .select("key_columns")
    )
    assert row_multiset(keys_df) == row_multiset([["a,b"], ["b,c"], ["a,b,c"]])
    assert row_counts == {
        "a": 1000,
        "b": 1000,
        "c": 1000,
        "ac": 1000,
        "ab": 10,
        "bc": 10,
        "abc": 0,
    }


def test_fact_validation_codegen_cleans_each_id_once_and_fits_jit_limit(
    spark, folders, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    raw_df = read_table(session, str(folders["sf0.001"]), FACTS.name)
    parent_keys_df = session.range(10).selectExpr("int(id)", "id > 0")
    validate_table(
        raw_df, FACTS, {table.name: parent_keys_df for table in DIMENSIONS}
    ).rows.explain("codegen")
    generated_code = capsys.readouterr().out
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000

    id_fields = [field for field in FACTS.fields if field.id_rule]
    raw_df.select(
        [to_key(raw_df[field.name], field.id_rule) for field in id_fields]
    ).explain("codegen")
    baseline_code = capsys.readouterr().out
    assert (
        generated_code.count("appendReplacement")
        == baseline_code.count("appendReplacement")
        > 0
    )


def test_filter_without_pushdown_does_not_recompute_expensive_column(spark, folders):
    df = cast_to_schema(read_table(spark, str(folders["sf0.001"]), FACTS.name), FACTS)
    assert (
        count_id_cleaning_operators(
            final_plan(filter_without_pushdown(df, df.cust_id > 5)), "cust_id"
        )
        == 1
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("g", col("id") % 2)
    assert "row_number(), 3, Partial" in final_plan(top_per_group(df, "g", ["id"], 3))


def test_batch_keys_are_broadcast_only_up_to_threshold(spread_spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    stored_df = spread_spark.range(100)
    assert row_multiset(
        prefilter_by_keys(spread_spark.range(98, 103), 5, stored_df)
    ) == row_multiset([[98], [99]])
    assert "Broadcast" not in final_plan(
        prefilter_by_keys(spread_spark.range(6), 6, stored_df)
    )


@pytest.mark.parametrize("bound", [0, 100])
def test_finds_orphan_keys_with_and_without_broadcast(spread_spark, monkeypatch, bound):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_KEYS", bound)
    parent_keys = [None, -(2**31), -1, 0, 63, 64]
    orphan_keys = [-64, 1, 1, 127, 2**31 - 1]
    parent_df = create_dataframe(spread_spark, "k int", [[key] for key in parent_keys])
    child_df = create_dataframe(
        spread_spark, "k int", [[key] for key in parent_keys + orphan_keys]
    )
    orphans_df = sketches.find_orphan_keys(child_df, parent_df, "k")
    assert ("Broadcast" in final_plan(orphans_df)) == bool(bound)
    assert dict(orphans_df.collect()) == {-64: 1, 1: 2, 127: 1, 2**31 - 1: 1}
