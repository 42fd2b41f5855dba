"""Test that explicit key broadcasts stay within a few megabytes at any key count or sparsity."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from starloom.analytics import segments
from starloom.operators.constraints import filter_unique_keys
from starloom.operators.joins import bitmap_lookup, prefilter_by_keys
from starloom.operators.ordering import scan_groups
from starloom.operators.star import Star
from starloom.plans.append import validate_messages
from starloom.plans.publish import publish_star, publish_tables
from starloom.plans.replay import _get_parent_keys
from starloom.queries.catalog import all_queries
from starloom.specs.retail import DIMENSIONS, FACTS, KEYS, ORDERS, RETAIL, SHIPMENTS
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe

MB = 10**6
QUERIES = [
    "customer_range_lookup",
    "quarantine_replay",
    "customer_clusters",
    "customer_order_gaps",
    "product_pairs",
    "repeat_purchase_model",
    "size_report",
    "revenue_rollup",
    "fact_recluster",
    "version_cleanup",
    "constrained_update",
]


def metrics(df, operator, metric_name):
    """Return a metric for each matching operator in the plan of an already collected DataFrame."""

    def walk_plan(node):
        node_name = node.nodeName()
        if node_name == operator:
            yield node.metrics().apply(metric_name).value()
        if node_name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def max_broadcast_size(df):
    return max(metrics(df, "BroadcastExchange", "dataSize"), default=0)


def keys(spark, column_name, count, step=1):
    return spark.range(0, count * step, step, 2).selectExpr(f"int(id) AS {column_name}")


def create_dimensions(spark, num_shipments, step=1):
    tables = {table.name: keys(spark, table.key_column, 1) for table in DIMENSIONS}
    return {**tables, SHIPMENTS.name: keys(spark, "ship_id", num_shipments, step)}


def create_facts_for_shipments(shipments_df):
    return shipments_df.selectExpr(
        *[key if key == "ship_id" else f"0 AS {key}" for key in KEYS]
    )


@pytest.mark.parametrize("step", [16, 1000])
def test_fact_validation_against_sparse_keys_avoids_large_broadcast(spread_spark, step):
    tables = create_dimensions(spread_spark, 1_200_000, step)
    tables[FACTS.name] = create_facts_for_shipments(
        keys(spread_spark, "ship_id", 4, step // 2)
    )
    facts_df = Star(RETAIL, tables, enforced=False).facts().select("ship_id")
    assert row_multiset(facts_df) == row_multiset([[0], [step]])
    assert max_broadcast_size(facts_df) < 12 * MB


def test_bitmap_lookup_distinguishes_keys_in_adjacent_blocks(spark):
    df = (
        spark.range(-1100, 1100)
        .union(spark.sql("SELECT NULL"))
        .selectExpr("int(id) AS k")
    )
    flags_df = df.filter("k % 3 = 0").selectExpr("k", "k % 7 = 0 AS flag")
    expected = [[k, None if k % 3 else k % 7 == 0] for k in range(-1100, 1100)]
    assert row_multiset(bitmap_lookup(df, flags_df)) == row_multiset(
        [*expected, [None, None]]
    )


@pytest.fixture(scope="module")
def scattered(folders, tmp_path_factory):
    """Return the path to a small star schema with 200,000 extra shipments with sparse keys."""
    folder = shutil.copytree(
        folders["awkward"], tmp_path_factory.mktemp("scattered") / "tables"
    )
    path = folder / f"{SHIPMENTS.name}.parquet"
    extra_shipments = pa.table(
        {"ship_id": [f"SHP_{n * 10_000}" for n in range(1, 200_001)]}
    )
    pq.write_table(
        pa.concat_tables(
            [pq.read_table(path), extra_shipments], promote_options="default"
        ),
        path,
    )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES)
def test_query_does_not_broadcast_one_row_per_sparse_key(
    spark, scattered, monkeypatch, query
):
    row_counts, original_broadcast = [], broadcast

    def spy_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    all_queries()[query](spark, scattered)
    assert max(row_counts) < 10_000


@pytest.mark.parametrize("step", [2, 1000])
def test_prefilter_by_large_batch_avoids_large_broadcast(spread_spark, step):
    null_df = spread_spark.sql("SELECT int(NULL)")
    lookup_keys_df = keys(spread_spark, "k", 1_200_000, step).union(null_df)
    stored_df = keys(spread_spark, "k", 4, step // 2).union(null_df)
    matched_df = prefilter_by_keys(
        lookup_keys_df, 1_200_001, stored_df.union(stored_df), exactly=True
    )
    assert row_multiset(matched_df) == row_multiset([[0], [step], [None]] * 2)
    assert max_broadcast_size(matched_df) < 5 * MB


def test_large_append_does_not_broadcast_rows_or_shuffle_stored_keys(spread_spark):
    stored_df = keys(spread_spark, "ship_id", 1_000_000)
    messages_df = spread_spark.range(999_990, 1_200_000).selectExpr(
        "concat('SHP_', id) AS ship_id", "string(NULL) AS ship_date"
    )
    validated_df = validate_messages(
        messages_df, SHIPMENTS, RETAIL, lambda *_: stored_df
    )
    verdict_counts_df = validated_df.groupBy("verdict").count()
    assert row_multiset(verdict_counts_df) == row_multiset(
        [["key_exists", 10], ["appended", 200_000]]
    )
    assert max_broadcast_size(verdict_counts_df) < 5 * MB
    assert (
        sum(metrics(verdict_counts_df, "Exchange", "shuffleRecordsWritten")) < 500_000
    )


def test_large_quarantine_replay_shuffles_only_referenced_parent_keys(spark, warehouse):
    version = publish_tables(warehouse, create_dimensions(spark, 100_000))
    quarantined_df = create_facts_for_shipments(
        spark.range(2_100_000).selectExpr("int(id % 3) AS ship_id")
    )
    parent_keys_df = _get_parent_keys(quarantined_df, FACTS, RETAIL, version)[
        SHIPMENTS.name
    ]
    actual = row_multiset(parent_keys_df)
    assert sum(metrics(parent_keys_df, "Exchange", "shuffleRecordsWritten")) < 100
    assert actual == row_multiset([key, True] for key in range(3))


@pytest.mark.parametrize("step", [1, 1000])
def test_large_fact_batch_resolves_foreign_keys_with_or_without_bitmap(spark, step):
    dimensions = create_dimensions(spark, 300_000, step)
    messages_df = spark.range(300_011).selectExpr(
        "'Cust_0' AS cust_id",
        "'Ord_0' AS ord_id",
        "'Prod_0' AS prod_id",
        f"concat('SHP_', nullif(id, 7) * {step}) AS ship_id",
        "1 AS order_quantity",
        "0.0 AS discount",
        "1.0 AS sales_amount",
    )
    validated_df = validate_messages(
        messages_df, FACTS, RETAIL, lambda name, _: dimensions[name]
    )
    verdict_counts_df = validated_df.groupBy("verdict").count()
    (foreign_key,) = FACTS.links_to(SHIPMENTS.name)
    assert row_multiset(verdict_counts_df) == row_multiset(
        [["appended", 299_999], ["no_key", 1], [foreign_key.name, 11]]
    )
    if step == 1:
        assert max_broadcast_size(verdict_counts_df) < 2 * MB


def test_prefilter_broadcasts_bitmap_for_ten_million_key_range(spread_spark):
    lookup_keys_df = keys(spread_spark, "k", 220_000, 50)
    matched_df = prefilter_by_keys(
        lookup_keys_df, 220_000, keys(spread_spark, "k", 4, 25), exactly=True
    )
    assert row_multiset(matched_df) == row_multiset([[0], [50]])
    assert max_broadcast_size(matched_df) < 6 * MB


def test_unique_key_filter_does_not_broadcast_one_row_per_duplicate_key(spread_spark):
    df = spread_spark.range(800_002).selectExpr(
        "int(id % 400002) AS k", "string(id) AS text"
    )
    unique_df = filter_unique_keys(df, ["k"])
    assert row_multiset(unique_df) == row_multiset(
        [[400_000, "400000"], [400_001, "400001"]]
    )
    assert max_broadcast_size(unique_df) < 5 * MB


@pytest.mark.parametrize("key_type", ["int", "bigint"])
@pytest.mark.parametrize(("columns", "kept"), [("a", "wz"), ("b", "yz"), ("ab", "yz")])
def test_packed_key_filter_drops_duplicate_and_null_keys(
    spark, key_type, columns, kept
):
    rows = [
        [1, 1, "u"],
        [1, 1, "v"],
        [2, None, "w"],
        [None, 1, "x"],
        [1, 2, "y"],
        [0, 0, "z"],
    ]
    df = create_dataframe(spark, f"a {key_type}, b {key_type}, text string", rows)
    assert row_multiset(filter_unique_keys(df, list(columns))) == row_multiset(
        row for row in rows if row[2] in kept
    )


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_running_total_offsets_use_small_broadcast(spread_spark, key_type):
    df = spread_spark.range(600).selectExpr(f"{key_type}(nullif(id % 3, 0)) AS g", "id")
    running_totals_df = scan_groups(df, "g", ["id"], running={"place": lit(1)}).drop(
        "g"
    )
    assert row_multiset(running_totals_df) == row_multiset(
        [n, n // 3 + 1] for n in range(600)
    )
    assert 0 < max_broadcast_size(running_totals_df) < 2 * MB


def test_fact_validation_broadcasts_bitmap_for_ten_million_key_range(spread_spark):
    tables = create_dimensions(spread_spark, 220_000, 50)
    tables[FACTS.name] = create_facts_for_shipments(
        keys(spread_spark, "ship_id", 4, 25)
    )
    facts_df = Star(RETAIL, tables, enforced=False).facts().select("ship_id")
    assert row_multiset(facts_df) == row_multiset([[0], [50]])
    assert max_broadcast_size(facts_df) < 6 * MB


def test_publish_star_validates_facts_against_stored_dimensions(
    spark, warehouse, monkeypatch
):
    input_files, original_facts = [], Star.facts

    def spy_facts(star):
        df = original_facts(star)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Star, "facts", spy_facts)
    tables = {
        **create_dimensions(spark, 3),
        FACTS.name: create_facts_for_shipments(keys(spark, "ship_id", 5)),
    }
    tables[SHIPMENTS.name] = tables[SHIPMENTS.name].union(keys(spark, "ship_id", 1))
    version = publish_star(warehouse, Star(RETAIL, tables, enforced=False))
    assert row_multiset(version.read(FACTS.name).select("ship_id")) == row_multiset(
        [[1], [2]]
    )
    assert set(input_files) == {
        path for t in DIMENSIONS for path in version.read(t.name).inputFiles()
    }


def test_customer_segmentation_does_not_broadcast_orders_or_facts(spark, monkeypatch):
    broadcast_sizes = []
    original_number_rows = segments.number_rows

    def spy_number_rows(totals_df, *args, **kwargs):
        totals_df.collect()
        broadcast_sizes.append(max_broadcast_size(totals_df))
        return original_number_rows(totals_df, *args, **kwargs)

    monkeypatch.setattr(segments, "number_rows", spy_number_rows)
    orders_df = keys(spark, "ord_id", 300_000).withColumn(
        "order_date", expr("date'2024-01-01'")
    )
    facts_df = keys(spark, "ord_id", 300_005).selectExpr(
        "0 AS cust_id", "ord_id", "0 AS prod_id", "0 AS ship_id", "2.0 AS sales_amount"
    )
    tables = {
        **create_dimensions(spark, 1),
        ORDERS.name: orders_df,
        FACTS.name: facts_df,
    }
    segmented_df = segments.segment_customers(Star(RETAIL, tables, enforced=False))
    assert row_multiset(segmented_df) == row_multiset([[0, 300_000, 1, 600_000, 0]])
    assert max(broadcast_sizes) < 2 * MB
