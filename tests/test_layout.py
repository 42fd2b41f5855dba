"""Test clustered file layout and storage reports."""

from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.operators.frames import union_with_label
from starloom.operators.ordering import cluster
from starloom.plans.prepare import prepare
from starloom.plans.publish import publish_table, recluster
from starloom.specs.retail import FACTS, RETAIL
from starloom.storage.ranges import read_key_range, record_key_ranges
from starloom.storage.reports import file_listing, layout_summary, with_file_positions
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse
from tests.support.answers import parametrize_queries, row_multiset, final_plan
from tests.support.shop import SALES, SHOP, create_bulk_shop_tables

FACT_COLUMNS_SQL = ", ".join(FACTS.column_names)
PUBLISHED_TABLES_SQL = {
    "cust_dimen": "FROM star_customers",
    "orders_dimen": "FROM star_orders",
    "prod_dimen": "FROM star_products",
    "shipping_dimen": "FROM star_shipments",
    "market_fact": f"SELECT {FACT_COLUMNS_SQL} FROM star_lines",
}
STORED_FACTS_SQL = {
    "clustered_write": f"SELECT {FACT_COLUMNS_SQL} FROM typed_facts",
    "fact_recluster": f"""SELECT {FACT_COLUMNS_SQL}, NULL FROM star_lines UNION ALL
                          SELECT {FACT_COLUMNS_SQL}, message_id FROM fact_verdicts
                          WHERE verdict = 'appended'""",
}


def keys_by_file(rows, key_column):
    """Return each file's keys in stored order, with files sorted by key range and nulls as -inf."""
    file_keys = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["file_row"]):
        assert row["file_row"] == len(file_keys[row["file_name"]])
        file_keys[row["file_name"]].append(
            float("-inf") if row[key_column] is None else row[key_column]
        )
    return sorted(file_keys.values(), key=lambda keys: (keys[0], keys[-1]))


def is_non_decreasing(keys):
    return all(previous <= current for previous, current in pairwise(keys))


@parametrize_queries(*STORED_FACTS_SQL)
def test_all_facts_are_stored_sorted_by_customer(answer):
    facts = answer.table.drop_columns(["file_name", "file_row"])
    assert row_multiset(facts) == row_multiset(
        answer.sql(STORED_FACTS_SQL[answer.query])
    )
    assert is_non_decreasing(sum(keys_by_file(answer.rows, "cust_id"), []))


@parametrize_queries("layout_report")
def test_layout_report_matches_published_tables(answer):
    assert sorted(row["table_name"] for row in answer.rows) == sorted(
        PUBLISHED_TABLES_SQL
    )
    for row in answer.rows:
        clustering = RETAIL[row["table_name"]].clustering
        keys = answer.sql(PUBLISHED_TABLES_SQL[row["table_name"]])[
            clustering.columns[0]
        ].to_pylist()
        key_stats = (
            len(keys),
            len(set(keys)),
            min(keys, default=None),
            max(keys, default=None),
        )
        *deterministic_values, file_count, max_file_rows = list(row.values())[1:]
        assert deterministic_values == [
            clustering.name,
            clustering.columns[0],
            *key_stats,
            0,
            0,
        ]
        assert max(file_count, max_file_rows) <= len(keys) <= file_count * max_file_rows


@parametrize_queries("size_report")
def test_size_report_sums_logical_size_of_all_values(answer):
    def get_logical_size(value):
        if isinstance(value, str):
            return len(value.encode())
        return 0 if value is None else 8 if isinstance(value, Decimal) else 4

    assert len({(row["table_name"], row["stage"]) for row in answer.rows}) == 10
    for name, stage, row_count, logical_bytes, stored_bytes in row_multiset(
        answer.table
    ):
        rows = (
            answer.input(name)
            if stage == "raw"
            else answer.sql(PUBLISHED_TABLES_SQL[name]).to_pylist()
        )
        assert (row_count, logical_bytes) == (
            len(rows),
            sum(get_logical_size(v) for row in rows for v in row.values()),
        )
        assert stored_bytes > 0 or not rows


def test_layout_summary_counts_unsorted_and_overlapping_files(spark, tmp_path):
    rng = Random(1)
    file_keys = [rng.choices(range(6), k=rng.randint(1, 3)) for _ in range(25)]
    for file_index, keys in enumerate(file_keys):
        pq.write_table(pa.table({"k": keys}), tmp_path / f"{file_index}.parquet")
    listing_df = union_with_label(
        {"t": file_listing(spark.read.parquet(str(tmp_path)), "k")}, "table_name"
    )
    unsorted_count = sum(not is_non_decreasing(keys) for keys in file_keys)
    overlap_count = sum(
        min(a) < max(b) and min(b) < max(a) for a, b in combinations(file_keys, 2)
    )
    assert row_multiset(layout_summary(listing_df)) == row_multiset(
        [("t", unsorted_count, overlap_count, 25, 3)]
    )


def test_duplicate_rows_with_hot_key_are_distributed_across_files(spread_spark):
    skewed_df = spread_spark.range(0, 8000, 1, 16).selectExpr(
        "if(id % 4 = 0, id, 4001) AS k"
    )
    stored_df = with_file_positions(materialize(cluster(skewed_df, ["k"])))
    file_keys = keys_by_file(stored_df.toArrow().to_pylist(), "k")
    assert is_non_decreasing(sum(file_keys, []))
    assert max(map(len, file_keys)) < 3000


def test_rows_per_file_is_capped_and_range_filter_is_pushed_down(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=100)
    stored_df = publish_table(warehouse, "t", cluster(spark.range(1000), ["id"])).read(
        "t"
    )
    assert len(stored_df.inputFiles()) >= 10
    plan = final_plan(stored_df.filter(stored_df.id.between(20, 99)))
    assert "GreaterThanOrEqual(id,20), LessThanOrEqual(id,99)" in plan


def test_read_key_range_scans_only_matching_and_newly_appended_files(spark, tmp_path):
    draft = Warehouse(spark, str(tmp_path), rows_per_file=100).current().draft()
    draft.replace("t", cluster(spark.range(1000), ["id"]))
    record_key_ranges(draft, "t", "id")
    assert read_key_range(draft, "t", "id", -9, -1).collect() == []
    draft.append("t", spark.range(150, 151, 1, 1))
    result_df = read_key_range(draft, "t", "id", 99, 150)
    assert row_multiset(result_df) == row_multiset(
        [key] for key in [*range(99, 151), 150]
    )
    assert len(result_df.inputFiles()) == 3


def test_prepare_and_recluster_record_key_ranges_for_fact_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=100)
    prepared_version = prepare(create_bulk_shop_tables(spark, 1000), warehouse, SHOP)
    for version in (prepared_version, recluster(warehouse, SALES)):
        result_df = read_key_range(version, "sales", "buyer", 20, 29)
        assert (result_df.count(), len(result_df.inputFiles())) == (10, 1)
