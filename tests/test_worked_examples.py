"""Test queries against hand-computed results on a small star schema. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.parallel import parallel_map
from starloom.queries.catalog import all_queries
from tests.support.answers import row_multiset


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def line(cust_id, ord_id, prod_id, ship_id, quantity, amount):
    ids = f"Cust_{cust_id}", f"Ord_{ord_id}", f"Prod_{prod_id}", f"SHP_{ship_id}"
    return *ids, quantity, None, amount and Decimal(amount)


def add_message_metadata(*messages):
    return [
        (message_id, day(day_of_month), day(day_of_month), *row)
        for message_id, (day_of_month, *row) in enumerate(messages, start=1)
    ]


# Customer 4 is rejected as a duplicate key. The first five fact rows are published. The others have
# unmatched foreign keys (customer 4, order 9) or no valid customer and shipment keys.
TABLES = {
    "cust_dimen": [
        ("Cust_1", "Ann Lee", "a@x.example", "555-1", "North", "home", None),
        ("Cust_2", "ann  lee ", " A@x.example", None, "north", "home", "Cust_1"),
        ("Cust_3", "Anne Lee", None, "555 3", "North", "firm", "cust_02"),
        ("Cust_4", "Bo", None, None, "South", "home", None),
        ("cust_04", "Bo", "b@x.example", None, "South", "firm", None),
    ],
    "orders_dimen": [
        ("Ord_1", "31-12-2022", "high", None),
        ("Ord_2", "01-02-2023", "low", None),
        ("Ord_3", "02-13-2023", "high", None),
    ],
    "prod_dimen": [
        ("Prod_1", "Pen", "office", Decimal(2)),
        ("Prod_2", "Pot", None, Decimal(-1)),
    ],
    "shipping_dimen": [
        ("SHP_1", "02-02-2023", "air", "Naskby"),
        ("SHP_2", None, "road", "Naskby"),
    ],
    "market_fact": [
        line(1, 1, 1, 1, 2, "10"),
        line(1, 1, 1, 1, 2, "10"),
        line(1, 2, 2, 1, 0, "-5"),
        line(2, 2, 1, 2, 1, None),
        line(3, 3, 1, 2, 4, "7"),
        line(4, 3, 1, 2, 1, "1"),
        line(1, 9, 2, 2, 1, "2"),
        line("x", 1, 1, "", 1, "3"),
    ],
    "cust_feed": add_message_metadata(
        (2, "upsert", "Cust_3", "Anne Lee", None, "555 3", "West", "firm", "cust_02"),
        (10, "DELETE", "Cust_1", *[None] * 6),
        (20, "upsert", "Cust_4", "Bo", None, None, "South", "home", None),
    ),
    "orders_feed": add_message_metadata(
        (9, "Ord_9", "05-01-2025", "low", None), (26, "Ord_9", None, "low", None)
    ),
    "shipping_feed": add_message_metadata(
        *[(day_of_month, "SHP_7", None, "air") for day_of_month in (3, 4, 25)]
    ),
    "fact_feed": add_message_metadata(
        (1, *line(2, 1, 1, 7, 1, "4")), (8, *line(2, 1, 1, 1, 1, "5"))
    ),
}

# Query name -> (columns to select, filter condition, expected rows).
CASES = {
    "check_not_null": ("missing_columns", "true", [["cust_id,ship_id"]]),
    "check_unique": (
        "*",
        "true",
        [("uq_email", None, None, 2, 2), ("uq_name_phone", "Bo", None, 2, 1)],
    ),
    "date_order_profile": (
        "*",
        "true",
        [
            ("order_date", 3, 0, 2, 2, 0, 1, 0, "dmy"),
            ("ship_date", 2, 1, 1, 1, 0, 0, 0, "dmy"),
        ],
    ),
    "top_n_probe": (
        "*",
        "true",
        [
            ("orders_dimen", 1, "31-12-2022", 0, 1),
            ("shipping_dimen", 1, "02-02-2023", 1, 1),
        ],
    ),
    "filter_project": ("*", "true", [(1, date(2023, 2, 2), "air")]),
    "cohort_retention": (
        "*",
        "true",
        [
            (date(2022, 12, 1), 0, 1, 1, 1.0),
            (date(2022, 12, 1), 2, 1, 1, 1.0),
            (date(2023, 2, 1), 0, 1, 1, 1.0),
        ],
    ),
    "revenue_rollup": (
        "*",
        "true",
        [
            ("category", 2022, 12, "office", 2, 1, 1, 4, 20),
            ("category", 2023, 2, "office", 1, 1, 1, 1, 0),
            ("category", 2023, 2, None, 1, 1, 1, 0, -5),
            ("category", None, None, "office", 1, 1, 1, 4, 7),
            ("month", 2022, 12, None, 2, 1, 1, 4, 20),
            ("month", 2023, 2, None, 2, 1, 2, 1, -5),
            ("month", None, None, None, 1, 1, 1, 4, 7),
            ("year", 2022, None, None, 2, 1, 1, 4, 20),
            ("year", 2023, None, None, 2, 1, 2, 1, -5),
            ("year", None, None, None, 1, 1, 1, 4, 7),
            ("total", None, None, None, 5, 3, 3, 9, 22),
        ],
    ),
    "candidate_key_search": (
        "key_columns distinct_values clashing_rows largest_group is_key",
        "key_columns LIKE 'cust_id%'",
        [
            ("cust_id", 4, 4, 4, False),
            ("cust_id,ord_id", 6, 2, 2, False),
            ("cust_id,prod_id", 5, 4, 2, False),
            ("cust_id,ship_id", 5, 3, 3, False),
            ("cust_id,ord_id,prod_id", 6, 2, 2, False),
            ("cust_id,ord_id,ship_id", 6, 2, 2, False),
            ("cust_id,prod_id,ship_id", 6, 2, 2, False),
            ("cust_id,ord_id,prod_id,ship_id", 6, 2, 2, False),
        ],
    ),
    "orphan_placeholders": (
        "*",
        "origin != 'extract'",
        [("cust_dimen", 4, "repeated", 1), ("orders_dimen", 9, "absent", 1)],
    ),
    "customer_history": (
        "cust_id version_no province valid_from valid_to",
        "true",
        [
            (1, 1, "North", None, day(10)),
            (2, 1, "north", None, None),
            (3, 1, "North", None, day(2)),
            (3, 2, "West", day(2), None),
            (4, 1, "South", day(20), None),
        ],
    ),
    "version_diff": (
        "*",
        "column_name IN ('cust_id', 'province')",
        [
            (1, "cust_id", "removed", None, None),
            (1, "province", "removed", "North", None),
            (3, "province", "changed", "North", "West"),
            (4, "cust_id", "added", None, None),
            (4, "province", "added", None, "South"),
        ],
    ),
    "facts_at_customer_version": (
        "message_id sold_at province",
        "true",
        [(1, day(1), "north"), (2, day(8), "north")],
    ),
    "foreign_key_discovery": (
        "child_column parent_column child_rows matched_rows proposed",
        "child_column LIKE 'market_fact%' AND parent_column NOT LIKE '%parent%'",
        [
            ("market_fact.cust_id", "cust_dimen.cust_id", 8, 7, False),
            ("market_fact.ord_id", "orders_dimen.ord_id", 8, 7, False),
            ("market_fact.prod_id", "prod_dimen.prod_id", 8, 8, True),
            ("market_fact.ship_id", "shipping_dimen.ship_id", 8, 7, False),
        ],
    ),
    "similar_name_groups": (
        "*",
        "true",
        [
            ("north", "ann lee", "ann lee", 0, 2, 2),
            ("north", "ann lee", "anne lee", 1, 2, 1),
        ],
    ),
    "master_key_merge": (
        "cust_id ord_id customer_name parent_cust_id",
        "true",
        [
            *[(1, 1, "Ann Lee", None), (1, 2, "Ann Lee", None)] * 2,
            (3, 3, "Anne Lee", "Cust_1"),
        ],
    ),
    "star_incremental_load": (
        "cust_id ord_id ship_id message_id batch_no province order_date",
        "batch_no > 0 OR cust_id = 3",
        [
            (3, 3, 2, None, 0, "West", None),
            (2, 1, 1, 2, 1, "north", date(2022, 12, 31)),
            (1, 9, 2, None, 2, "North", date(2025, 1, 5)),
            (4, 3, 2, None, 3, "South", None),
            (2, 1, 7, 1, 4, "north", date(2022, 12, 31)),
        ],
    ),
    "constrained_update": (
        "*",
        "true",
        [
            (1, 3, 0, 3, 2, False, 6),
            (2, 1, 1, 0, 0, False, 7),
            (3, 1, 0, 0, 0, True, 9),
            (4, 1, 0, 0, 1, False, 9),
            (5, 1, 0, 0, 4, False, 3),
            (6, 1, 0, 0, 0, True, 8),
        ],
    ),
    "constraint_add": (
        "attempt constraint_name row_count violating_rows",
        "NOT recorded",
        [
            (1, "pk_1", 5, 2),
            (1, "nn_cust_id", 8, 1),
            (1, "nn_ship_id", 8, 1),
            (1, "fk_1", 8, 0),
            (1, "fk_2", 8, 1),
            (1, "ck_quantity", 8, 1),
            (1, "ck_price", 2, 1),
            (2, "ck_quantity", 5, 1),
            (2, "ck_price", 2, 1),
        ],
    ),
    "star_archive": (
        "*",
        "table_name NOT IN ('cust_dimen', 'prod_dimen')",
        [
            ("archive", "orders_dimen", 1, 1, None),
            ("archive", "shipping_dimen", 1, 1, None),
            ("archive", "market_fact", 2, 2, 20),
            ("live", "orders_dimen", 2, 5, None),
            ("live", "shipping_dimen", 2, 3, None),
            ("live", "market_fact", 3, 7, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, folders, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = pq.ParquetDataset(folders["empty"] / f"{name}.parquet").schema
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )

    def run_query(query):
        columns, condition, _ = CASES[query]
        result_df = all_queries()[query](spark, str(data_dir))
        return row_multiset(result_df.filter(condition).select(columns.split()))

    return dict(zip(CASES, parallel_map(spark, run_query, CASES)))


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(results, query):
    assert results[query] == row_multiset(CASES[query][2])
