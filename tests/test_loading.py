"""Tests for load output, crash recovery, idempotency and validation failures."""

from datetime import date

import pytest

from starloom.errors import DataRefused
from starloom.plans.deliveries import DELIVERY_RESULTS_TABLE, prepare_deliveries
from starloom.plans.prepare import Load, prepare
from starloom.plans.publish import publish_verified
from starloom.storage.warehouse import Warehouse
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.frames import failing, create_dataframe
from tests.support.shop import SHOP, create_shop_tables

STORED_SALES = [(1, 10, "kept", "web"), (1, 10, "kept", "web"), (1, None, None, "web")]


@pytest.fixture(scope="module")
def loaded(spark):
    return prepare(create_shop_tables(spark), Warehouse.temporary(spark), SHOP)


def test_load_casts_types_applies_defaults_and_keeps_extra_columns(loaded):
    assert row_multiset(loaded.read("sales")) == row_multiset(STORED_SALES)
    assert row_multiset(loaded.read("buyers")) == row_multiset(
        [
            (1, "a@x.example", date(2023, 12, 25)),
            (2, None, None),
            (3, "c@x.example", None),
        ]
    )


def test_quarantine_keeps_raw_values_and_rejection_reasons(loaded):
    buyers_df = loaded.read("quarantine/buyers").select(
        "buyer", "constraint_name", "reason"
    )
    assert row_multiset(buyers_df) == row_multiset(
        [
            ("B-4", "pk_buyer", "repeated_key"),
            ("B-04", "pk_buyer", "repeated_key"),
            ("B-5", "uq_email", "repeated_key"),
            ("B-6", "uq_email", "repeated_key"),
            ("B-x", "nn_buyer", "bad_id"),
            (None, "nn_buyer", "null_id"),
        ]
    )
    sales_df = loaded.read("quarantine/sales").select(
        "buyer", "amount", "reason", "own_fault"
    )
    assert row_multiset(sales_df) == row_multiset(
        [
            ("B-1", "0", "broken_rule", True),
            ("B-4", "1", "rejected_parent", False),
            ("B-5", "-1", "rejected_parent", True),
            ("B-9", "1", "no_parent", True),
        ]
    )


def test_unparseable_values_are_logged(loaded):
    parse_errors_df = loaded.read("unreadable/buyers")
    assert row_multiset(parse_errors_df) == row_multiset(
        [(3, "joined", "25/12/2023", "unreadable_date")]
    )


def test_load_writes_fact_table_reports(loaded):
    rejections_df = loaded.read("reports/sales/constraints").select(
        "constraint_name", "rejected_rows"
    )
    expected = {"nn_buyer": 0, "fk_buyer": 3, "ck_amount": 1, "df_channel": 0}
    assert dict(rejections_df.collect()) == expected
    files = loaded.read("reports/sales/layout").collect()
    assert sum(file.row_count for file in files) == 3 and all(
        file.is_sorted for file in files
    )
    assert loaded.read("reports/sales/size").first()[:2] == (3, 37)


def test_failed_fact_load_resumes_without_reloading_dimensions(spark, warehouse):
    raw_tables = create_shop_tables(spark)
    with pytest.raises(Exception, match="broken off"):
        prepare(
            {**raw_tables, "sales": failing(raw_tables["sales"])},
            warehouse,
            SHOP,
            "monday",
            report=False,
        )
    assert warehouse.current().tables == {}

    failing_tables = {name: failing(df) for name, df in raw_tables.items()}
    only_sales_readable = {**failing_tables, "sales": raw_tables["sales"]}
    resumed = prepare(only_sales_readable, warehouse, SHOP, "monday", report=False)
    assert row_multiset(resumed.read("sales")) == row_multiset(STORED_SALES)
    assert (
        row_multiset(resumed.read("quarantine/sales").select("reason"))[
            "rejected_parent",
        ]
        == 2
    )
    assert (
        prepare(failing_tables, warehouse, SHOP, "monday").number == resumed.number == 1
    )


def test_strict_load_publishes_clean_input_and_rejects_dirty_input(spark, warehouse):
    clean_version = prepare(
        create_shop_tables(spark, dirty=False),
        warehouse,
        SHOP,
        strict=True,
        report=False,
    )
    Load(warehouse, SHOP, "tuesday").store(
        {"buyers": create_shop_tables(spark)["buyers"]}
    )
    with pytest.raises(DataRefused, match="7 rows of buyers"):
        prepare(create_shop_tables(spark), warehouse, SHOP, "tuesday", strict=True)
    with pytest.raises(DataRefused, match="use a new id"):
        prepare(
            create_shop_tables(spark, dirty=False),
            warehouse,
            SHOP,
            "tuesday",
            strict=True,
        )
    assert warehouse.current().tables == clean_version.tables


def test_incomplete_load_cannot_be_published(warehouse):
    with pytest.raises(ValueError, match="sales, buyers"):
        Load(warehouse, SHOP).publish()


def test_tables_that_fail_audit_are_not_published(loaded, warehouse):
    tables = {
        "sales": loaded.read("sales"),
        "buyers": loaded.read("buyers").filter("buyer > 1"),
    }
    with pytest.raises(DataRefused, match=r"sales.fk_buyer \(3\)"):
        publish_verified(warehouse, SHOP, tables)
    assert warehouse.current().number == 0


def test_deliveries_accumulate_across_runs_without_duplicating_redeliveries(
    spark, warehouse
):
    def load_deliveries(amounts):
        files = []
        for delivery_id, amount in amounts.items():
            files.append(
                (
                    2 * delivery_id,
                    delivery_id,
                    "buyers.csv",
                    "buyer,email,joined\nB-1,a,\n",
                )
            )
            sales_csv = f"buyer,amount,channel\nB-1,{amount},\n"
            files.append((2 * delivery_id + 1, delivery_id, "sales.csv", sales_csv))
        schema = (
            "file_id bigint, delivery_id bigint, file_name string, file_text string"
        )
        version = prepare_deliveries(
            create_dataframe(spark, schema, files), warehouse, SHOP
        )
        return row_multiset(version.read("sales").select("delivery_id", "amount"))

    assert load_deliveries({1: 10, 2: 20, 3: -1}) == row_multiset([(1, 10), (2, 20)])
    assert load_deliveries({4: 40}) == row_multiset([(1, 10), (2, 20), (4, 40)])
    assert load_deliveries({1: 11, 3: 30, 4: -1}) == row_multiset(
        [(1, 11), (2, 20), (3, 30), (4, 40)]
    )
    expected_results = [(1, None), (2, None), (3, None), (4, "ck_amount")]
    assert row_multiset(
        warehouse.current().read(DELIVERY_RESULTS_TABLE)
    ) == row_multiset(expected_results)


@parametrize_queries("star_sample")
def test_sampled_customers_keep_all_their_facts(answer):
    all_customers = answer.sql(
        """SELECT cust_id, count(ord_id), count(DISTINCT ord_id), count(DISTINCT prod_id),
                  count(DISTINCT ship_id)
           FROM star_customers LEFT JOIN star_lines USING (cust_id) GROUP BY cust_id"""
    )
    assert row_multiset(answer.table) <= row_multiset(all_customers)
    assert (
        abs(len(answer.rows) - len(all_customers) / 10)
        <= 1.2 * len(all_customers) ** 0.5 + 1
    )
