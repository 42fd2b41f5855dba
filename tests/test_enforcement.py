"""Test enforcing stored constraints on later writes, and adding or dropping them on existing tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, current_date, expr, lit, rand, udf, year

from starloom.errors import ConstraintsBroken
from starloom.plans.alter import add_constraints, drop_constraint
from starloom.plans.append import append_messages
from starloom.plans.prepare import prepare
from starloom.plans.publish import publish_table, publish_tables, rewrite, update
from starloom.queries.enforcement import constrained_update
from starloom.specs.model import Check, ForeignKey, NotNull, PrimaryKey, Unique
from starloom.storage.reports import file_listing
from starloom.storage.warehouse import Warehouse
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe
from tests.support.scans import counting_scans, max_scan_count, planned_files
from tests.support.shop import (
    BUYERS,
    SALES,
    SHOP,
    create_message_feed,
    create_shop_tables,
)


@pytest.fixture(scope="module")
def shop(spark):
    return prepare(
        create_shop_tables(spark), Warehouse.temporary(spark), SHOP, report=False
    ).warehouse


def test_load_persists_schema(shop):
    assert Warehouse(shop.spark, shop.root).current().spec == SHOP


@pytest.mark.parametrize(
    "table, condition, column, value, broken",
    [
        ("buyers", "true", "buyer", 1, {"pk_buyer": 3}),
        ("buyers", "buyer = 1", "buyer", 9, {"fk_buyer": 3}),
        ("buyers", "buyer = 3", "email", None, {"uq_email": 2}),
        ("sales", "amount = 10", "buyer", None, {"nn_buyer": 2}),
        ("sales", "amount IS NULL", "buyer", 9, {"fk_buyer": 1}),
        ("sales", "true", "amount", 0, {"ck_amount": 3}),
    ],
)
def test_rejected_update_reports_violated_constraints(
    shop, table, condition, column, value, broken
):
    with pytest.raises(ConstraintsBroken) as exc_info:
        update(shop, table, expr(condition), **{column: lit(value)})
    assert {
        v.constraint_name: v.violating_rows for v in exc_info.value.violations
    } == broken
    assert shop.current().number == 1


def test_stored_constraints_apply_to_jobs_with_weaker_or_no_schema(spark, shop):
    weaker_spec = replace(SHOP, tables=(replace(SALES, checks=()), BUYERS))
    zero_amount_feed = create_message_feed(
        spark, "buyer string, amount string", {1: ("B-1", "0")}
    )
    with pytest.raises(ConstraintsBroken, match="ck_amount"):
        append_messages(shop, weaker_spec, {"sales": zero_amount_feed})
    with pytest.raises(ConstraintsBroken, match="ck_amount"):
        prepare(create_shop_tables(spark), shop, weaker_spec, report=False)
    with pytest.raises(ConstraintsBroken, match="fk_buyer"):
        rewrite(shop, "buyers", lambda df: df.filter("buyer > 1"))
    assert shop.current().number == 1


def test_successful_update_preserves_sort_order_and_other_tables(spark, warehouse):
    before = prepare(create_shop_tables(spark), warehouse, SHOP, report=False)
    after = update(warehouse, "sales", col("amount") == 10, Buyer=lit("3"))
    assert row_multiset(after.read("sales").select("buyer", "amount")) == {
        (3, 10): 2,
        (1, None): 1,
    }
    assert all(
        file.is_sorted for file in file_listing(after.read("sales"), "buyer").collect()
    )
    assert after.tables["buyers"] == before.tables["buyers"]


@pytest.fixture
def linked(spark, warehouse):
    """Return a warehouse whose child table has a duplicate row and a row with a null foreign key and value."""
    lines_df = create_dataframe(
        spark, "k int, v int, most int", [(1, 1, 5), (1, 1, 5), (None, None, 5)]
    )
    publish_tables(
        warehouse,
        {"heads": create_dataframe(spark, "k int, v int", [(1, 1)]), "lines": lines_df},
    )
    constraints = [
        ("heads", PrimaryKey("pk", ("k",))),
        ("lines", ForeignKey("fk", ("K",), "heads")),
        ("lines", Check("ck", ("v",), "v <= most")),
    ]
    assert all(result.accepted for result in add_constraints(warehouse, constraints))
    return warehouse


def test_non_key_update_does_not_scan_other_tables(linked, monkeypatch):
    for updated_table, other_table in (("lines", "heads"), ("heads", "lines")):
        with counting_scans(monkeypatch) as scans:
            after = update(linked, updated_table, col("v") == 1, v=lit(2))
        assert max_scan_count(scans, after.read(other_table)) == 0
    assert row_multiset(after.read("lines")) == {(1, 2, 5): 2, (None, None, 5): 1}


def test_rejected_update_writes_no_files(linked):
    paths_before = set(Path(linked.root).rglob("*"))
    for column, violation_pattern in (
        ("k", r"lines.fk \(3\)$"),
        ("MOST", r"lines.ck \(2\)$"),
    ):
        with pytest.raises(ConstraintsBroken, match=f"violate {violation_pattern}"):
            update(linked, "lines", **{column: lit(0)})
    assert set(Path(linked.root).rglob("*")) == paths_before


def test_nondeterministic_values_are_validated_after_write(linked, monkeypatch):
    existing_paths = {
        path
        for name in ("heads", "lines")
        for path in Path(linked.root, name).rglob("*")
    }
    for value in (rand() * 100 + 2, year(current_date()), udf(lambda: 2, "int")()):
        with counting_scans(monkeypatch) as scans, pytest.raises(
            ConstraintsBroken, match="fk"
        ):
            update(linked, "lines", k=value)
        assert set(map(Path, scans)) - existing_paths


def test_constrained_update_report_scans_each_file_once(spark, folders):
    files = planned_files(constrained_update(spark, str(folders["awkward"])))
    assert files and len(files) == len(set(files))


def test_constraints_are_added_only_when_existing_rows_satisfy_them(spark, warehouse):
    tables = {
        "good": create_dataframe(spark, "k int, v int", [(1, 5), (2, 5)]),
        "twice": create_dataframe(spark, "k int", [[1], [1]]),
        "child": create_dataframe(spark, "k int", [[1], [None]]),
    }
    before = publish_tables(warehouse, tables)
    expected = {
        ("good", PrimaryKey("pk", ("k",))): (0, True),
        ("good", Unique("uq", ("v",))): (2, False),
        ("good", Check("ck", ("v",), "v > 0")): (0, True),
        ("twice", PrimaryKey("pk", ("k",))): (2, False),
        ("twice", NotNull.on("k")): (0, True),
        ("child", NotNull.on("k")): (1, False),
        ("child", ForeignKey("fk_good", ("k",), "good")): (0, True),
        ("child", ForeignKey("fk_twice", ("k",), "twice")): (0, False),
    }
    results = add_constraints(warehouse, [*expected])
    assert [(result.violating_rows, result.accepted) for result in results] == [
        *expected.values()
    ]
    after = warehouse.current()
    assert after.tables == before.tables
    for table_constraint, (_, accepted) in expected.items():
        assert (table_constraint in after.spec.constraints) == accepted

    orphan_df = create_dataframe(spark, "k int", [[7]])
    with pytest.raises(ConstraintsBroken, match="fk_good"):
        publish_table(warehouse, "child", orphan_df)
    with pytest.raises(ValueError, match="fk_good"):
        drop_constraint(warehouse, "good", "pk")
    drop_constraint(warehouse, "child", "fk_good")
    assert row_multiset(
        publish_table(warehouse, "child", orphan_df).read("child")
    ) == row_multiset([[7]])
