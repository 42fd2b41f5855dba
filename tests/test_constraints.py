"""Test constraint checks on schemas other than the retail star schema."""

import pytest
from pyspark.sql.functions import count

from starloom.errors import DataRefused
from starloom.operators.cleaning import cast_column, cast_to_schema
from starloom.operators.constraints import (
    audit,
    find_primary_key_violations,
    find_orphan_keys,
)
from starloom.operators.frames import empty_dataframe
from starloom.operators.screening import validate_table
from starloom.operators.star import Star
from starloom.specs.model import Field, ForeignKey, PrimaryKey, SchemaSpec, TableSpec
from tests.support.answers import row_multiset
from tests.support.frames import failing, create_dataframe
from tests.support.shop import BUYERS, SHOP, create_shop_tables

CELLS = TableSpec("cells", primary_key=PrimaryKey("pk", ("x", "y")))
VISITS = TableSpec(
    "visits", foreign_keys=(ForeignKey("fk", ("at_x", "at_y"), "cells"),)
)
GRID = SchemaSpec("grid", (CELLS, VISITS))


@pytest.fixture
def shop(spark):
    return {
        name: cast_to_schema(raw_df, SHOP[name], "mdy")
        for name, raw_df in create_shop_tables(spark).items()
    }


@pytest.fixture
def grid(spark):
    cells = [
        (1, "a", "kept"),
        (1, "b", "twice"),
        (1, "b", "twice"),
        (2, None, "keyless"),
    ]
    visits = [
        (1, "a", "kept"),
        (1, "b", "cascaded"),
        (2, "a", "orphan"),
        (2, None, "unlinked"),
    ]
    return {
        "cells": create_dataframe(spark, "x int, y string, note string", cells),
        "visits": create_dataframe(
            spark, "at_x bigint, at_y string, note string", visits
        ),
    }


def violations(audit_df):
    return {
        (row.table_name, row.constraint_name): row.violating_rows
        for row in audit_df.collect()
    }


def test_audit_counts_violations_for_every_constraint_type(shop):
    assert violations(audit(shop, SHOP)) == {
        ("buyers", "nn_buyer"): 2,
        ("buyers", "pk_buyer"): 4,
        ("buyers", "uq_email"): 2,
        ("sales", "nn_buyer"): 0,
        ("sales", "fk_buyer"): 1,
        ("sales", "ck_amount"): 2,
        ("sales", "df_channel"): 0,
    }


def test_filtered_audit_reads_only_required_tables(shop):
    tables = {**shop, "buyers": failing(shop["buyers"])}
    filtered_audit_df = audit(tables, SHOP, ["sales"], ["CHECK_CONSTRAINT", "NOT_NULL"])
    assert violations(filtered_audit_df) == {
        ("sales", "nn_buyer"): 0,
        ("sales", "ck_amount"): 2,
    }
    empty_audit_df = audit(tables, SHOP, ["sales"], ["PRIMARY_KEY_CONSTRAINT"])
    assert (
        empty_audit_df.collect() == []
        and empty_audit_df.columns == filtered_audit_df.columns
    )


def test_composite_keys_match_on_all_columns_and_null_foreign_keys_pass(grid):
    assert violations(audit(grid, GRID)) == {
        ("cells", "nn_x"): 0,
        ("cells", "nn_y"): 1,
        ("cells", "pk"): 3,
        ("visits", "fk"): 1,
    }
    assert row_multiset(
        find_primary_key_violations(grid["cells"], ["x", "y"])
    ) == row_multiset([(1, "b", 2), (2, None, 1)])
    visits_df = grid["visits"].toDF("x", "y", "note")
    orphans_df = find_orphan_keys(visits_df, grid["cells"], ["x", "y"], rows=count("*"))
    assert row_multiset(orphans_df) == row_multiset([(2, "a", 1)])


def test_wide_table_keeps_null_foreign_keys_and_prefixes_conflicting_columns(grid):
    wide_df = Star.from_raw(grid, GRID).wide()
    assert wide_df.columns == ["at_x", "at_y", "note", "cells_note"]
    assert row_multiset(wide_df) == row_multiset(
        [(1, "a", "kept", "kept"), (2, None, "unlinked", None)]
    )


@pytest.mark.parametrize(
    ("field", "good", "bad"),
    [
        (Field("value", "int"), " 7 ", " "),
        (Field("value", "date"), "1-2-2024", "31-2-2024"),
    ],
)
def test_strict_cast_rejects_invalid_values_but_allows_null(spark, field, good, bad):
    cast_df = cast_column(
        create_dataframe(spark, "value string", [[good], [None]]), field, strict=True
    )
    assert cast_df.dtypes == [("value", field.type)]
    with pytest.raises(DataRefused, match="1 values of value"):
        cast_column(
            create_dataframe(spark, "value string", [[good], [bad]]), field, strict=True
        )


def test_column_names_are_case_insensitive(spark):
    raw_df = create_dataframe(
        spark, "Buyer string, EMAIL string", [("B-1", "a@x.example")]
    )
    accepted_df = validate_table(raw_df, BUYERS, {}).accepted()
    assert accepted_df.columns == BUYERS.column_names
    assert row_multiset(accepted_df) == row_multiset([(1, "a@x.example", None)])


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("email string", "lack the column buyer"),
        ("buyer string, Reason string", "rename"),
    ],
)
def test_rejects_input_schema_that_would_cause_silent_data_loss(
    spark, schema, complaint
):
    with pytest.raises(ValueError, match=complaint):
        validate_table(empty_dataframe(spark, schema), BUYERS, {})
