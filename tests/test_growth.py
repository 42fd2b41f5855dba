"""Test that jobs minimise the number of fact table shuffles and the width of shuffled rows."""

import re

import pytest

from starloom.operators import joins
from starloom.operators.screening import validate_table
from starloom.operators.star import Star
from starloom.specs.retail import DIMENSIONS, FACTS, KEYS, RETAIL
from tests.support.answers import row_multiset, final_plan
from tests.support.frames import create_dataframe


def test_smallest_dimensions_are_joined_last(spread_spark):
    row_counts = {"cust_id": 20, "ord_id": 40, "prod_id": 10, "ship_id": 50}
    tables = {
        table.name: spread_spark.range(row_counts[table.key_column]).selectExpr(
            f"int(id) AS {table.key_column}",
            f"concat('{table.key_column}', id) AS of_{table.name}",
        )
        for table in DIMENSIONS
    }
    tables[FACTS.name] = spread_spark.range(10).selectExpr(
        *[f"int(id) AS {key}" for key in KEYS]
    )
    wide_df = Star(RETAIL, tables).wide()
    reverse_join_order = re.findall(r"Join \[(\w+)#", final_plan(wide_df))
    assert reverse_join_order == ["prod_id", "cust_id", "ord_id", "ship_id"]
    assert row_multiset(wide_df) == row_multiset(
        [n] * 4 + [f"{key}{n}" for key in KEYS] for n in range(10)
    )


@pytest.mark.parametrize("bound", [0, 1])
def test_fact_validation_avoids_shuffle_when_parent_bitmaps_fit_broadcast_threshold(
    spread_spark, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    parent_keys_df = create_dataframe(
        spread_spark, "k int, published boolean", [[1, True], [2, False]]
    )
    fact_rows = [
        ["Cust_1", order_id, "Prod_1", "SHP_1"]
        for order_id in ("Ord_1", "Ord_2", "Ord_3", None)
    ]
    raw_df = create_dataframe(
        spread_spark, ", ".join(f"{key} string" for key in KEYS), fact_rows
    )
    validation = validate_table(
        raw_df, FACTS, {table.name: parent_keys_df for table in DIMENSIONS}
    )
    shuffled_joins = re.findall(
        "SortMergeJoin|ShuffledHashJoin", final_plan(validation.rows)
    )
    assert len(shuffled_joins) == (0 if bound else len(DIMENSIONS))
    assert row_multiset(validation.accepted()[KEYS]) == row_multiset([[1, 1, 1, 1]])
    expected_rejections = [
        ["Ord_2", "rejected_parent"],
        ["Ord_3", "no_parent"],
        [None, "null_id"],
    ]
    assert row_multiset(validation.rejected()["ord_id", "reason"]) == row_multiset(
        expected_rejections
    )
