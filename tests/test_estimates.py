"""Test that estimates stay within their documented error bounds."""

from collections import Counter

from pyspark.sql.functions import expr

from starloom.operators.sketches import hot_keys, range_bounds
from starloom.specs.retail import KEYS
from tests.support.answers import parametrize_queries


def get_non_null_keys(answer, table, column):
    rows = answer.sql(f"SELECT key_value FROM {table} WHERE kind = '{column}'")
    return rows["key_value"].drop_null().to_pylist()


def assert_bounds_are_even(rows, keys):
    rows = sorted(rows, key=lambda row: row["bound_no"])
    assert [row["bound_no"] for row in rows] == (list(range(1, 32)) if keys else [])
    assert [row["bound_key"] for row in rows] == sorted(
        row["bound_key"] for row in rows
    )
    for row in rows:
        bound, quantile = row["bound_key"], row["bound_no"] / 32
        assert bound in keys and row["keyed_rows"] == len(keys)
        assert sum(key < bound for key in keys) <= (quantile + 0.002) * len(keys) + 1
        assert sum(key <= bound for key in keys) >= (quantile - 0.002) * len(keys) - 1


def assert_hot_keys_are_found(rows, keys):
    counts = Counter(keys)
    tolerance = 0.0025 * len(keys)
    assert {row["key_value"] for row in rows} >= {
        k for k, n in counts.items() if n >= 2 * tolerance
    }
    for row in rows:
        assert counts[row["key_value"]] >= tolerance and row["keyed_rows"] == len(keys)
        assert abs(row["row_estimate"] - counts[row["key_value"]]) <= tolerance


@parametrize_queries("approx_key_cardinality", datasets=("sf0.01", "awkward", "empty"))
def test_cardinality_estimates_are_within_five_percent(answer):
    assert len(answer.rows) == 12
    for column in KEYS:
        fact_keys, dimension_keys = (
            get_non_null_keys(answer, t, column)
            for t in ("fact_keys", "dimension_keys")
        )
        keys_by_side = {
            "fact": fact_keys,
            "dimension": dimension_keys,
            "either": fact_keys + dimension_keys,
        }
        for row in (row for row in answer.rows if row["column_name"] == column):
            keys = keys_by_side.pop(row["side"])
            assert row["keyed_rows"] == len(keys)
            assert abs(row["distinct_estimate"] - len(set(keys))) <= 0.05 * len(
                set(keys)
            )


@parametrize_queries("approx_cluster_bounds", "approx_hot_keys")
def test_range_bounds_and_hot_keys_are_accurate_for_every_key_column(answer):
    check = (
        assert_hot_keys_are_found if "hot" in answer.query else assert_bounds_are_even
    )
    for column in KEYS:
        rows = [row for row in answer.rows if row["column_name"] == column]
        check(rows, get_non_null_keys(answer, "fact_keys", column))


def test_merged_sketches_stay_accurate_with_many_null_keys(spark):
    key_expr = """CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN -5 WHEN id % 131 = 0 THEN 7
                  WHEN id % 281 = 0 THEN 8 ELSE hash(id) END AS k"""
    df = spark.range(0, 300_000, 1, 12).select(expr(key_expr))
    keys = df.toArrow()["k"].drop_null().to_pylist()
    assert_bounds_are_even(range_bounds(df, "k", 32).collect(), keys)
    assert_hot_keys_are_found(hot_keys(df, "k").collect(), keys)
