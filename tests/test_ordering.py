"""Tests that partitioned ordering operators match a single window over the full dataset."""

from random import Random

import pytest
from pyspark.sql.functions import col, struct

from starloom.operators.ordering import (
    as_of_join,
    number_rows,
    rank_descending,
    scan_groups,
)
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe


@pytest.fixture(params=[1, 13])
def sliced_spark(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_scan_carries_state_across_partitions_of_skewed_group(sliced_spark):
    rng = Random(2)
    data = []
    for sort_key in [None, *range(600)]:
        group = rng.choice([None, 5, 5, 5, rng.randrange(40)])
        data.append((group, sort_key, sort_key if rng.random() < 0.03 else None))
    df = create_dataframe(sliced_spark, "g int, at int, v int", data)
    value_col = col("v")
    scanned_df = scan_groups(
        df, "g", ["at"], {"sum": value_col}, {"before": value_col}, {"after": value_col}
    )
    window = "OVER (PARTITION BY g ORDER BY at)"
    expected_df = df.selectExpr(
        "*",
        f"sum(v) {window}",
        f"lag(v) IGNORE NULLS {window}",
        f"lead(v) IGNORE NULLS {window}",
    )
    assert row_multiset(scanned_df) == row_multiset(expected_df)


def test_row_numbers_have_no_gaps_and_ties_share_rank(sliced_spark):
    values = Random(3).choices([7] * 10 + list(range(20)), k=400)
    df = create_dataframe(sliced_spark, "v int", [[value] for value in values])
    numbered_df = number_rows(df, ["v"], "n", start=100, step=-3)
    assert row_multiset(numbered_df) == row_multiset(
        (100 - 3 * index, v) for index, v in enumerate(sorted(values))
    )
    expected_ranks = [
        (value, 1 + sum(other > value for other in values)) for value in values
    ]
    assert row_multiset(rank_descending(df, "v", "rank")) == row_multiset(
        expected_ranks
    )


@pytest.mark.parametrize("forwards", [False, True])
def test_as_of_join_selects_nearest_event_and_allows_exact_matches(
    sliced_spark, forwards
):
    rng = Random(7)
    left_rows = [(rng.choice([1, 1, 2, 3]), rng.randrange(30)) for _ in range(300)]
    event_rows = [(rng.choice([1, 1, 2]), rng.randrange(5, 25), n) for n in range(30)]
    events_df = create_dataframe(sliced_spark, "k int, t int, n int", event_rows)
    events_df = events_df.select("k", struct("t", "n").alias("event"))
    left_df = create_dataframe(sliced_spark, "k int, t int", left_rows)

    def find_nearest_event(key, time):
        candidates = sorted(
            ((t, n) for k, t, n in event_rows if k == key), reverse=not forwards
        )
        return next(
            (n for t, n in candidates if (t >= time if forwards else t <= time)), None
        )

    joined_df = as_of_join(left_df, events_df, "k", col("t"), forwards).select(
        "k", "t", "event.n"
    )
    assert row_multiset(joined_df) == row_multiset(
        (key, time, find_nearest_event(key, time)) for key, time in left_rows
    )
