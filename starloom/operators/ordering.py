"""Order-dependent operations that never move a whole table or group into a single task.

Rows are range-partitioned evenly by the sort key. Each partition is processed independently, and
one summary row per partition carries state across partition boundaries.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType

from starloom.operators.frames import alias_columns, quoted
from starloom.operators.joins import adaptive_lookup_join
from starloom.storage.scratch import Scratch, materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def cluster(
    rows: DataFrame, order: Sequence[Column | str], unique: bool = False
) -> DataFrame:
    """Range-partition the rows by ``order`` and sort within each partition.

    Unless the sort key is ``unique``, a tiebreaker is added so that a skewed value can span
    adjacent partitions.
    """
    if unique:
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)
    salted_df = rows.withColumn("_tie", _row_partition_hash(rows)).repartitionByRange(
        *order, "_tie"
    )
    return salted_df.drop("_tie").sortWithinPartitions(*order)


def _row_partition_hash(rows: DataFrame) -> Column:
    """Return a hash of the row's numeric, string and date values and its source partition ID.

    The partition ID separates identical rows from different partitions. Unlike a random salt, the
    hash is deterministic, so a retried task sends each row to the same partition.
    """
    hashed_types = (NumericType, StringType, DateType)
    hash_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, hashed_types)
    ]
    return expr(f"hash({', '.join(['spark_partition_id()', *hash_cols])})")


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Prepend a column ``name`` that numbers the rows in sort order, from ``start`` by ``step``."""
    if step == 0:
        raise ValueError("step must not be 0")
    indexed_df = materialize(
        cluster(rows, order).withColumn("_at", monotonically_increasing_id())
    )
    partition_id = shiftright("_at", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    row_index = offset + col("_at").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return indexed_df.select((start + step * row_index).alias(name), *rows.columns)


def rank_descending(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add the descending rank by ``column`` as ``name``. Ties share a rank, as in SQL ``RANK``."""
    numbered_df = number_rows(rows, [desc(column)], "_place")
    ranks_df = numbered_df.groupBy(column).agg(F.min("_place").alias(name))
    return adaptive_lookup_join(numbered_df.drop("_place"), ranks_df, column)


def scan_groups(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute window functions over groups of any size, sorted ascending by ``order``.

    Each mapping is keyed by output column name. ``running`` computes a cumulative sum through the
    current row. ``previous`` and ``following`` take the nearest non-null value before and after it.
    """
    running = running or {}
    previous = previous or {}
    following = following or {}
    partitioned_df = (scratch or Scratch(rows.sparkSession)).keep(
        rows.repartitionByRange(group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    context_df = _cross_slice_context(
        partitioned_df, group, order, running, previous, following
    )
    context_df = broadcast(
        context_df.withColumnsRenamed({group: "_of_group", "_slice": "_of_slice"})
    )
    # The coalesce keeps the group out of the hash join key. With a non-integer key, a broadcast
    # allocates a memory page of up to 64 MB regardless of row count.
    same_group = f"coalesce({quoted(group)} = _of_group, {quoted(group)} <=> _of_group)"
    join_condition = expr(f"_slice = _of_slice AND {same_group}")
    asc_window, desc_window = _asc_desc_windows([group, "_slice"], order)
    results = {}
    for name, value in running.items():
        local_sum = F.sum(value).over(
            asc_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        results[name] = coalesce(local_sum + col(f"_{name}"), local_sum, f"_{name}")
    for exprs, window in ((previous, asc_window), (following, desc_window)):
        for name, value in exprs.items():
            results[name] = coalesce(
                last(value, True).over(_preceding_rows(window)), f"_{name}"
            )
    return partitioned_df.join(context_df, join_condition, "left").select(
        *rows.columns, *alias_columns(**results)
    )


def _cross_slice_context(
    partitioned_df: DataFrame,
    group: str,
    order: Sequence[str],
    running: Mapping[str, Column],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """For groups that span partitions, compute the values carried into each from the others."""
    asc_window, desc_window = _asc_desc_windows([group], ["_slice"])
    agg_exprs, carry_exprs = {}, {}
    for name, value in running.items():
        agg_exprs[name] = F.sum(value)
        carry_exprs[f"_{name}"] = F.sum(name).over(_preceding_rows(asc_window))
    for exprs, agg_func, window in (
        (previous, max_by, asc_window),
        (following, min_by, desc_window),
    ):
        for name, value in exprs.items():
            agg_exprs[name] = agg_func(value, when(value.isNotNull(), struct(*order)))
            carry_exprs[f"_{name}"] = last(name, True).over(_preceding_rows(window))
    partition_count = count("*").over(Window.partitionBy(group))
    return (
        partitioned_df.groupBy(group, "_slice")
        .agg(*alias_columns(**agg_exprs))
        .select(group, "_slice", *alias_columns(**carry_exprs, _parts=partition_count))
        .filter("_parts > 1")
    )


def _asc_desc_windows(
    partition_cols: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    window = Window.partitionBy(*partition_cols)
    return window.orderBy(*order), window.orderBy(*map(desc, order))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(
    rows: DataFrame,
    events_df: DataFrame,
    join_key: str,
    as_of_time: Column,
    forwards: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Join each row to the latest ``event`` for its key at or before ``as_of_time``.

    With ``forwards``, use the earliest event at or after that time instead. ``events_df`` has the
    join key and ``event``, a struct that sorts by its first field, the event time. Rows and events
    are unioned into one sorted timeline, because a range join would pair every row of a hot key
    with every one of its events.
    """
    event_time = col("event")[events_df.schema["event"].dataType.names[0]]
    left_df = rows.select(
        "*",
        *alias_columns(
            _at=as_of_time, _later=lit(not forwards), _tie=_row_partition_hash(rows)
        ),
    )
    right_df = events_df.select(
        join_key, *alias_columns(_at=event_time, _later=lit(forwards), _event="event")
    )
    scan_kwargs = {"following" if forwards else "previous": {"nearest": col("_event")}}
    order = ["_at", "_later", "_event", "_tie"]
    timeline_df = scan_groups(
        left_df.unionByName(right_df, True),
        join_key,
        order,
        scratch=scratch,
        **scan_kwargs,
    )
    return timeline_df.filter("_event IS NULL").select(
        *rows.columns, *alias_columns(event="nearest")
    )


def top_per_group(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark applies the limit per task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def cumulative_histogram(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add cumulative and total weights for ``quantile``. Expects one row per group and value."""
    window = Window.partitionBy(*group_cols)
    return histogram_df.withColumns(
        {
            "_reached": F.sum(weight_col).over(window.orderBy(value_col)),
            "_all": F.sum(weight_col).over(window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value in a cumulative histogram that covers ``percent`` of the rows."""
    return F.min(when(col("_reached") * 100 >= col("_all") * percent, col(value_col)))
