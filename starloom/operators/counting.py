"""Exact value counts with per-task memory that is bounded regardless of table size."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import has_fixed_width, quoted

VALUES_PER_TASK = 1_000_000
_BYTES_PER_TALLY = 16 * 2**20


def estimate_partition_count(spark: SparkSession, n_values: int) -> int:
    """Return enough partitions to use all cores, with at most ``VALUES_PER_TASK`` values each."""
    return max(ceil(n_values / VALUES_PER_TASK), spark.sparkContext.defaultParallelism)


def value_counts(values: DataFrame, n_values: int, name: str) -> DataFrame:
    """Return each distinct row with its count in ``name``. ``n_values`` is the input row count.

    A plain ``groupBy`` holds all distinct values of a file split, and then those of a shuffle
    partition, and both are sized by compressed bytes. Here each task pre-aggregates a few
    megabytes at a time, which still reduces a hot key to a few rows, and ``n_values`` determines
    the partition count of the final aggregation.
    """

    def count_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = table.column_names
        counts = table.group_by(keys, use_threads=False).aggregate([([], "count_all")])
        return counts.select([*keys, "count_all"]).to_batches()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BYTES_PER_TALLY:
                yield from count_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from count_batches(buffer)

    columns = [f"value_{i}" for i in range(len(values.columns))]
    renamed = values.toDF(*columns)
    partial_counts = renamed.selectExpr("*", "1L AS count_all")
    # Arrow cannot group by nested values.
    if has_fixed_width(
        values.select([quoted(c) for c, dtype in values.dtypes if dtype != "string"])
    ):
        partial_counts = renamed.mapInArrow(pre_aggregate, partial_counts.schema)
    repartitioned = partial_counts.repartition(
        estimate_partition_count(values.sparkSession, n_values), *columns
    )
    return (
        repartitioned.groupBy(*columns)
        .agg(F.sum("count_all"))
        .toDF(*values.columns, name)
    )
