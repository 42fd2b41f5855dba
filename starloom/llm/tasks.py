"""Run NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.storage.files import hadoop_path
from starloom.storage.scratch import shared_folder

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Any]

_PACKAGE = Path(__file__).resolve().parents[1]
_SHIP_LOCK = Lock()
_contexts_with_package: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors and lower the Arrow batch size unless already configured.

    The default batch size is 64 MB, and the JVM and the Python worker each hold two copies.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, unless submitted as an archive."""
    with _SHIP_LOCK:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        fs, target = hadoop_path(
            spark, f"{shared_folder(spark)}/starloom-{uuid4().hex}.zip"
        )
        stream = fs.create(target, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(target).toString())
        _contexts_with_package.add(spark.sparkContext)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def apply_arrow_udf(
    spark: SparkSession,
    column: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to slices of ``column`` and return a struct column matching ``schema``."""
    prepare_session(spark)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @arrow_udf(struct_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield _to_record_batch(
                    compute(batch[row_slice]), arrow_schema
                ).to_struct_array()
        _release_memory()

    return process_slices(column)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append the struct's fields as top-level columns, dropping existing columns of the same name."""
    temp_col = f"_{uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    field_names = rows.schema[temp_col].dataType.names
    return rows.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def map_partition_slices(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition, passing its rows in slices sized by ``text`` length."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return compute(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], slice_size)
        )

    return _map_batches(rows, process_slices, schema)


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray] | None],
    schema: str,
) -> DataFrame:
    """Group rows by ``keys`` and apply ``compute`` to each group with at least two rows.

    Keys must be non-null integers, and the caller must bound the group size. Groups are sliced
    from sorted batches, which is much cheaper than ``applyInArrow`` when most groups are tiny.
    """

    def process_groups(groups: list[pa.RecordBatch]) -> Iterator[Columns]:
        results = [
            result for group in groups if len(group) > 1 and (result := compute(group))
        ]
        if results:
            yield [np.concatenate(parts) for parts in zip(*results)]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending, last_key = [], None
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = 1 + np.flatnonzero(
                (key_values[1:] != key_values[:-1]).any(axis=1)
            )
            groups = [
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            ]
            if key_values[0].tolist() == last_key:
                groups[0] = pa.concat_batches([pending.pop(), groups[0]])
            yield from process_groups(pending + groups[:-1])
            pending = groups[-1:]
            last_key = key_values[-1].tolist()
        yield from process_groups(pending)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return _map_batches(sorted_rows, process_partition, schema)


def _map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
