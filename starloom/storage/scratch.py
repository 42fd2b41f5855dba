"""Intermediate tables materialized in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the innermost ``scratch_scope``, or else the shared folder."""
    return f"{_scope.get() or shared_folder(spark)}/starloom-{uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _local_folder()
    return folder.rstrip("/")


@cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="starloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


class Scratch:
    """A new folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = new_folder(spark)

    def keep(self, rows: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows`` as Parquet to truncate lineage and get accurate size statistics.

        The output is partitioned by ``apart_by``, which enables partition pruning on those
        columns. Partition columns come last in the returned DataFrame.
        """
        path = f"{self.folder}/{uuid4().hex}"
        rows.write.partitionBy(*apart_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        fs, jpath = hadoop_path(self._spark, self.folder)
        fs.delete(jpath, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scope whose intermediate tables and temporary warehouses are deleted on exit.

    Any result that depends on them must be written or collected within the block.
    """
    with Scratch(spark) as scratch:
        token = _scope.set(scratch.folder)
        try:
            yield scratch
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows that a lazy result depends on, leaving cleanup to ``scratch_scope``."""
    return Scratch(rows.sparkSession).keep(rows)
