"""Parquet input: a folder with one ``<table>.parquet`` file or directory per table."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import quoted
from starloom.parallel import parallel_map
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.files import is_folder

BYTES_PER_MICRO_BATCH = 256 * 2**30
_MIN_SCAN_TASKS = 16
_ROWS_PER_CHUNK = 1024


def raw_schema(table: TableSpec) -> str:
    """Return the DDL schema of a table's extract: IDs and dates are strings, numbers are typed."""
    return ", ".join(
        f"{quoted(field.name)} {'string' if field.id_rule or field.type == 'date' else field.type}"
        for field in table.fields
    )


def feed_schema(table: TableSpec, changes: bool = False) -> str:
    """Return the DDL schema of a table's insert feed, or its change feed if ``changes`` is set.

    ``message_id`` and ``received_at`` are set by the ingestion log and are never null.
    ``sent_at`` uses the sender's clock and can be null or wrong. Messages can be redelivered.
    """
    envelope = "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"
    return f"{envelope}, {'change_kind string, ' if changes else ''}{raw_schema(table)}"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with the given schema, or infer the schema from its files."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files and inferring their schemas in parallel."""
    names = list(names)
    return dict(
        zip(
            names,
            parallel_map(spark, lambda name: read_table(spark, folder, name), names),
        )
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few partitions to use even a modest number of cores.

    This is worthwhile before joins and writes. Larger scans are returned unchanged.
    """
    num_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism, _MIN_SCAN_TASKS
    )
    if scan_df.rdd.getNumPartitions() * 2 > num_partitions:
        return scan_df
    chunked_df = scan_df.selectExpr(
        "*", f"_metadata.row_index div {_ROWS_PER_CHUNK} AS _run"
    )
    return chunked_df.repartition(num_partitions, "_run").drop("_run")


def read_extract(
    spark: SparkSession, folder: str, spec: SchemaSpec
) -> dict[str, DataFrame]:
    """Read a schema's raw tables with all their columns, ready for loading."""
    tables = read_tables(spark, folder, spec.table_names)
    fact_names = [name for name in tables if not spec.links_to(name)]
    return {
        **tables,
        **{name: repartition_small_scan(tables[name]) for name in fact_names},
    }


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with an explicit schema."""
    path = f"{folder}/{name}.parquet"
    if not is_folder(spark, path):
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        path = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(path)
