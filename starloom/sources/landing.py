"""Read landing folders as one row per file, the input to the CSV and workbook imports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    input_file_name,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from starloom.operators.frames import alias_columns
from starloom.storage.files import listed_paths

CSV_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, received_at timestamp_ntz, "
    "file_name string, file_text string"
)
WORKBOOK_FILES_SCHEMA = (
    "file_id bigint, received_at timestamp_ntz, file_name string, file_bytes binary"
)


def landed_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as bytes. IDs are path hashes, so they are deterministic."""
    return _landed(spark, folder).withColumnRenamed("content", "file_bytes")


def landed_csv_files(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read every file under ``folder`` as text. Files in the same directory form one delivery.

    Invalid UTF-8 bytes become replacement characters, so an unexpected binary file is ignored
    or rejected like any other file instead of failing the import.
    """
    if encoding.upper() == "UTF-8":
        text = make_valid_utf8(col("content").cast("string"))
    else:
        text = decode("content", encoding)
    return _landed(spark, folder).withColumn("file_text", text).drop("content")


def file_identity(path: Column) -> list[Column]:
    """Derive ``file_id``, ``delivery_id`` and ``file_name`` from a file's URI."""
    escaped_name = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    return alias_columns(
        file_id=xxhash64(path),
        delivery_id=xxhash64(regexp_replace(path, "/[^/]*$", "")),
        file_name=url_decode(escaped_name),
    )


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    content_df = scan_df.select(
        *alias_columns(path=input_file_name()), "modificationTime", "content"
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are reported.
    empty_df = listed_paths(scan_df).join(
        content_df.select("path"), "path", "left_anti"
    )
    files_df = content_df.unionByName(
        empty_df.withColumn("content", lit(b"")), allowMissingColumns=True
    )
    file_id, delivery_id, file_name = file_identity(col("path"))
    received_at = col("modificationTime").cast("timestamp_ntz").alias("received_at")
    return files_df.select(
        file_id, delivery_id, received_at, file_name, "path", "content"
    )
