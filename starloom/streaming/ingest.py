"""Streaming ingestion of landed CSV files and new rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, sha2

from starloom.operators.cleaning import cast_to_schema
from starloom.operators.frames import all_not_null, alias_columns, union_with_label
from starloom.parallel import background
from starloom.plans.append import append_messages
from starloom.plans.publish import quarantine_table_name
from starloom.sources.csv_files import REJECTED_OUTCOMES, CsvImport, table_of_file
from starloom.specs.model import SchemaSpec
from starloom.storage.runs import append_run, read_keys
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse
from starloom.streaming.runner import StreamJob

LANDED_FILES = "landed_files"
_CONTENT = ["delivery_id", "table_name", "digest"]


def staging_table_name(name: str) -> str:
    return f"staging/{name}"


def append_stream(
    stream_df: DataFrame, warehouse: Warehouse, spec: SchemaSpec, name: str
) -> StreamJob:
    """Build a job that appends each message to a table exactly once, enforcing its constraints."""

    def commit_batch(batch_df: DataFrame) -> None:
        append_messages(warehouse, spec, {name: batch_df})

    return StreamJob(f"append_{name}", stream_df, warehouse, commit_batch)


def ingest_csv_stream(
    landed_df: DataFrame, warehouse: Warehouse, spec: SchemaSpec
) -> StreamJob:
    """Build a job that loads files into ``staging/<table>``, once per delivery, table and content.

    ``LANDED_FILES`` records every file with the SHA-256 of its text. Deduplication compares these
    digests rather than the text, so a redelivered file is never parsed.
    """

    def commit_batch(batch_df: DataFrame) -> None:
        draft = warehouse.current().draft()
        with Scratch(warehouse.spark) as scratch, background(warehouse.spark) as submit:
            hashed_df = batch_df.withColumn("digest", sha2("file_text", 256))
            incoming_df = scratch.keep(hashed_df.select("file_id", *_CONTENT))
            existing_df = read_keys(
                draft, LANDED_FILES, incoming_df.select("delivery_id"), like=incoming_df
            )
            submit(
                append_run,
                draft,
                LANDED_FILES,
                incoming_df.subtract(existing_df),
                ["delivery_id"],
            )
            deduped_df = incoming_df.groupBy(*_CONTENT).agg(
                F.min("file_id").alias("file_id")
            )
            loaded_df = existing_df.select(*_CONTENT).distinct()
            new_df = scratch.keep(
                deduped_df.join(loaded_df, _CONTENT, "left_anti").select("file_id")
            )
            csv_import = CsvImport.of(new_df.join(batch_df, "file_id"), spec).staged(
                scratch
            )
            outputs = {
                staging_table_name(name): df for name, df in csv_import.tables().items()
            }
            outputs[quarantine_table_name("csv_files")] = csv_import.quarantine()
            for name, df in outputs.items():
                submit(append_run, draft, name, df)
        draft.commit()

    files_df = landed_df.withColumn("table_name", table_of_file(spec)).filter(
        isnotnull("table_name")
    )
    return StreamJob("ingest_csv", files_df, warehouse, commit_batch)


def ingest_summary(version: Version, spec: SchemaSpec) -> DataFrame:
    """Count what ``ingest_csv_stream`` received, loaded and rejected per delivery and table."""
    keys = ["delivery_id", "table_name"]
    is_rejected = col("reason").isin(*REJECTED_OUTCOMES)
    file_aggs = alias_columns(
        landed_files=count("*"), distinct_files=count_distinct("digest")
    )
    quarantine_aggs = alias_columns(
        refused_files=count_if(is_rejected), ragged_records=count_if(~is_rejected)
    )
    load_aggs = alias_columns(
        loaded_records=count("*"), keyless_records=count_if(~col("keyed"))
    )
    records_by_table = {
        table.name: cast_to_schema(
            version.read(staging_table_name(table.name)), table, spec.date_order
        ).select("delivery_id", all_not_null(table.required).alias("keyed"))
        for table in spec.tables
    }
    landed_df = version.read(LANDED_FILES).groupBy(*keys).agg(*file_aggs)
    quarantined_df = (
        version.read(quarantine_table_name("csv_files"))
        .groupBy(*keys)
        .agg(*quarantine_aggs)
    )
    staged_df = (
        union_with_label(records_by_table, "table_name").groupBy(*keys).agg(*load_aggs)
    )
    summary_df = (
        landed_df.join(quarantined_df, keys, "left")
        .join(staged_df, keys, "left")
        .fillna(0)
    )
    return summary_df.select(
        *landed_df.columns,
        "refused_files",
        "loaded_records",
        "ragged_records",
        "keyless_records",
    )
