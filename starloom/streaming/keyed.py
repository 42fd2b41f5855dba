"""Streaming jobs for tables with one row per key. Each batch reads and writes only its own keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from starloom.operators.changes import (
    get_latest_changes,
    get_skipped_changes,
    get_valid_changes,
)
from starloom.operators.cleaning import cast_to_schema
from starloom.operators.frames import alias_columns
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import cluster
from starloom.parallel import background
from starloom.plans.publish import quarantine_table_name
from starloom.specs.model import TableSpec
from starloom.storage.runs import IngestLedger, append_run, read_keys, upsert_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse
from starloom.streaming.runner import StreamJob


def latest_state_table_name(name: str) -> str:
    return f"latest/{name}"


def inserts_table_name(name: str) -> str:
    return f"inserted/{name}"


def taken_keys_table_name(name: str) -> str:
    return f"taken/{name}"


def violations_table_name(name: str) -> str:
    return f"violations/{name}"


def track_latest_state(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    date_order: str = "dmy",
) -> StreamJob:
    """Upsert the latest change for each key into ``latest/<table>``.

    Deletes are kept as ``is_deleted`` tombstones so a late, older upsert cannot restore the key.
    """
    key = table.key_column
    source = f"{table.name}_state"
    state_table = latest_state_table_name(table.name)

    def commit_batch(batch_df: DataFrame) -> None:
        draft = warehouse.current().draft()
        ledger = IngestLedger(draft, source)
        with Scratch(warehouse.spark) as scratch, background(warehouse.spark) as submit:
            messages = ledger.unseen(batch_df, scratch)
            submit(ledger.record, messages)
            submit(
                append_run,
                draft,
                quarantine_table_name(source),
                get_skipped_changes(messages, table),
            )
            changes = get_valid_changes(messages, table, date_order)
            current_state = read_keys(
                draft, state_table, changes.select(key), like=changes
            )
            upsert_run(
                draft,
                state_table,
                get_latest_changes(current_state.unionByName(changes), key),
                key,
            )
        draft.commit()

    return StreamJob(source, stream_df, warehouse, commit_batch)


def enforce_primary_key(
    stream_df: DataFrame,
    existing_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    date_order: str = "dmy",
) -> StreamJob:
    """Insert the earliest received message for each new key and record the rest as violations.

    ``existing_df`` holds the rows whose keys are already in use. The first batch persists those
    keys and later batches do not read it. An out-of-order message that was received before the
    inserted row for its key replaces that row, which then becomes a violation.
    """
    key = table.key_column
    source = f"{table.name}_inserts"
    inserts_table = inserts_table_name(table.name)
    taken_keys_table = taken_keys_table_name(table.name)

    def commit_batch(batch_df: DataFrame) -> None:
        draft = warehouse.current().draft()
        ledger = IngestLedger(draft, source)
        if taken_keys_table not in draft:
            append_run(
                draft,
                taken_keys_table,
                cluster(existing_df.select(key), [key], unique=True),
                [key],
            )
        with Scratch(warehouse.spark) as scratch, background(warehouse.spark) as submit:
            messages = ledger.unseen(
                cast_to_schema(batch_df, table, date_order), scratch
            )
            submit(ledger.record, messages)
            batch_keys = messages.select(key)
            prior_inserts = read_keys(draft, inserts_table, batch_keys, like=messages)
            existing_keys = read_keys(
                draft, taken_keys_table, batch_keys, like=batch_keys
            )
            resolved = scratch.keep(
                _resolve_key_conflicts(
                    messages.unionByName(prior_inserts), existing_keys, key
                )
            )
            is_inserted = col("verdict") == "inserted"
            submit(
                upsert_run,
                draft,
                inserts_table,
                resolved.filter(is_inserted).drop("verdict"),
                key,
            )
            submit(
                append_run,
                draft,
                violations_table_name(table.name),
                resolved.filter(~is_inserted),
            )
        draft.commit()

    return StreamJob(source, stream_df, warehouse, commit_batch)


def _resolve_key_conflicts(
    candidates: DataFrame, existing_keys: DataFrame, key: str
) -> DataFrame:
    first_message_id = F.min(struct("received_at", "message_id"))["message_id"]
    key_status = (
        candidates.groupBy(key)
        .agg(first_message_id.alias("_first"))
        .join(existing_keys.withColumn("_in_use", lit(True)), key, "left")
    )
    verdict = (
        when(isnull(key), "no_key")
        .when(col("_in_use"), "key_exists")
        .when(col("message_id") == col("_first"), "inserted")
        .otherwise("key_taken")
    )
    return lookup_join(candidates, key_status, key).select(
        *candidates.columns, verdict.alias("verdict")
    )


def insert_verdicts(version: Version, table: TableSpec) -> DataFrame:
    """Return each message's ``enforce_primary_key`` verdict and the message now holding its key."""
    key = table.key_column
    inserted = version.read(inserts_table_name(table.name)).select(
        "message_id",
        key,
        *alias_columns(verdict=lit("inserted"), holder_message_id="message_id"),
    )
    violations = version.read(violations_table_name(table.name)).select(
        "message_id", key, "verdict"
    )
    key_holders = inserted.select(key, "holder_message_id")
    return inserted.unionByName(lookup_join(violations, key_holders, key, "left"))
