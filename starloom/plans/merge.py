"""Merge a CDC feed of upserts and deletes into a published dimension, enforcing its constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from starloom.operators.changes import (
    apply_changes,
    get_latest_changes,
    get_skipped_changes,
    get_valid_changes,
)
from starloom.operators.constraints import audit, require_valid
from starloom.operators.frames import union_all
from starloom.operators.joins import (
    prefilter_by_keys,
    count_keys_by_side,
    defer_broadcast,
)
from starloom.parallel import background
from starloom.plans.publish import quarantine_table_name, store_clustered
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.ranges import read_near
from starloom.storage.runs import IngestLedger, append_run, read_keys, upsert_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse

DELETE_REFUSED = "delete_refused"


def merge_log_name(name: str) -> str:
    """Return the name of the table logging each key's latest message, timestamp and ``outcome``."""
    return f"merges/{name}"


def merge_changes(
    warehouse: Warehouse, spec: SchemaSpec, name: str, feed: DataFrame
) -> Version:
    """Apply the latest change per key and publish a new version of the dimension, clustered by key.

    The outcome is ``inserted``, ``updated``, ``deleted``, ``absent`` (delete of an unknown key) or
    ``delete_refused`` (a stored row still references the key). Skipped messages and rejected
    deletes are written to ``quarantine/<table>_changes``. Messages that were already ingested or
    are older than the key's last merged change are ignored.
    """
    draft = warehouse.current().draft()
    stage_changes(draft, spec, name, feed)
    return draft.commit(enforced=spec)


def stage_changes(draft: Draft, spec: SchemaSpec, name: str, feed: DataFrame) -> None:
    """Stage the writes for ``merge_changes`` in a draft that may also contain other changes."""
    spark = draft.spark
    table = spec[name]
    key = spec[name].key_column
    ledger = IngestLedger(draft, f"{name}_changes")
    with Scratch(spark) as scratch, background(spark) as submit:
        messages = ledger.unseen(feed, scratch)
        submit(ledger.record, messages)
        changes_df = get_valid_changes(messages, table, spec.date_order)
        log_template_df = changes_df.select(
            key, "message_id", "changed_at", lit("").alias("outcome")
        )
        log_df = read_keys(
            draft, merge_log_name(name), changes_df.select(key), like=log_template_df
        )
        # Only logged changes have an outcome, so this skips keys whose latest change is logged.
        latest_df = get_latest_changes(
            changes_df.unionByName(log_df, True), key
        ).filter(isnull("outcome"))
        usage_df = _count_key_usage(draft, spec, table, changes_df, messages.count())
        outcomes_df = scratch.keep(_with_outcome(latest_df, usage_df, key))

        accepted_df = outcomes_df.filter(col("outcome") != DELETE_REFUSED)
        submit(
            store_clustered,
            draft,
            table,
            apply_changes(draft.read(name), accepted_df, key),
        )
        submit(
            upsert_run,
            draft,
            merge_log_name(name),
            outcomes_df.select(log_df.columns),
            key,
        )
        rejected_df = _rejected_changes(messages, outcomes_df, table)
        submit(append_run, draft, quarantine_table_name(f"{name}_changes"), rejected_df)
    if table.foreign_keys or table.uniques or table.checks or table.required != [key]:
        # The merge enforces the primary key and references to it; other constraints need an audit.
        required_tables = [name, *(fk.parent for fk in table.foreign_keys)]
        require_valid(audit(draft.read_all(required_tables), spec, [name]))


def _rejected_changes(
    messages: DataFrame, outcomes_df: DataFrame, table: TableSpec
) -> DataFrame:
    rejected_deletes_df = defer_broadcast(
        outcomes_df.filter(col("outcome") == DELETE_REFUSED)
    )
    reasons_df = rejected_deletes_df.selectExpr("message_id", "outcome AS reason")
    rejected_messages_df = defer_broadcast(messages).join(reasons_df, "message_id")
    return get_skipped_changes(messages, table).unionByName(rejected_messages_df)


def _count_key_usage(
    version: Version,
    spec: SchemaSpec,
    table: TableSpec,
    changes_df: DataFrame,
    change_count: int,
) -> DataFrame:
    """Count rows per changed key (``_stored``) and child rows per deleted key (``_children``)."""
    key = table.key_column

    def read_matching_keys(keys_df: DataFrame, name: str, column: str) -> DataFrame:
        lookup_keys_df = keys_df.select(col(key).alias(column))
        candidates_df = read_near(version, name, lookup_keys_df).select(column)
        return prefilter_by_keys(lookup_keys_df, change_count, candidates_df).toDF(key)

    existing_df = read_matching_keys(changes_df, table.name, key)
    deletes_df = changes_df.filter("is_deleted")
    child_key_dfs = [
        read_matching_keys(deletes_df, t.name, fk.columns[0])
        for t, fk in spec.links_to(table.name)
    ]
    return count_keys_by_side(
        {
            "_stored": existing_df,
            "_children": union_all([existing_df.limit(0), *child_key_dfs]),
        }
    )


def _with_outcome(changes_df: DataFrame, usage_df: DataFrame, key: str) -> DataFrame:
    key_exists = col("_stored") > 0
    outcome = (
        when(~col("is_deleted"), when(key_exists, "updated").otherwise("inserted"))
        .when(col("_children") > 0, DELETE_REFUSED)
        .when(key_exists, "deleted")
        .otherwise("absent")
    )
    joined_df = changes_df.join(defer_broadcast(usage_df), key, "left")
    return joined_df.withColumn("outcome", outcome).select(changes_df.columns)
