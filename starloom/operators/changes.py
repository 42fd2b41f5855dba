"""Change feeds: the latest state per key, the history of some values, and differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.text import ascii_lower
from starloom.operators.cleaning import (
    as_received,
    fill_defaults,
    typed,
    typed_beside_raw,
)
from starloom.operators.frames import keep_where, named, one_row_each, reserve
from starloom.operators.joins import measured
from starloom.operators.ordering import as_of_join, scan_groups
from starloom.specs.model import TableSpec


def usable_changes(
    feed: DataFrame, table: TableSpec, date_order: str = "dmy"
) -> DataFrame:
    """The upserts and deletes that have a key, with ``changed_at`` and ``is_deleted``.

    A change's time is ``sent_at``, or else ``received_at``. A delete carries no values.
    """
    rows = typed(fill_defaults(feed, table), table, date_order)
    deleted = ascii_lower(col("change_kind")) == "delete"
    values = [name for name in table.column_names if name != table.key_column]
    return keep_where(rows, _skip_reason(table).isNull()).select(
        table.key_column,
        "message_id",
        *named(changed_at=coalesce("sent_at", "received_at"), is_deleted=deleted),
        *[when(~deleted, col(name)).alias(name) for name in values],
    )


def skipped_changes(feed: DataFrame, table: TableSpec) -> DataFrame:
    """The other messages as received, with the ``reason``: ``no_key`` or ``unknown_kind``."""
    reserve(feed, ["reason"])
    judged = typed_beside_raw(feed, table).withColumn("reason", _skip_reason(table))
    return as_received(judged.filter(isnotnull("reason")))


def _skip_reason(table: TableSpec) -> Column:
    known = ascii_lower(col("change_kind")).isin("upsert", "delete")
    return (
        when(isnull(table.key_column), "no_key")
        .when(known, None)
        .otherwise("unknown_kind")
    )


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Per key, the change with the greatest time and then ``message_id``."""
    others = [name for name in changes.columns if name != key]
    latest = max_by(struct(*others), struct("changed_at", "message_id"))
    return changes.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def apply_changes(rows: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """A uniquely keyed table after one change per key: upserts replace rows, deletes drop them."""
    carried = [name for name in rows.columns if name in latest.columns]
    upserts = latest.filter(~col("is_deleted")).select(carried)
    untouched = rows.join(measured(latest), key, "left_anti")
    return untouched.unionByName(upserts, True).select(rows.columns)


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key and column whose value differs between two uniquely keyed tables.

    An absent row counts as all null. An added or removed row also gets a line for its key
    column, so that it shows even when it has no values.
    """
    values = [name for name in old.columns if name != key]
    paired = old.select(key, struct(*values).alias("old")).join(
        new.select(key, struct(*values).alias("new")), key, "full"
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )

    def line(name: str, before: Column, after: Column, differs: Column) -> list[Column]:
        return named(
            column_name=lit(name),
            change_type=change,
            old_value=before.cast("string"),
            new_value=after.cast("string"),
            differs=differs,
        )

    lines = [line(key, lit(None), lit(None), change != "changed")]
    for name in values:
        before, after = col("old")[name], col("new")[name]
        lines.append(line(name, before, after, ~before.eqNullSafe(after)))
    changed = paired.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(key, one_row_each(lines)).filter("differs").drop("differs")


def value_history(
    start: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """One row per unbroken period in which a key exists with the same ``tracked`` values.

    ``start`` holds the rows before any change; their period has a null ``valid_from``.
    ``valid_to`` is null while a period is current. Of changes with equal times, the greatest
    ``message_id`` counts.
    """
    values = struct(*tracked).alias("values")
    state = struct((~col("is_deleted")).alias("present"), values)
    moments = changes.groupBy(key, "changed_at").agg(
        max_by(state, "message_id").alias("state")
    )
    initial = start.select(
        key, struct(lit(True).alias("present"), values).alias("state")
    )
    timeline = scan_groups(
        moments.unionByName(initial, True),
        key,
        ["changed_at"],
        previous={"before": col("state")},
    )
    turns = timeline.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    periods = scan_groups(
        turns,
        key,
        ["changed_at"],
        running={"version_no": col("state.present").cast("int")},
        following={"valid_to": col("changed_at")},
    )
    return periods.filter("state.present").select(
        key,
        col("version_no").cast("int"),
        "state.values.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def with_values_of_the_time(
    rows: DataFrame, history: DataFrame, key: str, time: Column
) -> DataFrame:
    """Add what a ``value_history`` holds for each row's key at its ``time``; nulls if absent."""
    values = history.drop(key, "valid_from", "valid_to").columns
    periods = history.select(
        key, struct("valid_from", "valid_to", *values).alias("event")
    )
    end = col("event.valid_to")
    current = when(end.isNull() | (time < end), col("event"))
    paired = as_of_join(rows, periods, key, time)
    return paired.select(*rows.columns, *[current[name].alias(name) for name in values])
