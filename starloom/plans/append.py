"""Append feed messages to published tables while enforcing their constraints.

Appended rows keep their ``message_id``. Rejected messages are written to
``quarantine/<table>_feed`` with their raw values and a ``verdict``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from starloom.operators.cleaning import (
    RAW_COLUMN,
    restore_raw_columns,
    fill_defaults,
    cast_preserving_raw,
)
from starloom.operators.constraints import breaks
from starloom.operators.frames import (
    all_not_null,
    case_when,
    require_columns_absent,
    union_all,
)
from starloom.operators.joins import (
    MAX_BROADCAST_KEYS,
    bitmap_contains,
    prefilter_by_keys,
    fits_bitmap,
    count_keys_by_side,
    adaptive_lookup_join,
)
from starloom.parallel import background, parallel_map
from starloom.plans.publish import append_sorted, quarantine_table_name
from starloom.specs.model import Constraint, ForeignKey, SchemaSpec, TableSpec
from starloom.storage.ranges import read_near
from starloom.storage.runs import IngestLedger, append_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse

APPENDED = "appended"

# Takes a table name and lookup keys, and returns the key columns of all matching rows.
# The result may also include non-matching rows.
KeyFinder = Callable[[str, DataFrame], DataFrame]


def feed_quarantine_name(name: str) -> str:
    return quarantine_table_name(f"{name}_feed")


def append_messages(
    warehouse: Warehouse, spec: SchemaSpec, feeds: Mapping[str, DataFrame]
) -> Version:
    """Atomically append a batch of messages, keyed by target table.

    A child row may reference a parent in the same batch. Previously ingested messages are
    skipped, so the append is idempotent and safe to retry after an interruption.
    """
    draft = warehouse.current().draft()
    stage_appends(draft, spec, feeds)
    return draft.commit(enforced=spec)


def stage_appends(
    draft: Draft, spec: SchemaSpec, feeds: Mapping[str, DataFrame]
) -> None:
    """Stage the writes for ``append_messages``, using the batch's keys to prune the files read."""
    if unknown_tables := sorted(feeds.keys() - set(spec.table_names)):
        raise ValueError(f"{spec.name} has no table {', '.join(unknown_tables)}")
    spark = draft.spark
    snapshot = Version(draft.warehouse, draft.number, draft.tables)
    ledgers = {name: IngestLedger(draft, f"{name}_feed") for name in feeds}
    accepted_by_table: dict[str, DataFrame] = {}

    def find_keys(name: str, keys_df: DataFrame) -> DataFrame:
        sources = [accepted_by_table[name]] if name in accepted_by_table else []
        if name in snapshot:
            non_nullable = set(keys_df.columns) <= set(spec[name].required)
            sources.append(
                read_near(snapshot, name, keys_df)
                if non_nullable
                else snapshot.read(name)
            )
        elif name not in feeds:
            raise KeyError(f"{draft.warehouse.root} has no table {name} to point to")
        return union_all(
            df.select(keys_df.columns) for df in sources or [keys_df.limit(0)]
        )

    with Scratch(spark) as scratch, background(spark) as submit:
        unseen_futures = {
            name: submit(ledgers[name].unseen, feeds[name], scratch) for name in feeds
        }

        def stage_table(table: TableSpec) -> None:
            name = table.name
            messages = unseen_futures[table.name].result()
            submit(ledgers[name].record, messages)
            validated_df = scratch.keep(
                validate_messages(messages, table, spec, find_keys)
            )
            is_valid = col("verdict") == APPENDED
            accepted_df = validated_df.filter(is_valid).drop(
                RAW_COLUMN, "verdict", "sent_at", "received_at"
            )
            submit(append_sorted, draft, table, accepted_df)
            submit(
                append_run,
                draft,
                feed_quarantine_name(name),
                restore_raw_columns(validated_df.filter(~is_valid)),
            )
            accepted_by_table[name] = accepted_df

        for level in spec.levels():
            parallel_map(
                spark, stage_table, [table for table in level if table.name in feeds]
            )


def validate_messages(
    messages: DataFrame, table: TableSpec, spec: SchemaSpec, find_keys: KeyFinder
) -> DataFrame:
    """Cast deduplicated messages as in an initial load and add a ``verdict`` column.

    The verdict is the first that applies: ``no_key``, ``key_exists`` (already stored),
    ``repeated_key`` (duplicated within the batch), the name of a violated foreign key or check
    constraint, or ``appended``.
    """
    require_columns_absent(messages, ["verdict"])
    batch_size = messages.count()
    typed_df = flagged_df = cast_preserving_raw(
        fill_defaults(messages, table), table, spec.date_order
    )
    verdict_cases = [(~all_not_null(table.required), "no_key")]

    def load_existing_keys(constraint: Constraint) -> tuple[DataFrame, bool]:
        """Return the keys to validate a constraint against and whether to use a bitmap lookup."""
        name, columns = table.name, constraint.columns
        if isinstance(constraint, ForeignKey):
            name = constraint.parent
            columns = spec[constraint.parent].primary_key.columns
        batch_keys_df = typed_df.select(*constraint.columns).toDF(*columns)
        candidates_df = find_keys(name, batch_keys_df)
        is_large_fk_lookup = (
            isinstance(constraint, ForeignKey) and batch_size > MAX_BROADCAST_KEYS
        )
        use_bitmap = is_large_fk_lookup and fits_bitmap(batch_keys_df, candidates_df)
        existing_df = (
            candidates_df
            if use_bitmap
            else prefilter_by_keys(
                batch_keys_df, batch_size, candidates_df, exactly=True
            )
        )
        return existing_df.toDF(*constraint.columns), use_bitmap

    key_constraints = [*table.unique_keys, *table.foreign_keys]
    existing_keys = dict(
        zip(
            key_constraints,
            parallel_map(messages.sparkSession, load_existing_keys, key_constraints),
        )
    )
    for index, key in enumerate(table.unique_keys):
        stored_count_col = f"_taken_{index}"
        batch_count_col = f"_copies_{index}"
        sides = {
            stored_count_col: existing_keys[key][0],
            batch_count_col: typed_df.select(*key.columns),
        }
        conflicts_df = count_keys_by_side(sides).filter(
            f"{stored_count_col} + {batch_count_col} > 1"
        )
        flagged_df = adaptive_lookup_join(flagged_df, conflicts_df, key.columns, "left")
        verdict_cases += [
            (col(stored_count_col) > 0, "key_exists"),
            (col(batch_count_col) > 1, "repeated_key"),
        ]
    for index, fk in enumerate(table.foreign_keys):
        flag_col, (parent_keys_df, use_bitmap) = f"_parent_{index}", existing_keys[fk]
        if use_bitmap:
            flagged_df = bitmap_contains(flagged_df, parent_keys_df, flag_col)
        else:
            parent_keys_df = parent_keys_df.withColumn(flag_col, lit(True))
            flagged_df = adaptive_lookup_join(
                flagged_df, parent_keys_df, fk.columns, "left"
            )
        verdict_cases.append(
            (expr(f"{flag_col} IS NOT TRUE") & all_not_null(fk.columns), fk.name)
        )
    verdict_cases += [(breaks(check), check.name) for check in table.checks]
    return flagged_df.select(
        *typed_df.columns, case_when(verdict_cases, APPENDED).alias("verdict")
    )


def message_verdicts(version: Version, name: str) -> DataFrame:
    """Return the verdict of every message sent to a table, whether appended or quarantined."""
    appended_df = version.read(name).filter(isnotnull("message_id"))
    return appended_df.select("message_id", lit(APPENDED).alias("verdict")).unionByName(
        version.read(feed_quarantine_name(name)).select("message_id", "verdict")
    )
