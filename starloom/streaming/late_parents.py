"""Buffer child rows until their parent arrives on another stream or the wait times out.

A row matches parent messages with the same join key that were received within ``max_wait`` before
or after it, and is released with the earliest match. ``HELD`` rows are pending; ``RELEASED`` and
``EXPIRED`` rows are settled. If a parent message is delivered out of order, the affected settled
rows are corrected, so the outcome never depends on batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from starloom.operators.cleaning import converted
from starloom.operators.frames import alias_columns, union_all
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import as_of_join
from starloom.parallel import background, parallel_map
from starloom.plans.publish import quarantine_table_name
from starloom.specs.model import Field
from starloom.storage.buckets import BucketedTable, day_bucket
from starloom.storage.runs import IngestLedger, append_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse
from starloom.streaming.runner import StreamJob, interval

HELD = "held"
RELEASED = "released"
EXPIRED = "expired"
PARENTS = "parents"
KEYLESS_QUARANTINE = quarantine_table_name("keyless")


def match_late_parents(
    children: DataFrame,
    parents: DataFrame,
    warehouse: Warehouse,
    join_key: Field,
    max_wait: timedelta = timedelta(hours=48),
) -> StreamJob:
    """Join a child stream to a parent stream on the raw ID column ``join_key``.

    The output keeps the raw columns and adds ``parent_key``, ``parent_message_id``, ``released_at``
    and ``outcome``: ``ready`` (the parent had already arrived), ``waited`` or ``expired``.
    """
    parent_events = parents.select("message_id", "received_at", join_key.name)
    combined = children.withColumn("_is_parent", lit(False)).unionByName(
        parent_events.withColumn("_is_parent", lit(True)), allowMissingColumns=True
    )
    keyed_stream = combined.withColumn("parent_key", converted(join_key))
    return StreamJob(
        "late_parents",
        keyed_stream,
        warehouse,
        _Matcher(warehouse, max_wait).commit_batch,
    )


def expire_pending(warehouse: Warehouse) -> Version:
    """Expire all pending rows once the streams have ended."""
    draft = warehouse.current().draft()
    pending = draft.read(HELD)
    with background(warehouse.spark) as submit:
        submit(
            _weekly_bucketed_table(draft, EXPIRED).write,
            pending.withColumn("outcome", lit(EXPIRED)),
        )
        submit(draft.replace, HELD, pending.limit(0))
    return draft.commit()


def _weekly_bucketed_table(draft: Draft, name: str) -> BucketedTable:
    return BucketedTable(draft, name, day_bucket("received_at", days=7))


@dataclass(frozen=True)
class _Matcher:
    warehouse: Warehouse
    patience: timedelta

    def commit_batch(self, batch_df: DataFrame) -> None:
        spark = self.warehouse.spark
        draft = self.warehouse.current().draft()
        with Scratch(spark) as scratch, background(spark) as submit:

            def ingest_new_messages(side: str) -> DataFrame:
                ledger = IngestLedger(draft, side)
                messages = batch_df.filter(col("_is_parent") == (side == PARENTS)).drop(
                    "_is_parent"
                )
                messages = ledger.unseen(messages, scratch)
                submit(ledger.record, messages)
                return messages

            children, parents = parallel_map(
                spark, ingest_new_messages, ["children", PARENTS]
            )
            has_key = isnotnull("parent_key")
            submit(append_run, draft, KEYLESS_QUARANTINE, children.filter(~has_key))
            max_received_at = (
                children.unionByName(parents).agg(F.max("received_at")).scalar()
            )
            parents = parents.filter(has_key).select(
                "parent_key", "message_id", "received_at"
            )

            candidates = self._open_rows(draft, children.filter(has_key), parents)
            stored_parents, _ = _weekly_bucketed_table(draft, PARENTS).near(
                self._days_in_reach(candidates), like=parents
            )
            submit(_weekly_bucketed_table(draft, PARENTS).write, parents)
            matched = self._match(
                candidates, stored_parents.unionByName(parents), scratch
            )
            is_overdue = col("received_at") + interval(self.patience) < max_received_at
            outcome = coalesce("outcome", when(is_overdue, EXPIRED).otherwise(HELD))
            changed = scratch.keep(matched.withColumn("outcome", outcome))

            submit(_upsert_output, draft, RELEASED, changed, isnotnull("released_at"))
            submit(_upsert_output, draft, EXPIRED, changed, col("outcome") == EXPIRED)
            submit(
                draft.replace,
                HELD,
                changed.filter(col("outcome") == HELD).drop("_settled"),
            )
        draft.commit()

    def _days_in_reach(self, messages: DataFrame) -> DataFrame:
        """Return every date on which these messages could have a match, as ``received_at``."""
        day = col("received_at").cast("date")
        window_days = self.patience.days + 1
        days = messages.select(day.alias("received_at")).distinct()
        return days.select(
            explode(sequence(day - window_days, day + window_days)).alias("received_at")
        )

    def _open_rows(
        self, draft: Draft, children: DataFrame, parents: DataFrame
    ) -> DataFrame:
        """Return new and pending rows, plus ``_settled`` rows a new parent may match better."""
        default_columns = alias_columns(
            parent_message_id=lit(None).cast("long"),
            outcome=lit(HELD),
            released_at=lit(None).cast("timestamp_ntz"),
        )
        new_rows = children.select("*", *default_columns)
        if HELD not in draft:
            return new_rows.withColumn("_settled", lit(False))
        days = self._days_in_reach(parents)
        settled_dfs = [
            _weekly_bucketed_table(draft, name).near(days, like=new_rows)[0]
            for name in (RELEASED, EXPIRED)
        ]
        new_keys = parents.select("parent_key").distinct()
        reopened = lookup_join(
            union_all(settled_dfs), new_keys, "parent_key", "left_semi"
        )
        pending = new_rows.unionByName(draft.read(HELD))
        return pending.withColumn("_settled", lit(False)).unionByName(
            reopened.withColumn("_settled", lit(True))
        )

    def _match(
        self, candidates: DataFrame, parents: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Join each row to the earliest parent in its window, dropping unchanged settled rows."""
        max_wait = interval(self.patience)
        received_at = col("received_at")
        parent_events = parents.select(
            "parent_key", struct("received_at", "message_id").alias("event")
        )
        joined = as_of_join(
            candidates,
            parent_events,
            "parent_key",
            received_at - max_wait,
            forwards=True,
            scratch=scratch,
        )
        parent_received_at = col("event.received_at")
        has_match = parent_received_at <= received_at + max_wait
        best_parent_id = when(has_match, col("event.message_id"))
        is_unchanged = col("_settled") & best_parent_id.eqNullSafe(
            col("parent_message_id")
        )
        match_columns = {
            "parent_message_id": best_parent_id,
            "outcome": when(parent_received_at <= received_at, "ready").when(
                has_match, "waited"
            ),
            "released_at": when(has_match, greatest(parent_received_at, received_at)),
        }
        return (
            joined.filter(~is_unchanged)
            .withColumns(match_columns)
            .select(candidates.columns)
        )


def _upsert_output(
    draft: Draft, name: str, changed: DataFrame, belongs: Column
) -> None:
    """Upsert the changed rows matching ``belongs``, rewriting only buckets with a corrected row."""
    output = _weekly_bucketed_table(draft, name)
    upserts = changed.filter(belongs).drop("_settled")
    corrected = changed.filter("_settled")
    existing_df, buckets = output.near(corrected, like=upserts)
    output.write(
        upserts.unionByName(existing_df.join(corrected, "message_id", "left_anti")),
        buckets,
    )
