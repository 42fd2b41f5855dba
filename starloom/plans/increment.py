"""Incrementally load a prepared star schema, one batch across all feeds at a time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.parallel import background
from starloom.plans.append import stage_appends
from starloom.plans.merge import stage_changes
from starloom.plans.replay import stage_replay
from starloom.specs.model import SchemaSpec
from starloom.storage.runs import IngestLedger
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse


def load_batch(
    warehouse: Warehouse,
    spec: SchemaSpec,
    feeds: Mapping[str, DataFrame],
    batch_no: int,
) -> Version:
    """Atomically apply a batch of messages, keyed by target table.

    A dimension feed is merged if it has a ``change_kind`` column, and appended otherwise. New and
    quarantined facts whose parent rows exist are then loaded with this ``batch_no``. The remaining
    facts are held in quarantine with a reason. Previously ingested messages are skipped.
    """
    if unknown_tables := sorted(feeds.keys() - set(spec.table_names)):
        raise ValueError(f"{spec.name} has no table {', '.join(unknown_tables)}")
    draft = warehouse.current().draft()
    fact_name = spec.fact.name
    dimension_feeds = {name: feed for name, feed in feeds.items() if name != fact_name}
    cdc_feeds = {
        name: feed
        for name, feed in dimension_feeds.items()
        if "change_kind" in feed.columns
    }
    ledger = IngestLedger(draft, f"{fact_name}_feed")
    with Scratch(draft.spark) as scratch, background(draft.spark) as submit:
        unseen_future = (
            submit(ledger.unseen, feeds[fact_name], scratch)
            if fact_name in feeds
            else None
        )
        for name, feed in cdc_feeds.items():
            stage_changes(draft, spec, name, feed)
        stage_appends(
            draft,
            spec,
            {n: feed for n, feed in dimension_feeds.items() if n not in cdc_feeds},
        )
        new_facts_df = (
            unseen_future.result().drop("sent_at", "received_at")
            if unseen_future
            else None
        )
        if new_facts_df is not None:
            submit(ledger.record, new_facts_df)
        stage_replay(draft, spec, fact_name, new_facts_df, batch_no=lit(batch_no))
    return draft.commit(enforced=spec)
