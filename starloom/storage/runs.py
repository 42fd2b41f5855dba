"""Log-structured tables whose write cost scales with the batch size rather than the table size.

Each batch adds one folder, called a run, regardless of its keys. Size-tiered compaction merges runs
of similar size once enough have accumulated. As a result, both the number of times a row is
rewritten and the number of small folders in a table are logarithmic.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, input_file_name, lit, split

from starloom.operators.frames import get_latest_rows, empty_dataframe
from starloom.operators.joins import (
    prefilter_by_keys,
    lookup_join,
    adaptive_lookup_join,
)
from starloom.operators.ordering import cluster
from starloom.storage.ranges import read_near, record_key_ranges
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import WRITTEN_IN, Draft, Version

RUNS_PER_TIER = 8
# Runs of at least this size are not compacted, which bounds the compaction work for any one batch.
MAX_COMPACTION_BYTES = 8 * 2**30


def append_run(
    draft: Draft, name: str, rows: DataFrame, order: Sequence[str] = ()
) -> None:
    """Append a batch, sorting each file by ``order`` and recording key ranges for ``order[0]``."""
    while to_compact := _runs_to_compact(draft, name):
        merged_df = draft.read_paths(name, to_compact)
        if key := draft.tables[name].get("one_row_per"):
            merged_df = get_latest_rows(merged_df, key, WRITTEN_IN)
        draft.swap(name, to_compact, _cluster_or_rebalance(merged_df, order))
    draft.append(name, rows.sortWithinPartitions(*order) if order else rows)
    if order:
        record_key_ranges(draft, name, order[0])


def upsert_run(draft: Draft, name: str, rows: DataFrame, key: str) -> None:
    """Upsert ``rows``, which must be unique by ``key``. Call at most once per table and draft."""
    append_run(
        draft, name, rows.withColumn(WRITTEN_IN, lit(draft.number).cast("long")), [key]
    )
    draft.tables[name] = {**draft.tables[name], "one_row_per": key}


def delete_keys(
    draft: Draft, name: str, keys_df: DataFrame, order: Sequence[str]
) -> None:
    """Delete the rows matching ``keys_df``, rewriting only the affected runs."""
    if name not in draft:
        return
    run_id = element_at(split(input_file_name(), "/"), -2).alias("_run")
    candidates_df = read_near(draft, name, keys_df).select(*keys_df.columns, run_id)
    affected_runs = (
        lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")
        .select("_run")
        .distinct()
        .collect()
    )
    suffixes = tuple(f"/{row[0]}" for row in affected_runs)
    if folders := [
        folder for folder in draft.tables[name]["folders"] if folder.endswith(suffixes)
    ]:
        remaining_df = lookup_join(
            draft.read_paths(name, folders), keys_df, keys_df.columns, "left_anti"
        )
        draft.swap(name, folders, _cluster_or_rebalance(remaining_df, order))
        record_key_ranges(draft, name, order[0])


def read_keys(
    version: Version, name: str, keys_df: DataFrame, like: DataFrame
) -> DataFrame:
    """Read the rows matching a materialized batch of keys, avoiding a shuffle for small batches.

    If the table does not exist yet, the result is empty and has the schema of ``like``.
    """
    if name not in version:
        return empty_dataframe(version.spark, like.schema)
    matched_df = prefilter_by_keys(
        keys_df, keys_df.count(), read_near(version, name, keys_df), exactly=True
    )
    return version.visible(name, matched_df)


class IngestLedger:
    """Tracks every id ingested into a warehouse from one source, with no expiry.

    The ledger is committed together with the data, so replaying a batch is idempotent.
    """

    def __init__(
        self, draft: Draft, source: str, id_column: str = "message_id"
    ) -> None:
        self._draft = draft
        self._name = f"ledger/{source}"
        self._column = id_column

    def unseen(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Deduplicate the batch by id and drop ids that are already in the ledger."""
        deduped_df = scratch.keep(batch_df.dropDuplicates([self._column]))
        if self._name not in self._draft:
            return deduped_df
        ids_df = deduped_df.select(self._column)
        seen_df = read_keys(self._draft, self._name, ids_df, like=ids_df)
        return scratch.keep(
            adaptive_lookup_join(deduped_df, seen_df, self._column, "left_anti")
        )

    def record(self, unseen_df: DataFrame) -> None:
        append_run(
            self._draft, self._name, unseen_df.select(self._column), [self._column]
        )


def _cluster_or_rebalance(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return cluster(rows, order) if order else rows.hint("rebalance")


def _runs_to_compact(draft: Draft, name: str) -> list[str]:
    tiers = defaultdict(list)
    for folder in draft.tables[name]["folders"] if name in draft else ():
        size_bytes = draft.notes(name, folder).get("bytes", MAX_COMPACTION_BYTES)
        if size_bytes < MAX_COMPACTION_BYTES:
            tiers[int(math.log(size_bytes + 1, RUNS_PER_TIER))].append(folder)
    return next(
        (runs for _, runs in sorted(tiers.items()) if len(runs) >= RUNS_PER_TIER), []
    )
