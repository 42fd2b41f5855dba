"""File pruning for sorted tables, based on min/max key statistics.

Parquet statistics also allow data skipping, but only after a task has opened each file, and a very
large table has hundreds of thousands of files. Each version therefore records the range of an
integer key per folder and, for multi-file folders, references a listing of per-file ranges.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import IntegralType

from starloom.operators.frames import alias_columns, union_with_label
from starloom.storage import files
from starloom.storage.warehouse import Draft, Version

# If more files than this are in range, read whole folders instead of collecting every file name.
MAX_NAMED_FILES = 20_000
_RANGES_PER_BATCH = 4096
_LISTING_SCHEMA = "file_name string, min_key {0}, max_key {0}"

KeyRange = tuple[int, int]


def record_key_ranges(
    draft: Draft, name: str, key: str, listed_in: str | None = None
) -> None:
    """Record min/max ``key`` statistics for folders that lack them. Non-integer keys are skipped.

    If the table was just written as a single folder, ``listed_in`` can name a table containing its
    ``file_listing`` to avoid another scan.
    """
    for folder in draft.tables[name]["folders"]:
        if draft.notes(name, folder).get("key") == key:
            continue
        df = draft.read_paths(name, [folder])
        if not isinstance(df.schema[key].dataType, IntegralType):
            return
        ranges_df = df.select(
            "_metadata.file_name", *alias_columns(min_key=key, max_key=key)
        )
        listing = None
        aggs = alias_columns(min_key=F.min("min_key"), max_key=F.max("max_key"))
        if listed_in:
            (listing,) = draft.tables[listed_in]["folders"]
        elif (
            files.count_matches(draft.spark, draft.warehouse.path(folder), "*.parquet")
            > 1
        ):
            listing = draft.write(
                f"ranges/{name}", ranges_df.groupBy("file_name").agg(*aggs)
            )
        if listing:
            ranges_df = _read_listing(draft, name, key, listing)
        low, high = ranges_df.agg(*aggs).first()
        draft.add_notes(name, folder, key=key, low=low, high=high, listing=listing)


def read_key_range(
    version: Version, name: str, key: str, low: int, high: int
) -> DataFrame:
    """Read rows with ``key`` in ``[low, high]``. Folders without key statistics are not pruned."""
    paths = _overlapping_paths(version, name, key, [(low, high)])
    return version.read_paths(name, paths).filter(col(key).between(low, high))


def read_near(version: Version, name: str, keys_df: DataFrame) -> DataFrame:
    """Read the files that may contain the keys in ``keys_df``, which must be non-null.

    The keys are binned into a bounded number of ranges, so a few outliers do not force a scan of
    everything between them.
    """
    stats = [version.notes(name, folder) for folder in version.tables[name]["folders"]]
    key_stats = [
        s for s in stats if s.get("key") in keys_df.columns and s["low"] is not None
    ]
    if not key_stats or (len(stats) == 1 and not stats[0]["listing"]):
        return version.read_paths(name, version.tables[name]["folders"])
    key = key_stats[0]["key"]
    low = min(s["low"] for s in key_stats)
    high = max(s["high"] for s in key_stats)
    bin_id = floor((col(key) - float(low)) * (_RANGES_PER_BATCH / (high - low + 1)))
    bins_df = (
        keys_df.filter(col(key).between(low, high))
        .groupBy(bin_id)
        .agg(F.min(key), F.max(key))
    )
    spans = sorted((min_key, max_key) for _, min_key, max_key in bins_df.collect())
    return version.read_paths(name, _overlapping_paths(version, name, key, spans))


def _overlapping_paths(
    version: Version, name: str, key: str, spans: Sequence[KeyRange]
) -> list[str]:
    """Return the folders and files that may overlap the sorted, disjoint ranges in ``spans``."""

    def overlaps(low: int | None, high: int | None) -> bool:
        index = (
            len(spans)
            if low is None
            else bisect_left(spans, low, key=lambda span: span[1])
        )
        return index < len(spans) and spans[index][0] <= high

    folders, listings = [], {}
    for folder in version.tables[name]["folders"]:
        stats = version.notes(name, folder)
        if stats.get("key") != key:
            folders.append(folder)
        elif overlaps(stats["low"], stats["high"]):
            if stats["listing"]:
                listings[folder] = _read_listing(version, name, key, stats["listing"])
            else:
                folders.append(folder)
    if not listings:
        return folders
    in_range = (col("min_key") <= spans[-1][1]) & (col("max_key") >= spans[0][0])
    candidates = (
        union_with_label(listings, "folder")
        .filter(in_range)
        .limit(MAX_NAMED_FILES + 1)
        .collect()
    )
    if len(candidates) > MAX_NAMED_FILES:
        return [*folders, *listings]
    return folders + [
        f"{folder}/{file}" for folder, file, *bounds in candidates if overlaps(*bounds)
    ]


def _read_listing(version: Version, name: str, key: str, listing: str) -> DataFrame:
    schema = _LISTING_SCHEMA.format(version.schema(name)[key].dataType.simpleString())
    return version.spark.read.schema(schema).parquet(version.warehouse.path(listing))
