"""Helpers for counting file scans in a job's physical plans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def planned_files(df: DataFrame) -> list[str]:
    """Return the file paths for each scan in the physical plan, after partition pruning."""
    paths = []
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            partitions = leaf.inputRDD().partitions()
            paths += {
                file.toPath().toUri().getPath()
                for partition in partitions
                for file in partition.files()
            }
    return paths


@contextmanager
def counting_scans(monkeypatch: pytest.MonkeyPatch) -> Iterator[Counter]:
    """Count scans per file across Parquet writes, ``count`` and ``collect`` calls.

    The yielded counter is populated only after the context exits.
    """
    scanned_paths, scan_counts = [], Counter()

    def track_scans(action):
        def wrapper(instance, *args, **kwargs):
            is_write = isinstance(instance, DataFrameWriter)
            scanned_paths.extend(planned_files(instance._df if is_write else instance))
            return action(instance, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "parquet"),
        (DataFrame, "count"),
        (DataFrame, "collect"),
    ]
    with monkeypatch.context() as patch:
        for cls, method_name in actions:
            patch.setattr(cls, method_name, track_scans(getattr(cls, method_name)))
        yield scan_counts
    scan_counts.update(scanned_paths)


def max_scan_count(scan_counts: Counter, df: DataFrame) -> int:
    """Return the highest scan count among a stored table's files."""
    return max(scan_counts[path] for path in planned_files(df))
