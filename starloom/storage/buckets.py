"""Time-bucketed tables that are updated incrementally.

Each bucket holds consecutive days. Data arrives mostly in time order, so a batch affects few
buckets and its cost scales with the batch size rather than the table's full history.
"""

from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, unix_date

from starloom.operators.frames import empty_dataframe
from starloom.storage.warehouse import Draft

BUCKETS = 4096
MAX_FOLDERS_PER_BUCKET = 32


def day_bucket(column: str, days: int = 1) -> Column:
    return pmod(floor(unix_date(col(column).cast("date")) / days), lit(BUCKETS))


class BucketedTable:
    """The table ``name`` in a draft, partitioned by ``bucket_expr``."""

    def __init__(self, draft: Draft, name: str, bucket_expr: Column) -> None:
        self.draft = draft
        self.name = name
        self.bucket = bucket_expr

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket ids of ``rows``. At most ``BUCKETS`` values are collected."""
        return {row[0] for row in rows.select(self.bucket).distinct().collect()}

    def near(self, rows: DataFrame, like: DataFrame) -> tuple[DataFrame, set[int]]:
        """Return the existing rows in the buckets affected by ``rows``, and those bucket ids.

        If the table does not exist yet, the result is empty and has the schema of ``like``.
        """
        if self.name not in self.draft:
            return empty_dataframe(self.draft.spark, like.schema), set()
        buckets = self.touched_by(rows)
        return self.draft.read_buckets(self.name, buckets), buckets

    def write(self, rows: DataFrame, replacing: Collection[int] = ()) -> None:
        """Append rows, overwriting the buckets in ``replacing`` and compacting fragmented ones."""
        folders = (
            self.draft.tables[self.name]["folders"] if self.name in self.draft else {}
        )
        counts = Counter(
            bucket for bucket in folders.values() if bucket not in replacing
        )
        if to_compact := {
            bucket for bucket in counts if counts[bucket] >= MAX_FOLDERS_PER_BUCKET
        }:
            rows = rows.unionByName(self.draft.read_buckets(self.name, to_compact))
        self.draft.write_buckets(
            self.name, rows, self.bucket, to_compact.union(replacing)
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite the affected buckets by applying ``combine`` to their existing and new rows."""
        existing_df, buckets = self.near(rows, like=rows)
        self.write(combine(existing_df.unionByName(rows)), replacing=buckets)
