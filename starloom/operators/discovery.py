"""Infer candidate keys, foreign keys and functional dependencies from the data itself."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from starloom.functions.text import normalize_for_comparison
from starloom.operators.counting import estimate_partition_count, value_counts
from starloom.operators.frames import (
    all_not_null,
    literal_at_index,
    filter_without_pushdown,
    create_local_dataframe,
    alias_columns,
    explode_rows,
    total,
    union_all,
    pad_groups,
)
from starloom.operators.joins import prefilter_by_keys
from starloom.operators.ordering import cumulative_histogram, quantile
from starloom.operators.profiling import melt
from starloom.operators.star import Star
from starloom.storage.scratch import Scratch

# Repartition by a single (anchor) column only if none of its values has more rows than this.
MAX_ANCHOR_ROWS = 1_000_000

ColumnSubset = tuple[str, ...]


class _DuplicateStats(NamedTuple):
    """A column subset's number of duplicated values, their total rows and largest group size."""

    values: int = 0
    rows: int = 0
    largest: int = 0


def discover_foreign_keys(
    tables: Mapping[str, DataFrame], threshold: float = 0.9
) -> DataFrame:
    """Compute the containment of each pair of string columns that share a value.

    A foreign key is ``proposed`` if both the containment and the parent's uniqueness reach
    ``threshold``. To avoid pairwise joins, each value is tagged with the set of columns that
    contain it, and only the totals per set are exploded into pairs.
    """
    columns = [
        (t, c)
        for t, df in tables.items()
        for c, dtype in df.dtypes
        if dtype == "string"
    ]
    names = [f"{table}.{column}" for table, column in columns]
    counts = (
        melt(tables, columns)
        .withColumn("value", normalize_for_comparison(col("value")))
        .groupBy("column_no", "value")
        .agg(count_if(col("value") != "").alias("rows"))
        .filter("rows > 0")
    )
    containing_columns = sort_array(
        collect_list("column_no").over(Window.partitionBy("value"))
    )
    overlaps = (
        counts.withColumn("holders", containing_columns)
        .groupBy(col("column_no").alias("child"), "holders")
        .agg(*alias_columns(rows=F.sum("rows"), values=F.count("*")))
        .withColumn("parent", explode("holders"))
        .groupBy("child", "parent")
        .agg(*alias_columns(rows=F.sum("rows"), values=F.sum("values")))
    )
    # A column paired with itself gives that column's totals.
    is_self_pair = col("child") == col("parent")
    row_count = col("rows")
    child_rows = F.max(when(is_self_pair, row_count)).over(Window.partitionBy("child"))
    uniqueness = F.max(when(is_self_pair, col("values") / row_count)).over(
        Window.partitionBy("parent")
    )
    pairs = overlaps.select(
        *alias_columns(
            child_column=literal_at_index("child", names),
            parent_column=literal_at_index("parent", names),
            child_rows=child_rows,
            matched_rows=row_count,
            containment=row_count / child_rows,
            parent_uniqueness=uniqueness,
        )
    )
    proposed = least("containment", "parent_uniqueness") >= threshold
    return pairs.filter("child_column != parent_column").withColumn(
        "proposed", proposed
    )


def profile_candidate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the uniqueness of each subset of ``columns``, ignoring rows where any is null.

    A row that is unique on some columns is unique on every superset of them, so the search runs
    bottom-up and groups only the rows duplicated on a combination's most selective subset.
    """
    stats: dict[ColumnSubset, _DuplicateStats] = {}
    with Scratch(rows.sparkSession) as scratch:
        non_null_rows = scratch.keep(
            filter_without_pushdown(rows.select(*columns), all_not_null(columns))
        )
        n_rows = non_null_rows.count()
        duplicates_by_size = {}
        for size in range(1, len(columns) + 1):
            subsets_by_plan = defaultdict(list)
            for subset in combinations(columns, size):
                subsets_by_plan[_plan_subset_check(subset, stats, n_rows)].append(
                    subset
                )
            duplicate_dfs = []
            for (filter_columns, anchor), subsets in subsets_by_plan.items():
                candidate_rows = non_null_rows
                if filter_columns:
                    values = duplicates_by_size[len(filter_columns)].filter(
                        col("key_columns") == ",".join(filter_columns)
                    )[filter_columns]
                    duplicate_rows = prefilter_by_keys(
                        values,
                        stats[filter_columns].values,
                        non_null_rows,
                        exactly=True,
                    )
                    candidate_rows = scratch.keep(duplicate_rows)
                duplicate_dfs.append(_shared_values(candidate_rows, subsets, anchor))
            duplicates_by_size[size] = scratch.keep(union_all(duplicate_dfs))
            measures = F.count("*"), F.sum("size"), F.max("size")
            totals = duplicates_by_size[size].groupBy("key_columns").agg(*measures)
            stats_by_label = {
                label: _DuplicateStats(*counts) for label, *counts in totals.collect()
            }
            stats |= {
                s: stats_by_label.get(",".join(s), _DuplicateStats())
                for s in combinations(columns, size)
            }

    def build_row(subset: ColumnSubset, duplicates: _DuplicateStats) -> tuple:
        distinct = n_rows - duplicates.rows + duplicates.values
        largest = duplicates.largest or min(n_rows, 1)
        uniqueness = distinct / n_rows if n_rows else None
        return (
            ",".join(subset),
            distinct,
            duplicates.rows,
            largest,
            uniqueness,
            not duplicates.rows,
        )

    schema = (
        "key_columns string, distinct_values bigint, clashing_rows bigint, largest_group bigint, "
        "uniqueness double, is_key boolean"
    )
    return create_local_dataframe(
        rows.sparkSession, schema, [build_row(*entry) for entry in stats.items()]
    )


def _plan_subset_check(
    subset: ColumnSubset, stats: Mapping[ColumnSubset, _DuplicateStats], n_rows: int
) -> tuple[ColumnSubset, ColumnSubset]:
    """Choose columns whose duplicates prefilter the rows, or else a column to repartition by."""
    proper_subsets = [cols for cols in stats if set(cols) < set(subset)]
    # Prefiltering to duplicate rows costs a join, which is only worthwhile if it drops most rows.
    if selective := [cols for cols in proper_subsets if stats[cols].rows < n_rows / 2]:
        return min(selective, key=lambda cols: stats[cols].rows), ()
    low_skew = [
        cols
        for cols in proper_subsets
        if len(cols) == 1 and stats[cols].largest <= MAX_ANCHOR_ROWS
    ]
    return (), min(low_skew, key=lambda cols: stats[cols].largest, default=())


def _shared_values(
    rows: DataFrame, subsets: Sequence[ColumnSubset], anchor: ColumnSubset
) -> DataFrame:
    """Return each subset's duplicate values, labelled by ``key_columns`` and counted in ``size``.

    Subsets with a common ``anchor`` column share one shuffle on it. With or without an anchor,
    the partition count scales with the number of values, so task size stays bounded.
    """
    non_anchor_columns = [name for name in rows.columns if name not in anchor]

    def project_subset(subset: ColumnSubset) -> list[Column]:
        values = [
            when(lit(name in subset), col(name)).alias(name)
            for name in non_anchor_columns
        ]
        return [lit(",".join(subset)).alias("key_columns"), *values]

    n_values = rows.count() * len(subsets)
    if not anchor:
        exploded = rows.select(explode_rows(map(project_subset, subsets)))
        return value_counts(exploded, n_values, "size").filter("size > 1")
    repartitioned = rows.repartition(
        estimate_partition_count(rows.sparkSession, n_values), *anchor
    )
    exploded = repartitioned.select(*anchor, explode_rows(map(project_subset, subsets)))
    return (
        exploded.groupBy(exploded.columns)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )


def find_dependency_violations(rows: DataFrame, key: str, dependent: str) -> DataFrame:
    """Return ``key`` values that map to several ``dependent`` values, with the most common one."""
    pairs = rows.groupBy(key, dependent).agg(
        count_if(all_not_null([key, dependent])).alias("_rows")
    )
    count = col("_rows")
    return (
        pairs.filter(count > 0)
        .groupBy(col(key).alias("key_value"))
        .agg(
            *alias_columns(
                partner_count=F.count("*"),
                fact_rows=F.sum(count),
                main_partner=F.min(struct(-count, dependent))[dependent],
                stray_rows=F.sum(count) - F.max(count),
            )
        )
        .filter("partner_count > 1")
    )


def profile_foreign_key_fanout(star: Star) -> DataFrame:
    """Profile each foreign key's fan-out (facts per dimension row), including unreferenced rows.

    Quantiles are exact. They come from a fan-out histogram, which stays small because n facts
    produce at most about sqrt(2n) distinct fan-outs.
    """
    foreign_keys = star.spec.fact.foreign_keys
    names = [fk.name for fk in foreign_keys]
    fact_keys = star.facts().select(
        posexplode(array(*[fk.columns[0] for fk in foreign_keys])).alias("link", "key"),
        lit(1).alias("load"),
    )
    dimension_keys = [
        star.dimension(fk.parent, columns=[]).select(
            *alias_columns(
                link=lit(i), key=star.spec[fk.parent].key_column, load=lit(0)
            )
        )
        for i, fk in enumerate(foreign_keys)
    ]
    histogram = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("link", "key")
        .agg(F.sum("load").alias("load"))
        .groupBy(literal_at_index("link", names).alias("constraint_name"), "load")
        .agg(*alias_columns(parents=F.count("*"), lowest_key=F.min("key")))
    )
    histogram = pad_groups(histogram, "constraint_name", names)
    fanout = col("load")
    parent_count = col("parents")
    return (
        cumulative_histogram(histogram, ["constraint_name"], "load", "parents")
        .groupBy("constraint_name")
        .agg(
            *alias_columns(
                parent_rows=total(parent_count),
                unused_parents=total(when(fanout == 0, parent_count)),
                median_load=quantile("load", 50),
                p99_load=quantile("load", 99),
                max_load=F.max(fanout),
                top_key=max_by("lowest_key", fanout),
                top_share=try_divide(F.max(fanout), F.sum(fanout * parent_count)),
            )
        )
    )
