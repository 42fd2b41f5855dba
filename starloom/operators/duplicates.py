"""Deduplication and record linkage: duplicate rows, duplicate keys and shared contact values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from starloom.operators.cleaning import nullify_redundant_raw, cast_preserving_raw
from starloom.operators.frames import all_not_null, alias_columns
from starloom.operators.graphs import connected_components
from starloom.operators.joins import defer_broadcast, adaptive_lookup_join
from starloom.specs.model import TableSpec
from starloom.storage.scratch import materialize


def find_duplicate_rows(
    raw_df: DataFrame, table: TableSpec, date_order: str = "dmy"
) -> DataFrame:
    """Return rows that are duplicates after casting, ignoring those missing a required value.

    ``copies`` counts a row's occurrences and ``spellings`` its distinct raw representations.
    """
    typed_df = nullify_redundant_raw(
        cast_preserving_raw(raw_df[table.column_names], table, date_order), table
    )
    variant_counts = typed_df.groupBy(typed_df.columns).count()
    copies = F.sum(when(all_not_null(table.required), col("count")))
    row_counts = variant_counts.groupBy(*table.column_names).agg(
        *alias_columns(copies=copies, spellings=count("*"))
    )
    return row_counts.filter("copies > 1")


def deduplicate_by_completeness(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the most non-blank values per key, with the key's row count in ``copies``.

    Ties go to the row that sorts first, nulls last. Values from different rows are never merged.
    """
    non_key_columns = [name for name in df.columns if name != key]
    blank_flags = [
        when(trim(col(name).cast("string")) != "", 0).otherwise(1)
        for name in non_key_columns
    ]
    tiebreakers = [
        expr for name in non_key_columns for expr in (isnull(name), col(name))
    ]
    most_complete = F.min(struct(sum(blank_flags, lit(0)), *tiebreakers))
    return (
        df.groupBy(key)
        .agg(*alias_columns(best=most_complete, copies=count(key)))
        .filter("copies > 0")
        .select(
            key, *[col("best")[name].alias(name) for name in non_key_columns], "copies"
        )
    )


def group_linked_records(
    df: DataFrame, key: str, match_columns: Sequence[Column]
) -> DataFrame:
    """Cluster uniquely keyed rows that match transitively on any of ``match_columns``.

    Returns the integer key, the cluster's lowest key as ``master``, and ``group_size``. Nulls
    never match. Rows sharing a value are linked only to the one with the lowest key, so a value
    shared by n rows produces n - 1 edges.
    """
    nodes = materialize(
        df.select(*alias_columns(node=key, values=array(*match_columns)))
    )
    node_values = nodes.select(
        "node", posexplode("values").alias("kind", "value")
    ).dropna()
    hubs = node_values.groupBy("kind", "value").agg(
        *alias_columns(hub=F.min("node"), holders=count("*"))
    )
    edges = adaptive_lookup_join(
        node_values, hubs.filter("holders > 1"), ["kind", "value"]
    ).filter("node != hub")
    labels = connected_components(edges.select(*alias_columns(a="node", b="hub")))
    key_type = df.schema[key].dataType
    clusters = labels.groupBy("label").agg(
        *alias_columns(master=F.min("node"), group_size=count("*"))
    )
    return nodes.join(
        defer_broadcast(adaptive_lookup_join(labels, clusters, "label")), "node", "left"
    ).select(
        col("node").alias(key),
        coalesce("master", "node").cast(key_type).alias("master"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
