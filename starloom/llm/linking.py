"""Shared helpers for both near-duplicate searches: tiling skewed buckets and clustering by edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.frames import alias_columns
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch

TILE_COLUMNS = ["bucket", "low", "high"]


def plan_block_layouts(members: DataFrame, block_weight: int) -> DataFrame:
    """Compute the number of blocks per ``bucket`` from its members' ``group`` and ``weight``.

    Members of the same group need not be compared, so each bucket's largest group by weight gets
    dedicated blocks.
    """
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(struct("weight", "group"))
    return group_weights.groupBy("bucket").agg(
        *alias_columns(
            main_group=largest_group["group"],
            main_blocks=ceil(largest_group["weight"] / block_weight),
            other_blocks=ceil(
                (F.sum("weight") - largest_group["weight"]) / block_weight
            ),
        )
    )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile containing its block, according to its bucket's layout.

    A null layout means a single block. Tile ``(low, high)`` contains those two blocks, so task size
    is bounded regardless of bucket size, and each pair is compared in only one tile. The main
    group's blocks are numbered last and are never paired with each other. ``side`` is 1 for the
    higher block of a two-block tile.
    """
    in_main_group = col("group") == col("main_group")
    node_hash = xxhash64("node")
    other_blocks = coalesce("other_blocks", lit(1))
    main_blocks = zeroifnull("main_blocks")
    block = when(in_main_group, other_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    last_paired_block = (
        when(in_main_group, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    paired_blocks = explode(sequence(lit(0).cast("long"), last_paired_block))
    replicated_df = (
        members.filter(other_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", paired_blocks)
    )
    return replicated_df.select(
        *members.drop("main_group", "main_blocks", "other_blocks").columns,
        *alias_columns(
            low=least("block", "partner"),
            high=greatest("block", "partner"),
            side=(col("block") > col("partner")).cast("int"),
        ),
    )


def build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge ``(a, b)`` from each duplicate to the lowest ``node`` with its ``digest``.

    Nodes with a null digest are skipped.
    """
    digests = nodes.select("node", "digest").filter("digest IS NOT NULL")
    canonical_nodes = digests.groupBy("digest").agg(
        *alias_columns(b=F.min("node"), copies=count("*"))
    )
    duplicates = lookup_join(
        digests, canonical_nodes.filter("copies > 1"), "digest"
    ).filter("node != b")
    return duplicates.selectExpr("node AS a", "b")


def with_components(
    nodes: DataFrame, edges: DataFrame, id_column: str, scratch: Scratch
) -> DataFrame:
    """Add ``component_id``, the smallest id in each connected component, and a ``kept`` flag.

    ``kept`` marks one row with that id per component. Null ids sort last, and ties are broken by
    ``fingerprint``.
    """
    sort_key = struct(
        isnull(id_column).alias("unnamed"), id_column, "fingerprint", "node"
    )
    ranked_nodes = nodes.select("node", sort_key.alias("rank"))
    members = scratch.keep(
        lookup_join(ranked_nodes, connected_components(edges), "node")
    )
    canonical_nodes = members.groupBy("label").agg(F.min("rank").alias("first"))
    node_to_canonical = lookup_join(members, canonical_nodes, "label").select(
        "node", "first"
    )
    return lookup_join(nodes, node_to_canonical, "node", "left").select(
        *nodes.columns,
        coalesce(f"first.{id_column}", id_column).alias("component_id"),
        (coalesce("first.node", "node") == col("node")).alias("kept"),
    )
