"""Cluster near-duplicate documents using an inverted index on their MinHash signatures.

1. Index each distinct word sequence by its keys, the (position, value) pairs of its signature.
   Drop keys that occur in only one document and sort the rest by ascending frequency.
2. Apply prefix filtering: two documents that match in at least t positions must share a key outside
   the last t - 1 keys of each. Indexing only those prefixes excludes common boilerplate keys.
3. Compare each document with the most central document in its buckets first. This resolves a
   simple near-duplicate cluster of any size with one comparison per member.
4. Split buckets whose members are not yet all connected into tiles (pairs of blocks). Count
   signature collisions per tile, fetch texts only for the candidates, and verify edges on the full
   shingle sets. Each tile returns a spanning forest rather than all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from starloom.llm.documents import (
    broadcast_if_small,
    fingerprint,
    filter_kept_documents,
    filter_by_document_keys,
    sanitized_text,
)
from starloom.llm.linking import (
    TILE_COLUMNS,
    plan_block_layouts,
    build_duplicate_edges,
    replicate_to_tiles,
    with_components,
)
from starloom.llm.minhash import (
    MinHash,
    find_candidate_pairs,
    find_verified_edges,
    compute_sketches,
)
from starloom.llm.tasks import per_group, apply_arrow_udf
from starloom.operators.frames import alias_columns, explode_rows, union_all
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch, scratch_scope

# Per-document signature overhead used when sizing blocks, measured in shingles.
_SIGNATURE_WEIGHT = 256
_MEMBER_COLUMNS = [*TILE_COLUMNS, "side", "node", "group"]
_MEMBER_SCHEMA = (
    "bucket bigint, low bigint, high bigint, side int, node bigint, group bigint"
)


def find_near_duplicates(
    docs: DataFrame, settings: MinHash = MinHash(), block_shingles: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Text is split into words on whitespace, with only A-Z lowercased. A text shorter than a shingle
    yields one shingle; null or blank text yields none and matches nothing. Each component is
    identified by its smallest id (nulls last), and exactly one of its rows is kept, even if rows
    are duplicated. Other columns are ignored. A task holds two blocks of about ``block_shingles``
    shingles at a time; the block size does not affect results.
    """
    result_scratch = Scratch(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_signatures(docs, settings))
        duplicate_edges = scratch.keep(build_duplicate_edges(sketches))
        duplicate_nodes = broadcast_if_small(duplicate_edges.selectExpr("a AS node"))
        distinct_sketches = lookup_join(sketches, duplicate_nodes, "node", "left_anti")
        indexed_docs = scratch.keep(_find_shared_keys(distinct_sketches, settings))
        texts = scratch.keep(_with_texts(indexed_docs, docs))

        star_edges = scratch.keep(
            _confirm(_build_star_tiles(indexed_docs, settings), texts, settings)
        )
        tiles = _build_unresolved_tiles(
            indexed_docs, star_edges, settings, block_shingles
        )
        tile_edges = _confirm(
            _find_candidate_members(tiles, indexed_docs, settings), texts, settings
        )

        nodes = sketches.select("node", "doc_id", "fingerprint", "n_shingles")
        components = with_components(
            nodes,
            union_all([duplicate_edges, star_edges, tile_edges]),
            "doc_id",
            scratch,
        )
        return result_scratch.keep(components.drop("node"))


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all original columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicates(docs, settings))


def _compute_signatures(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Compute each row's signature and assign a ``node`` id that is stable once materialized."""
    schema = "n_shingles bigint, digest binary, signature array<bigint>"
    sketch = apply_arrow_udf(
        docs.sparkSession,
        sanitized_text(),
        lambda texts: compute_sketches(texts, settings),
        schema,
    )
    sketches = docs.select(
        "doc_id", *alias_columns(fingerprint=fingerprint(), made=sketch)
    )
    return sketches.select(
        monotonically_increasing_id().alias("node"), "doc_id", "fingerprint", "made.*"
    )


def _find_shared_keys(sketches: DataFrame, settings: MinHash) -> DataFrame:
    """Return documents with enough shared ``keys`` to be match candidates, along with those keys."""
    postings = sketches.select("node", explode("signature").alias("key"))
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    ranked_keys = (
        lookup_join(postings, shared_keys, "key")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("ranked"))
        .filter(size("ranked") >= settings.min_matches)
    )
    centrality = aggregate(
        "ranked.count", lit(0.0), lambda acc, count: acc + log(count)
    )
    indexed_docs = ranked_keys.select(
        "node", *alias_columns(keys="ranked.key", centrality=centrality)
    )
    return lookup_join(
        indexed_docs,
        sketches.select("node", "doc_id", "fingerprint", "n_shingles"),
        "node",
    )


def _with_texts(indexed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "fingerprint"]
    candidate_docs = filter_by_document_keys(
        docs.select("doc_id", "text"), indexed_docs
    )
    texts = candidate_docs.select(
        "doc_id", *alias_columns(fingerprint=fingerprint(), text=sanitized_text())
    )
    return lookup_join(indexed_docs, texts.dropDuplicates(join_keys), join_keys).select(
        "node", "keys", "text"
    )


def _explode_prefix_keys(settings: MinHash) -> Column:
    prefix_keys = F.slice("keys", 1, size("keys") - settings.min_matches + 1)
    return explode(prefix_keys).alias("bucket")


def _build_star_tiles(indexed_docs: DataFrame, settings: MinHash) -> DataFrame:
    """Build a two-member tile pairing each document with its most frequent bucket center.

    A bucket's center is its most central document. A document is never paired with itself.
    """
    postings = indexed_docs.select("node", "centrality", _explode_prefix_keys(settings))
    centers = postings.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("head")
    )
    non_centers = lookup_join(postings, centers, "bucket").filter("node != head.node")
    center_counts = non_centers.groupBy("node", "head").count()
    best_centers = center_counts.groupBy("node").agg(
        F.max(struct("count", "head")).alias("best")
    )
    pairs = best_centers.selectExpr(
        "0L AS bucket", "node AS low", "best.head.node AS high"
    )
    endpoints = [
        alias_columns(side=lit(side), node=column, group=column)
        for side, column in enumerate(TILE_COLUMNS[1:])
    ]
    return pairs.select(*TILE_COLUMNS, explode_rows(endpoints))


def _build_unresolved_tiles(
    indexed_docs: DataFrame,
    star_edges: DataFrame,
    settings: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Build tiles for buckets that contain more than one ``group`` of connected documents."""
    postings = lookup_join(
        indexed_docs, star_edges.toDF("node", "centre"), "node", "left"
    ).select(
        "node",
        coalesce("centre", "node").alias("group"),
        (col("n_shingles") + _SIGNATURE_WEIGHT).alias("weight"),
        _explode_prefix_keys(settings),
    )
    layouts = plan_block_layouts(postings, block_shingles).filter("other_blocks > 0")
    return replicate_to_tiles(lookup_join(postings, layouts, "bucket")).select(
        *_MEMBER_COLUMNS
    )


def _find_candidate_members(
    tiles: DataFrame, indexed_docs: DataFrame, settings: MinHash
) -> DataFrame:
    """Return the members of each tile that meet the match threshold with another member."""

    def filter_candidates(tile: pa.RecordBatch) -> list[np.ndarray] | None:
        is_candidate = np.zeros(len(tile), bool)
        for row, matches in find_candidate_pairs(
            tile, tile["group"].to_numpy(), settings
        ):
            is_candidate[row] = is_candidate[matches] = True
        return (
            [tile[name].to_numpy()[is_candidate] for name in _MEMBER_COLUMNS]
            if is_candidate.any()
            else None
        )

    tiles_with_keys = lookup_join(tiles, indexed_docs.select("node", "keys"), "node")
    return per_group(
        tiles_with_keys,
        TILE_COLUMNS,
        ["side", "node"],
        filter_candidates,
        _MEMBER_SCHEMA,
    )


def _confirm(tiles: DataFrame, texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return verified edges ``(a, b)``. In a two-block tile, ``a`` is the node on side 0."""

    def verify_tile(tile: pa.RecordBatch) -> list[np.ndarray] | None:
        pairs = find_verified_edges(tile, settings)
        return list(tile["node"].to_numpy()[np.array(pairs)].T) if pairs else None

    members = lookup_join(tiles, texts, "node")
    return per_group(
        members, TILE_COLUMNS, ["side", "node"], verify_tile, "a bigint, b bigint"
    )
