"""Cluster near-duplicate embeddings using Euclidean p-stable LSH and exact cosine similarity.

Each hash table buckets unit vectors by several random projections, shifted and quantized into cells
(Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions", 2004). Vectors
in the same bucket are compared exactly, in tiles of bounded size. A pair is counted only in the
first table where it collides, so a tile can return counts and a spanning forest instead of pairs.

Identical vectors are deduplicated before comparison. Comparisons within a dense cluster are also
skipped: vectors within half the threshold angle of a centre form a core and are all linked.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
    zeroifnull,
)

from starloom.llm.arrays import mix64
from starloom.llm.documents import broadcast_if_small
from starloom.llm.linking import (
    TILE_COLUMNS,
    plan_block_layouts,
    build_duplicate_edges,
    replicate_to_tiles,
    with_components,
)
from starloom.llm.tasks import Columns, per_group, apply_arrow_udf
from starloom.operators.frames import alias_columns, union_all
from starloom.operators.graphs import local_connected_components
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch, scratch_scope

# Cell width as a multiple of the maximum distance between linked unit vectors.
_CELL_RADII = 4.0
_MIN_PROJECTIONS = 8
_FALSE_POSITIVES_PER_BUCKET = 256
# Vectors and directions are quantized to this grid. That makes their dot products exact, so every
# task computes the same buckets regardless of summation order.
_GRID = 2.0**20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH functions, each combining ``projections`` projections of cell ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, cosine: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to limit false positives and enough tables for ``recall``."""
        radius = max(math.sqrt(2 - 2 * cosine), 0.01)
        width = _CELL_RADII * radius
        p_near, p_unrelated = (
            _collision_probability(width / distance)
            for distance in (radius, math.sqrt(2))
        )
        required_projections = math.log(
            _FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_unrelated
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width, seed)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Hash unit vectors of the same dimension to one bucket per table."""
        directions, shifts, salts = _generate_random_projections(self, units.shape[1])
        projected = np.rint(units * _GRID) @ directions / _GRID**2
        cells = (
            np.floor(projected / self.width + shifts).astype(np.int64).view(np.uint64)
        )
        hashes = mix64(cells + salts).reshape(len(units), self.tables, self.projections)
        return hashes.sum(axis=2).view(np.int64)


def find_similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.99,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding`` row.

    Vectors are linked if their double-precision cosine similarity is at least ``cosine``. A pair
    exactly at the threshold is found with probability ``recall`` at any input size, and closer
    pairs with higher probability. Null, empty and zero vectors, and those with null or non-finite
    elements, are never linked, nor are vectors of different dimensions. Each connected component is
    identified by its smallest id (nulls last), and exactly one of its rows is kept. Repeated rows
    count as duplicates of each other. Other columns are ignored.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    result_scratch = Scratch(vectors.sparkSession)
    with scratch_scope(vectors.sparkSession) as scratch:
        rows = scratch.keep(_with_digests(vectors))
        points = scratch.keep(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *alias_columns(
                    node=F.min("node"), copies=count("*"), vector=first("vector")
                )
            )
        )
        hashing = HashTables.sized_for(points.count(), cosine, recall, seed)
        tiles, cores = _build_tiles(
            scratch.keep(_assign_buckets(points, hashing)), cosine, block_rows, scratch
        )
        tile_results = scratch.keep(
            per_group(
                tiles,
                TILE_COLUMNS,
                ["side", "node"],
                lambda tile: _compare_tile(tile, hashing, cosine),
                "node bigint, links bigint, leader bigint",
            )
        )

        forest_edges = tile_results.filter("node != leader").selectExpr(
            "node AS a", "leader AS b"
        )
        nodes = rows.select(
            "node", "vec_id", "digest", xxhash64("digest").alias("fingerprint")
        )
        edges = union_all(
            [build_duplicate_edges(rows), cores.toDF("a", "b"), forest_edges]
        )
        components = with_components(nodes, edges, "vec_id", scratch)
        degrees = _compute_degrees(points, cores, tile_results)
        return result_scratch.keep(
            lookup_join(components, degrees, "digest", "left").select(
                "vec_id", zeroifnull("n_links").alias("n_links"), "component_id", "kept"
            )
        )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and a vector ``digest``, which is null for invalid vectors."""

    def compute_digests(batch: pa.Array) -> Columns:
        digests = [None] * len(batch)
        for indices, matrix in _group_by_length(batch):
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            for index, vector in zip(indices[is_valid], matrix[is_valid]):
                digests[index] = hashlib.sha256(vector.tobytes()).digest()
        return [digests]

    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    digest = apply_arrow_udf(
        vectors.sparkSession, col("vector"), compute_digests, "digest binary"
    )["digest"]
    rows = vectors.select("vec_id", vector.alias("vector")).withColumn("digest", digest)
    return rows.withColumn("node", monotonically_increasing_id())


def _assign_buckets(points: DataFrame, hashing: HashTables) -> DataFrame:
    def compute_buckets(batch: pa.Array) -> Columns:
        buckets = np.zeros((len(batch), hashing.tables), np.int64)
        for indices, matrix in _group_by_length(batch):
            buckets[indices] = hashing.buckets(_l2_normalize(matrix))
        return [
            pa.ListArray.from_arrays(
                hashing.tables * np.arange(len(batch) + 1), buckets.ravel()
            )
        ]

    schema = "buckets array<bigint>"
    hashed = apply_arrow_udf(
        points.sparkSession, col("vector"), compute_buckets, schema, slice_size=2**15
    )
    return points.select("node", "copies", "vector", hashed["buckets"].alias("buckets"))


def _build_tiles(
    points: DataFrame, cosine: float, block_rows: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return points replicated to their buckets' tiles, and the cores of oversized buckets."""
    exploded_buckets = posexplode("buckets").alias("table", "bucket")
    node_buckets = points.select("node", exploded_buckets)
    bucket_stats = node_buckets.groupBy("bucket").agg(
        *alias_columns(size=count("*"), centre=F.min("node"))
    )
    oversized = scratch.keep(
        lookup_join(
            node_buckets, bucket_stats.filter(col("size") > block_rows), "bucket"
        )
    )
    cores = scratch.keep(
        _assign_cores(oversized.select("node", "centre").distinct(), points, cosine)
    )
    members = _with_groups(oversized, cores).withColumn("weight", lit(1))
    layouts = scratch.keep(plan_block_layouts(members, block_rows))
    bucketed = _with_groups(points, cores).select(
        "node", "group", "copies", "vector", exploded_buckets
    )
    return (
        replicate_to_tiles(
            lookup_join(bucketed, broadcast_if_small(layouts), "bucket", "left")
        ),
        cores,
    )


def _assign_cores(candidates: DataFrame, points: DataFrame, cosine: float) -> DataFrame:
    """Map each ``node`` to the lowest-id ``centre`` within half the threshold angle, if any."""

    def compute_similarities(pairs: pa.Array) -> Columns:
        similarities = np.zeros(len(pairs))
        for indices, matrix in _group_by_length(pairs):
            node_vectors, centre_vectors = map(_l2_normalize, np.hsplit(matrix, 2))
            similarities[indices] = (node_vectors * centre_vectors).sum(axis=1)
        return [similarities]

    for key in ("node", "centre"):
        candidates = lookup_join(
            candidates, points.select("node", "vector").toDF(key, f"of_{key}"), key
        )
    vector_pair = concat("of_node", "of_centre")
    similarity = apply_arrow_udf(
        points.sparkSession, vector_pair, compute_similarities, "cosine double"
    )["cosine"]
    core_members = candidates.filter(
        similarity > math.sqrt((1 + cosine) / 2) + _ROUNDING_TOLERANCE
    )
    return core_members.groupBy("node").agg(F.min("centre").alias("core"))


def _with_groups(rows: DataFrame, cores: DataFrame) -> DataFrame:
    return lookup_join(rows, cores, "node", "left").withColumn(
        "group", coalesce("core", "node")
    )


def _compute_degrees(
    points: DataFrame, cores: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Count links per ``digest``: the other rows in its group plus the links found in tiles."""
    members = _with_groups(points.select("node", "digest", "copies"), cores)
    group_sizes = members.groupBy("group").agg(F.sum("copies").alias("size"))
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    joined = lookup_join(
        lookup_join(members, link_counts, "node", "left"), group_sizes, "group"
    )
    n_links = col("size") - 1 + zeroifnull("links")
    return joined.select("digest", n_links.alias("n_links"))


def _compare_tile(
    tile: pa.RecordBatch, hashing: HashTables, cosine: float
) -> list[np.ndarray] | None:
    """Return node ids, link counts and component roots for links first found in this table."""
    values = tile["vector"].flatten().to_numpy().astype(np.float64)
    scaled = _scale_rows(values.reshape(len(tile), -1))
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    n_left = len(tile) - int(tile["side"].to_numpy().sum())
    right_start = 0 if tile["low"][0] == tile["high"][0] else n_left
    similarities = scaled[:n_left] @ scaled[right_start:].T
    similarities /= np.sqrt(
        np.outer(squared_norms[:n_left], squared_norms[right_start:])
    )
    left, right = np.nonzero(similarities >= cosine)
    right = right + right_start
    groups = tile["group"].to_numpy()
    edges = np.array([left, right])[:, (left < right) & (groups[left] != groups[right])]
    if not edges.size:
        return None
    for earlier_buckets in hashing.buckets(_l2_normalize(scaled)).T[
        : tile["table"][0].as_py()
    ]:
        edges = edges[:, earlier_buckets[edges[0]] != earlier_buckets[edges[1]]]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(tile)
    ).astype(np.int64)
    has_links = link_counts > 0
    return [
        nodes[has_links],
        link_counts[has_links],
        nodes[local_connected_components(len(tile), edges)[has_links]],
    ]


def _group_by_length(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group non-empty vectors by length into (row indices, matrix). Null elements become NaN."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
        groups.append((indices, values.astype(np.float64).reshape(-1, length)))
    return groups


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its squared norm cannot overflow or underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = _scale_rows(matrix)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a cell; ``ratio`` is cell width / distance."""
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


@lru_cache(maxsize=8)
def _generate_random_projections(
    hashing: HashTables, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hashing.seed, length])
    n_projections = hashing.tables * hashing.projections
    directions = np.rint(rng.standard_normal((length, n_projections)) * _GRID)
    return (
        directions,
        rng.random(n_projections),
        rng.integers(0, 2**64, n_projections, np.uint64),
    )
