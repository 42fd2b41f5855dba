"""Graph traversal to any depth, in a number of passes that is logarithmic in the depth.

Each pass is materialized to the shared scratch directory, so losing an executor only requires
recomputing part of one pass.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, when, xxhash64

from starloom.operators.frames import alias_columns, explode_rows, union_all
from starloom.operators.joins import adaptive_lookup_join
from starloom.storage.scratch import Scratch, materialize

# Pickle the merge functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JUMPS_PER_PASS = 3
# A task buffers this many Arrow batches of edges at a time: a million edges by default.
_BATCHES_PER_MERGE = 100


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following ``parent`` until ``is_root`` is true.

    Returns ``node``, ``outcome``, ``root`` and ``hops``. The outcome is ``rooted``, ``broken`` if
    an ancestor is missing, or ``loop`` for a cycle. Each pass uses pointer jumping to extend every
    unresolved path by its target's path, multiplying its reach. If a pass resolves no path, no
    later pass will: any longer path would contain a node close enough to have been resolved.
    """
    is_root = col("is_root")
    paths = materialize(
        nodes.select(
            "node",
            *alias_columns(
                target=when(is_root, col("node")).otherwise(col("parent")),
                hops=when(is_root, 0).otherwise(1).cast("long"),
                outcome=when(is_root, "rooted"),
            ),
        )
    )
    is_unresolved = isnull("outcome")
    resolved = []
    prev_unresolved = None
    while (n_unresolved := paths.filter(is_unresolved).count()) not in (
        0,
        prev_unresolved,
    ):
        target_paths = union_all([paths, *resolved]).toDF(
            "target", "next", "more_hops", "end"
        )
        resolved.append(paths.filter(~is_unresolved))
        paths = paths.filter(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            paths = adaptive_lookup_join(
                paths, target_paths, "target", "left"
            ).selectExpr(
                "node",
                "next AS target",
                "hops + more_hops AS hops",
                "if(more_hops IS NULL, 'broken', end) AS outcome",
            )
        paths = materialize(paths)
        prev_unresolved = n_unresolved
    is_rooted = col("outcome") == "rooted"
    return union_all([paths, *resolved]).select(
        "node",
        *alias_columns(
            outcome=coalesce("outcome", lit("loop")),
            root=when(is_rooted, col("target")),
            hops=when(is_rooted, col("hops")),
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` of the edges ``(a, b)``.

    Each pass merges neighbouring nodes into the one with the lowest random priority and continues
    on the contracted graph, which shrinks any graph by a constant fraction (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each task merges all nodes connected
    by its local edges, which performs several contraction steps at once.
    """
    pass_labels: list[DataFrame] = []
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
        while not pass_labels or not edges.isEmpty():
            pass_labels.append(
                materialize(_merge_neighbours(edges, seed=len(pass_labels)))
            )
            edges = scratch.keep(_contract_edges(edges, pass_labels[-1]))
    labels = pass_labels.pop()
    for prev_labels in reversed(pass_labels):
        labels = adaptive_lookup_join(
            prev_labels, labels.toDF("label", "final"), "label", "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return labels


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labelled = adaptive_lookup_join(edges, labels.toDF(endpoint, "label"), endpoint)
        edges = labelled.withColumn(endpoint, col("label")).drop("label")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def local_connected_components(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given a 2 x E array of edge endpoints."""
    # Union-find: attach each edge's higher root to its lower root, then compress all paths.
    parent = np.arange(n_nodes)
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            a, b, a_priority, b_priority = map(
                np.asarray, pa.Table.from_batches(chunk).columns
            )
            # Index the nodes by priority, so that the lowest index in a component gives its label.
            nodes, first_index, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            by_priority = np.argsort(
                np.r_[a_priority, b_priority][first_index], kind="stable"
            )
            nodes = nodes[by_priority]
            endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "label": nodes[local_connected_components(len(nodes), endpoints)],
                }
            )

    symmetric_edges = edges.select(
        explode_rows([alias_columns(a="a", b="b"), alias_columns(a="b", b="a")])
    )
    # Rebalance to avoid skew: a high-degree node's edges are split across several partitions.
    rebalanced = symmetric_edges.hint("rebalance", "a").select(
        "a",
        "b",
        *[
            xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_priority")
            for endpoint in ("a", "b")
        ],
    )
    candidate_labels = rebalanced.mapInArrow(label_partition, "node long, label long")
    return candidate_labels.groupBy("node").agg(
        min_by("label", xxhash64("label", lit(seed))).alias("label")
    )
