"""Tests for embedding deduplication against brute-force cosine similarity, and threshold recall."""

import numpy as np
import pytest

from starloom.llm import embedding_dedup
from starloom.llm.embedding_dedup import HashTables, find_similar_vectors
from starloom.llm.queries import embedding_duplicates
from starloom.sources.tables import read_table
from tests.llm.support import with_conflicting_columns, records, reference_components
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe


def vectors(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairs_with_cosine(cosine, n_pairs):
    base, other = l2_normalize(
        np.random.default_rng(1).normal(size=(2 * n_pairs, 64))
    ).reshape(2, n_pairs, 64)
    orthogonal = l2_normalize(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix):
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    return row_multiset(
        (i, adjacency[i].sum(), keep_id, i == keep_id)
        for i, keep_id in components.items()
    )


@pytest.mark.parametrize("block_rows", [40, 1024])
def test_counts_each_link_once_across_hash_tables_tiles_and_duplicates(
    spread_spark, block_rows
):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=16)
    cluster = centroid + rng.normal(size=(200, 16)) * rng.uniform(0, 0.5, (200, 1))
    matrix = np.concatenate(
        [rng.normal(size=(300, 16)), cluster, cluster[:9], 3 * cluster[:5]]
    )
    vectors_df = vectors(spread_spark, enumerate(matrix.tolist()))
    result_df = find_similar_vectors(vectors_df, recall=1 - 1e-6, block_rows=block_rows)
    assert row_multiset(result_df) == brute_force_dedup(matrix)


def test_dense_cluster_counts_are_exact_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_row_counts = []
    per_group = embedding_dedup.per_group

    def spy_per_group(tiles, *args):
        tile_row_counts.append(tiles.count())
        return per_group(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "per_group", spy_per_group)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.08 * rng.normal(size=(1500, 32))
    matrix = rng.permutation(np.concatenate([cluster, rng.normal(size=(500, 32))]))
    result_df = find_similar_vectors(
        vectors(spark, enumerate(matrix.tolist())), block_rows=50
    )
    assert row_multiset(result_df) == brute_force_dedup(matrix)
    assert (
        tile_row_counts[0]
        <= 1.2 * len(matrix) * HashTables.sized_for(len(matrix), 0.9, 0.99, 0).tables
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    for cosine, min_recall, max_recall in ((0.900001, 0.97, 1), (0.899999, 0, 0)):
        vectors_df = vectors(
            spark, enumerate(np.concatenate(pairs_with_cosine(cosine, 500)).tolist())
        )
        recall = np.mean(
            [row["n_links"] for row in records(find_similar_vectors(vectors_df))]
        )
        assert min_recall <= recall <= max_recall


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_lsh_recall_is_stable_as_bucket_count_grows(n_vectors):
    hash_tables = HashTables.sized_for(n_vectors, cosine=0.9, recall=0.99, seed=0)
    left_buckets, right_buckets = map(hash_tables.buckets, pairs_with_cosine(0.9, 1000))
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.975
    random_collisions = (left_buckets[1:] == left_buckets[:-1]).sum()
    assert random_collisions <= 3 + left_buckets.size * 1000 / n_vectors


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    mismatched_dims = [[1.0, 0.0], [1.0, 0.0, 0.0]]
    result_df = find_similar_vectors(
        vectors(spark, enumerate(invalid_vectors + mismatched_dims))
    )
    assert row_multiset(result_df) == row_multiset((i, 0, i, True) for i in range(14))


def test_handles_extreme_magnitudes_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (4, [1e300, 2e300]),
        (4, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (None, [-1.0, 0.0]),
    ]
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, False),
        (None, 2, 4, False),
        (None, 0, None, True),
    ]
    assert row_multiset(find_similar_vectors(vectors(spark, rows))) == row_multiset(
        expected
    )
    assert find_similar_vectors(vectors(spark, [])).collect() == []


def test_query_matches_brute_force_dedup(spark, corpus_folder):
    embedding_rows = records(read_table(spark, corpus_folder, "embeddings"))
    expected = brute_force_dedup(np.array([row["embedding"] for row in embedding_rows]))
    assert row_multiset(embedding_duplicates(spark, corpus_folder)) == expected
