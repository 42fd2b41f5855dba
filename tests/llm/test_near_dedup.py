"""Test near-duplicate components against brute force, including large, sparse and tiled clusters."""

from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_dedup
from starloom.llm.minhash import MinHash, compute_sketches
from starloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from starloom.llm.queries import near_duplicates
from starloom.llm.reference_sql import NEAR_DUPLICATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_components,
    documents_with_ids,
)
from tests.support.answers import row_multiset, run_sql


def brute_force_dedup(texts, settings):
    width = settings.shingle_words
    threshold = Fraction(str(settings.similarity))
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    components = reference_components(range(len(texts)), edges)
    return row_multiset(
        (n, len(shingle_sets[n]), root, n == root) for n, root in components.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.fixture(scope="module")
def awkward():
    rng = Random(1)
    original = random_text(rng, 120)
    chain = [random_text(rng, 90)]
    prefix = random_text(rng, 60)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = random_text(rng, 60_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "A",
            "a  B",
            "a b",
            "É",
            "é",
            "",
            "la " * 9,
            "la " * 50,
            long_text,
            apply_random_edits(rng, long_text, 9),
        ),
        *rng.sample(chain, len(chain)),
        *(apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(150)),
        *(f"{prefix} {random_text(rng, rng.randint(2, 30))}" for _ in range(60)),
    ]


@pytest.mark.parametrize(
    "settings, block_shingles", [(MinHash(), 2**20), (MinHash(3, 0.85), 9000)]
)
def test_components_match_brute_force(spread_spark, awkward, settings, block_shingles):
    result_df = find_near_duplicates(
        documents(spread_spark, awkward), settings, block_shingles
    )
    assert row_multiset(result_df.drop("fingerprint")) == brute_force_dedup(
        awkward, settings
    )


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for pair in range(200):
        words = [f"w{pair}x{n}" for n in range(102)]
        texts += [" ".join(words), " ".join(words[: 87 - pair % 2])]
    duplicates_df = find_near_duplicates(
        documents(spark, texts), MinHash(3, 0.85)
    ).filter("NOT kept")
    assert row_multiset(duplicates_df.select("doc_id")) == row_multiset(
        [n] for n in range(1, 400, 4)
    )


def test_signature_match_counts_have_binomial_mean_and_variance():
    sizes = [(pair, size) for pair in range(500) for size in (50, 40)]
    texts = [" ".join(f"{pair}w{n}" for n in range(size)) for pair, size in sizes]
    signatures = np.array(
        compute_sketches(pa.array(texts), MinHash(shingle_words=1))[2].to_pylist()
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(96 * 0.8, abs=0.6)
    assert matches.var() == pytest.approx(96 * 0.8 * 0.2, rel=0.2)


def test_comparison_count_is_linear_for_large_dense_cluster(spark, monkeypatch):
    comparison_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(tiles, *args):
        comparison_counts.append(tiles.count())
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    original = random_text(Random(2), 100)
    result_df = find_near_duplicates(
        documents(spark, [f"{original} {n}" for n in range(2000)])
    )
    assert row_multiset(result_df.select("component_id")) == {(0,): 2000}
    assert sum(comparison_counts) <= 2 * 2000


def test_removes_duplicates_and_preserves_blank_rows(spark):
    text = random_text(Random(3), 80)
    expected_rows = [
        (5, text),
        (5, "other"),
        (None, "alone"),
        (6, None),
        (6, None),
        (7, " "),
    ]
    duplicate_rows = [(5, text), (None, f"{text} more"), (9, text.upper())]
    deduped_df = drop_near_duplicates(
        documents_with_ids(spark, duplicate_rows + expected_rows)
    )
    assert row_multiset(deduped_df) == row_multiset(
        documents_with_ids(spark, expected_rows)
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_settings_with_high_miss_probability():
    with pytest.raises(ValueError, match="miss probability"):
        MinHash(similarity=0.3, coordinates=8)


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(Path(corpus_folder), NEAR_DUPLICATES)
    assert row_multiset(near_duplicates(spark, corpus_folder)) == row_multiset(expected)
