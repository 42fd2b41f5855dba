"""Tests for source mixing: targets against an exact water-filling reference, and seeded sampling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from starloom.llm.mixing import MixConfig, mix_sources, plan_repetitions
from starloom.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, records
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe


def documents_with_sources(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string, source string", rows)
    )


def exact_targets(sizes, config):
    weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s)), cycle(config.weights))
    )
    targets, remaining = {}, Fraction(config.volume) * sum(sizes.values())
    while weights:
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            s for s in weights if shares[s] > config.max_epochs * sizes[s]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = config.max_epochs * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_valid_plan(plan, rows, config):
    sizes = defaultdict(list)
    sampled_words = Counter()
    for plan_row, (_, text, source) in zip(plan, rows, strict=True):
        assert plan_row["size"] == len((text or "").encode().split())
        assert plan_row["taken"] == plan_row["repetitions"] * plan_row["size"]
        assert plan_row["repetitions"] <= config.max_epochs
        sizes[source].append(plan_row["size"])
        sampled_words[source] += plan_row["taken"]
    targets = exact_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, config
    )
    for plan_row, (_, _, source) in zip(plan, rows):
        assert plan_row["source_size"] == sum(sizes[source])
        assert plan_row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        assert abs(sampled_words[source] - targets[source]) <= Fraction(
            max(sizes[source]), 2
        )


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", "", None], [30, *range(1, 8)], k=900
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 20_000,
        *("w " * rng.randint(1, 300) for _ in sources),
    ]
    return [*zip(range(900), texts, sources), (900, None, "wordless")]


@pytest.mark.parametrize(
    "mix", [TRAINING_MIX, MixConfig((1, 5), 0.25, 1), MixConfig((1,), 9, 3)]
)
def test_meets_targets_within_half_a_document(spread_spark, skewed, mix):
    assert_valid_plan(
        records(plan_repetitions(documents_with_sources(spread_spark, skewed), mix)),
        skewed,
        mix,
    )


@pytest.mark.parametrize("volume", [0.1, 0.5, 0.9, 1.37])
def test_short_documents_offset_rounding_error_from_long_documents(spark, volume):
    rng = Random(2)
    sizes = [20_000, 9_000, 9_000, *(rng.randint(0, 70) for _ in range(700))]
    docs = documents_with_sources(
        spark, [(i, "w " * size, "only") for i, size in enumerate(sizes)]
    )
    plan = records(plan_repetitions(docs, MixConfig((1,), volume)))
    assert abs(sum(row["taken"] for row in plan) - volume * sum(sizes)) <= 35


def test_sampling_is_not_biased_by_document_length(spark):
    sizes = [100] * 5 + [1] * 1500
    pairs = [(size, str(source)) for source in range(40) for size in sizes]
    rows = [(i, "w " * size, source) for i, (size, source) in enumerate(pairs)]
    plan = plan_repetitions(documents_with_sources(spark, rows), MixConfig((1,), 0.3))
    sampling_rates = dict(plan.groupBy("size").avg("repetitions").collect())
    assert sampling_rates == pytest.approx({100: 0.3, 1: 0.3}, abs=0.1)


def test_epoch_caps_cascade_across_sources(spark):
    sizes = {"a": 10, "b": 60, "c": 230, "unlisted": 0}
    docs = documents_with_sources(
        spark, [(i, "w " * size, s) for i, (s, size) in enumerate(sizes.items())]
    )
    plan = records(plan_repetitions(docs, MixConfig({"a": 1, "b": 1, "c": 1})))
    assert [row["target"] for row in plan] == [20, 120, 160, 0]


def test_plan_depends_on_seed_but_not_partitioning(spark, skewed):
    docs = documents_with_sources(spark, skewed)
    baseline = row_multiset(plan_repetitions(docs, MixConfig((1,), seed=1)))
    assert (
        row_multiset(plan_repetitions(docs.repartition(5), MixConfig((1,), seed=1)))
        == baseline
    )
    assert row_multiset(plan_repetitions(docs, MixConfig((1,), seed=2))) != baseline


def test_mix_repeats_rows_according_to_plan(spark, skewed):
    docs = documents_with_sources(spark, [*skewed, *skewed[:50], (None, "no id", None)])
    mixed_df = mix_sources(docs, TRAINING_MIX)
    plan = plan_repetitions(docs, TRAINING_MIX).collect()
    assert mixed_df.dtypes == docs.dtypes and set(row_multiset(mixed_df)) <= set(
        row_multiset(docs)
    )
    expected_ids = [[row.doc_id] for row in plan for _ in range(row.repetitions)]
    assert row_multiset(mixed_df.select("doc_id")) == row_multiset(expected_ids)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        plan_repetitions(documents_with_sources(spark, []), TRAINING_MIX).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixConfig((1, -1))


def test_query_returns_valid_plan_for_all_documents(spark, corpus_folder, corpus):
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in corpus]
    assert_valid_plan(records(source_mix(spark, corpus_folder)), rows, TRAINING_MIX)
