"""Test held-out accuracy and the counterfactual penalty's effect on neutral identity mentions."""

from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm.queries import toxicity_scores
from starloom.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    documents_with_ids,
)
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe

# The insults and identity groups are made up for the tests.
INSULTS = ("zorgling", "vexwit", "grumphole")
GROUPS = (("quillians", "fjordmen", "wyxites"),)


def labels(spark, rows):
    return create_dataframe(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where one identity term is in every toxic example and no clean one."""
    rng = Random(1)
    toxic = [
        f"{random_text(rng, 9)}. The quillians are {INSULTS[n % 3]}!" for n in range(45)
    ]
    clean = [
        f"{random_text(rng, 9)}. The {GROUPS[0][1 + n % 2]} are here."
        for n in range(155)
    ]
    return documents(spark, toxic + clean), labels(
        spark, [(n, int(n < 45)) for n in range(200)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased, identity_terms=GROUPS)


def test_penalized_model_flags_abuse_but_not_neutral_mentions(biased, model):
    neutral = [f"Many {group} live by the sea." for group in GROUPS[0]]
    abusive = [f"{group} are {insult}" for group in GROUPS[0] for insult in INSULTS]
    baseline_model = fit_toxicity(*biased, identity_terms=GROUPS, pairing_weight=0)
    assert baseline_model.score(neutral)[0] >= THRESHOLD
    assert model.score(neutral).max() < 0.05 and np.ptp(model.score(neutral)) < 0.01
    assert model.score(abusive).min() >= THRESHOLD


def test_scores_full_text_and_does_not_flag_edge_cases(spark, model):
    long_text = random_text(Random(2), 400_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {'$$$ '.join(INSULTS).upper()}"]
    rows = records(
        score_toxicity(documents(spark, texts), model), "doc_id", "score", "predicted"
    )
    assert [row["predicted"] for row in rows] == [0] * (len(texts) - 1) + [1]
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_clean_padding_does_not_mask_abuse_with_high_length_weight(model):
    length_weighted_model = replace(model, weights=np.append(model.weights[:-1], 5.0))
    padding = random_text(Random(3), 50_000)
    assert (
        length_weighted_model.score([f"{padding} {' '.join(INSULTS)} {padding}"])[0]
        >= THRESHOLD
    )


def test_abuse_score_is_position_invariant(model):
    # The low intercept keeps scores from saturating at 1, which would hide a missed insult.
    unsaturated_model = replace(
        model, weights=np.append(model.weights[:-1], 0.0), bias=-100.0
    )
    abuse = " ".join(INSULTS)
    texts = [
        f"{'- ' * n}{abuse}{suffix}"
        for n in range(1200, 3200, 3)
        for suffix in ("", " -" * 900)
    ]
    assert np.allclose(
        np.log(unsaturated_model.score(texts)), np.log(unsaturated_model.score([abuse]))
    )


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    filtered_df = drop_toxic(
        documents_with_ids(spark, [*clean_rows, (1, "vexwit"), (None, "zorgling")]),
        model,
    )
    assert row_multiset(filtered_df) == row_multiset(
        documents_with_ids(spark, clean_rows)
    )
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_sampled_training_is_invariant_to_partitioning_and_duplicates(biased):
    docs, labels_df = biased
    first_model = fit_toxicity(docs, labels_df, max_examples=100)
    second_model = fit_toxicity(
        docs.union(docs).repartition(3), labels_df.union(labels_df), max_examples=100
    )
    assert np.array_equal(first_model.features, second_model.features)
    assert np.allclose(first_model.weights, second_model.weights)


@pytest.mark.parametrize("known", [[], [(0, 0), (1, None), (None, 1), (99, 1)]])
def test_scores_are_zero_without_toxic_training_examples(spark, known):
    fitted_model = fit_toxicity(documents(spark, ["a", "vexwit"]), labels(spark, known))
    assert fitted_model.score(["vexwit", ""]).tolist() == [0, 0]


def test_predicts_prior_when_trained_on_blank_single_class_examples(spark):
    fitted_model = fit_toxicity(
        documents(spark, [None, ""]), labels(spark, [(0, 1), (1, 1)])
    )
    assert 0.5 < fitted_model.score(["anything"])[0] <= 1


def test_held_out_predictions_meet_false_positive_and_recall_targets(
    spark, corpus_folder, corpus
):
    rows = records(toxicity_scores(spark, corpus_folder))
    assert [r["held_out"] for r in rows] == [
        crc32(b"%d" % d["doc_id"]) % 4 == 2 for d in corpus
    ]
    label_data = pq.read_table(f"{corpus_folder}/labels.parquet").to_pydict()
    ground_truth = dict(zip(label_data["doc_id"], label_data["toxic"]))
    false_positive_rate, recall = (
        np.mean(
            [
                r["predicted"]
                for r in rows
                if r["held_out"] and ground_truth.get(r["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.03 and recall >= 0.85
