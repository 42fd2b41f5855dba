"""Tests for language identification: Viterbi decoding, mixed-language spans, held-out accuracy."""

from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from starloom.llm.language import (
    decode_language_spans,
    fit_language_model,
    identify_languages,
)
from starloom.llm.queries import language_id
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    random_text,
    records,
    documents_with_ids,
)
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe

# Synthetic languages, two of which share the Latin script.
SYLLABLES = {
    "soft": "la li lu ma mi no we",
    "hard": "kra tik pst gor zek",
    "east": "да ни ко жу ры",
}


def generate_text(lang, n_words, seed=0):
    return random_text(Random(seed), n_words, SYLLABLES[lang])


def fit(spark, rows):
    return fit_language_model(
        with_conflicting_columns(
            create_dataframe(spark, "lang string, text string", rows)
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 80, seed))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    return fit(
        spark, [*rows, (None, generate_text("soft", 9)), ("soft", None), ("hard", "")]
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 7, 1, 7, 3] * 5)
    penalty = 2.0
    scores = rng.integers(-3, 4, (3, lengths.sum())).astype(np.float32)

    def score_path(labels, offset):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(scores[label, pos] for pos, label in enumerate(labels, offset))
            - penalty * switches
        )

    offsets = np.cumsum(lengths) - lengths
    for spans, offset, length in zip(
        decode_language_spans(scores, lengths, penalty), offsets, lengths
    ):
        labels = [language for start, end, language in spans for _ in range(start, end)]
        best_score = max(
            score_path(path, offset) for path in product(range(3), repeat=length)
        )
        assert (len(labels), score_path(labels, offset)) == (length, best_score)


def test_mixed_language_text_has_one_span_per_passage(spark, model):
    passages = [
        ("soft", generate_text("soft", 40)),
        ("hard", generate_text("hard", 10)),
        ("east", generate_text("east", 1)),
    ]
    text = "😀 " + ". 12 ".join(passage for _, passage in passages)
    (row,) = records(identify_languages(documents(spark, [text]), model))
    assert [(s["lang"], text[s["start"] : s["end"]]) for s in row["spans"]] == passages
    assert row["lang_pred"] == "soft" and 0.5 < row["score"] < 0.9


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs = documents(
        spark, [f"{generate_text('soft', 9)} kratik {generate_text('soft', 9)}"]
    )
    for penalty, n_spans in ((1, 3), (30, 1)):
        assert (
            len(records(identify_languages(docs, model, penalty))[0]["spans"])
            == n_spans
        )


def test_falls_back_to_script_for_unseen_letters(spark, model):
    (row,) = records(identify_languages(documents(spark, ["щфэ"]), model))
    assert (row["lang_pred"], row["score"]) == ("east", 1.0)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\N{COMBINING ACUTE ACCENT}",
        generate_text("hard", 100_000).upper(),
    ]
    rows = records(identify_languages(documents(spark, texts), model))
    for row, text in zip(rows, texts, strict=True):
        assert row["lang_pred"] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row["score"] <= 1 and row["size"] == "extra"
    assert rows[-1]["lang_pred"] == "hard"


def test_handles_ties_duplicate_rows_and_empty_inputs(spark, model):
    docs = documents_with_ids(spark, [(1, "same"), (1, "same"), (None, "same")])
    tied_df = identify_languages(docs, fit(spark, [("b", "same"), ("a", "same")]))
    assert row_multiset(tied_df.select("lang_pred", "score")) == {("a", 0.5): 3}
    assert row_multiset(
        identify_languages(docs, fit(spark, [])).select("lang_pred")
    ) == {("und",): 3}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            spark.range(3).selectExpr("id AS lang", "'a' AS text"), max_languages=2
        )


def test_query_is_accurate_on_held_out_documents(spark, corpus_folder, corpus):
    rows = records(language_id(spark, corpus_folder))
    assert [r["held_out"] for r in rows] == [
        crc32(b"%d" % d["doc_id"]) % 5 == 0 for d in corpus
    ]
    correct = [
        r["lang_pred"] == doc["lang"] for r, doc in zip(rows, corpus) if r["held_out"]
    ]
    assert np.mean(correct) >= 0.98
