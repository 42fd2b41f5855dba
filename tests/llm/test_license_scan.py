"""Tests for license scanning: exact names against a naive scan, and fuzzy matching of notices."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.llm.license_scan import LICENSE_NAMES, Template, scan_licenses
from starloom.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    documents_with_ids,
)
from tests.support.answers import row_multiset, final_plan

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICE = [f"w{number}" for number in range(30)]
TEMPLATES = [Template("notice", " ".join(NOTICE))]


def match_spans(spark, texts, templates=TEMPLATES, **options):
    rows = records(scan_licenses(documents(spark, texts), templates, **options))
    return [
        [(m["first_word"], m["last_word"], m["coverage"]) for m in r["matches"]]
        for r in rows
    ]


def test_query_finds_all_license_name_occurrences_without_python_udfs(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *(name.text for name in LICENSE_NAMES),
        "license",
        "MIT",
        "by",
        "cc",
        "GNU General",
        "é",
    ]
    separators = [" ", " ", "-", "_", "\n", "", "\N{NO-BREAK SPACE}", ", "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(1 + i % 12)
        )
        for i in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "MİT license",
        "cc by " * 500,
        f"{random_text(rng, 200_000)} mit license",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = license_findings(spark, str(tmp_path))
    for row, text in zip(records(result_df), texts, strict=True):
        words = re.findall(WORD, (text or "").encode().lower().decode())
        phrases = [(label, name.lower().split()) for label, name in LICENSE_NAMES]
        hits = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in phrases
            if words[pos : pos + len(phrase)] == phrase
        ]
        positions = [pos for pos, _ in hits]
        labels = sorted({label for _, label in hits})
        bounds = min(positions, default=None), max(positions, default=None)
        assert list(row.values())[1:6] == [
            len(words),
            len(hits),
            *bounds,
            ",".join(labels),
        ]
        assert (
            set(labels) <= set(row["labels"].split(","))
            and bool(hits) <= row["score"] <= 1
        )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", final_plan(result_df)
    )


def test_edited_notice_matches_as_single_span_with_lower_coverage(spark):
    edits = [
        ["x", *NOTICE, "y"],
        [*NOTICE[:10], "added", "words", *NOTICE[10:]],
        [*NOTICE[:10], *NOTICE[11:20], "changed", *NOTICE[21:]],
        [*NOTICE, *NOTICE],
    ]
    assert match_spans(spark, map(" ".join, edits)) == [
        [(1, 30, 1.0)],
        [(0, 31, 30 / 32)],
        [(0, 28, 28 / 30)],
        [(0, 29, 1.0), (30, 59, 1.0)],
    ]


def test_distant_or_out_of_order_fragments_do_not_match(spark):
    cases = [
        NOTICE[:15],
        [*NOTICE[:15], *["x"] * 5, *NOTICE[15:]],
        NOTICE[15:] + NOTICE[:15],
    ]
    assert match_spans(spark, map(" ".join, cases)) == [[], [], []]
    assert match_spans(spark, [" ".join(cases[1])], max_drift=5) == [[(0, 34, 30 / 35)]]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 2)
    texts = [random_text(Random(2), 200), "an Unlicense here"]
    templates = [Template("one", "unlicense"), *LICENSE_NAMES]
    assert match_spans(spark, texts, templates) == [[], [(1, 1, 1.0)]]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "none"),
        (None, "CC BY-NC"),
        (None, None),
    ]
    result_df = scan_licenses(documents_with_ids(spark, rows))
    labels_df = result_df.selectExpr(
        "doc_id", "n_words", "array_join(matches.label, ' ')"
    )
    expected = [
        *[(1, 2, "mit")] * 2,
        (1, 1, ""),
        (None, 3, "cc-by cc-by-nc"),
        (None, 0, ""),
    ]
    assert row_multiset(labels_df) == row_multiset(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [Template("blank", "...")])
