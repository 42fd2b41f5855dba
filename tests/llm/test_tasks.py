"""Test that tasks receive complete slices and groups regardless of Spark's batch boundaries."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import documents as document_rules
from starloom.llm.documents import fingerprint, filter_by_document_keys, sanitized_text
from starloom.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    per_group,
    prepare_session,
    iter_slices,
)
from starloom.llm.words import split_words
from tests.llm.support import documents
from tests.support.answers import row_multiset, final_plan


def test_slices_cover_each_value_once_and_approximate_target_size():
    texts = pa.array(["ab", "", None, "c" * 50, "de", "fg", "hi"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 4)
    ] == [
        ["ab", "", None, "c" * 50],
        ["de", "fg"],
        ["hi"],
    ]
    assert list(iter_slices(texts[:0])) == []


def test_prepare_session_sets_batch_size_only_when_unset(spark):
    for configured, expected in ((None, str(BATCH_BYTES)), ("1000000", "1000000")):
        session = spark.newSession()
        if configured:
            session.conf.set(BATCH_BYTES_SETTING, configured)
        prepare_session(session)
        assert session.conf.get(BATCH_BYTES_SETTING) == expected


def test_per_group_reassembles_groups_spanning_multiple_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(100).selectExpr("bigint(sqrt(id)) AS k", "id")

    def summarize_group(group):
        return [
            group["k"].to_numpy()[:1],
            group["id"].to_numpy()[:1],
            np.array([len(group)]),
        ]

    result_df = per_group(
        df, ["k"], ["id"], summarize_group, "k bigint, first bigint, n bigint"
    )
    assert row_multiset(result_df) == row_multiset(
        (k, k * k, 2 * k + 1) for k in range(1, 10)
    )


def test_split_words_returns_letter_sequences_with_per_text_offsets():
    texts = ["😀 Élan, élan!", "", "x1y"]
    words = split_words(texts)
    actual = [
        texts[i][start:end]
        for i, start, end in zip(words.texts, words.starts, words.ends)
    ]
    assert actual == ["Élan", "élan", "x", "y"]
    assert words.entries.tolist() == [0, 0, 1, 2]


def test_malformed_text_is_read_with_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert row_multiset(malformed_df.select(sanitized_text())) == row_multiset(
        [["a�b"]]
    )


@pytest.mark.parametrize("bound", [1, 2])
def test_document_keys_are_broadcast_only_within_row_limit(
    spread_spark, monkeypatch, bound
):
    monkeypatch.setattr(document_rules, "MAX_BROADCAST_ROWS", bound)
    docs = documents(spread_spark, "abc")
    keys_df = docs.filter("doc_id > 0").select(
        "doc_id", fingerprint().alias("fingerprint")
    )
    unmatched_df = filter_by_document_keys(docs, keys_df, "left_anti").select("text")
    assert ("Broadcast" in final_plan(unmatched_df)) == (bound == 2)
    assert row_multiset(unmatched_df) == row_multiset([["a"]])
