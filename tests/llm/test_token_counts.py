"""Test that chunked token counts match each tokenizer library's count for the full text."""

from functools import cache
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import token_counts as counting
from starloom.llm.queries import TOKENIZER_FILE, token_counts, tokenizer_path
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizer_files import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support.answers import row_multiset

FILES = (TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model")


@cache
def library_count(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_counts(name, rows):
    return row_multiset(
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text in rows
    )


@pytest.fixture
def overlaps_tried(monkeypatch):
    overlaps, original_cut = [], counting._cut

    def cut_spy(large_docs, step, overlap):
        overlaps.append(overlap)
        return original_cut(large_docs, step, overlap)

    monkeypatch.setattr(counting, "_cut", cut_spy)
    return overlaps


@pytest.mark.parametrize("name", FILES)
def test_counts_are_exact_for_edge_case_texts_with_small_chunks(spark, name):
    rng = Random(1)
    fragments = [text for text in EDGE_CASE_TEXTS if text]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 900),
        random_text(rng, 400).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(20)]
    texts += [unit * 700 for unit in ("a", "ab", " ", "-", "7", "😀", "<|endoftext|>")]
    texts += [random_text(rng, 100)[:length] for length in (200, 201, 202, 302, 303)]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path(name), 101, overlap=100
    )
    assert row_multiset(counts_df) == expected_counts(name, enumerate(texts))


def test_long_prose_chunks_align_without_retry(spark, overlaps_tried):
    texts = [random_text(Random(2), 150_000)]
    counts_df = count_tokens(documents(spark, texts), tokenizer_path(TOKENIZER_FILE))
    assert row_multiset(counts_df) == expected_counts(TOKENIZER_FILE, enumerate(texts))
    assert overlaps_tried == [256]


def test_retries_misaligned_chunks_with_larger_overlap(spark, overlaps_tried):
    texts = [f"{random_text(Random(3), 50)} {'a' * 500} {random_text(Random(4), 900)}"]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path(TOKENIZER_FILE), 101, overlap=100
    )
    assert row_multiset(counts_df) == expected_counts(TOKENIZER_FILE, enumerate(texts))
    assert overlaps_tried == [100, 800]


def test_fast_encoder_matches_library_across_unicode():
    tokenizer = read_tokenizer(tokenizer_path(TOKENIZER_FILE))
    for code_point in [*range(0x3100), *range(0xE000, 0x32400, 23)]:
        text = "the{0}'s 1{0}'ll .{0}'d  {0}".format(chr(code_point))
        assert tokenizer.count(text) == library_count(TOKENIZER_FILE)(text)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    long_text = random_text(Random(5), 300)
    path = tokenizer_path(TOKENIZER_FILE)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (None, "short"),
        (None, None),
    ]
    assert row_multiset(
        count_tokens(documents_with_ids(spark, rows), path, 300)
    ) == expected_counts(TOKENIZER_FILE, rows)
    assert count_tokens(documents(spark, []), path).collect() == []


def test_query_counts_tokens_for_every_document(spark, corpus_folder, corpus):
    counts = expected_counts(
        TOKENIZER_FILE, ((doc["doc_id"], doc["text"]) for doc in corpus)
    )
    assert row_multiset(token_counts(spark, corpus_folder)) == row_multiset(
        (*row, row[2] > 512) for row in counts
    )
