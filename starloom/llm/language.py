"""Identify languages at the word level and label the language spans of multilingual texts.

Each word's candidate languages are filtered by script, then scored with naive Bayes over its
character n-grams. Viterbi decoding assigns the best language to every word, with a penalty for
each language switch. Training is a single counting pass over all labelled texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm.arrays import lengths_to_offsets, expand_run_lengths
from starloom.llm.documents import sanitized_text
from starloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    apply_arrow_udf,
    map_partition_slices,
    with_struct_fields,
)
from starloom.llm.words import Vocabulary, letter_flags, split_words

UNDETERMINED = "und"

# The first code point of each range of Unicode blocks, and the script of its letters.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "Syriac"),
    (0x0750, "Arabic"),
    (0x0780, "Thaana"),
    (0x07C0, "Other"),
    (0x0870, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Mongolian"),
    (0x18B0, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3000, "Han"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3130, "Hangul"),
    (0x3190, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB13, "Armenian"),
    (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "Hangul"),
    (0x10000, "Other"),
    (0x20000, "Han"),
)
_SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_BITS = np.array([1 << _SCRIPTS.index(script) for _, script in SCRIPT_RANGES])

_NUM_HASH_BUCKETS = 2**18
_NGRAM_LENGTHS = (1, 2, 3, 4)
_POOLED_SHARE = 0.05
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language script bitmasks and hashed n-gram log odds (1 MB per language)."""

    languages: list[str]
    scripts: np.ndarray
    log_odds: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, min_script_share: float = 0.01, max_languages: int = 200
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    A script is assigned to a language if at least ``min_script_share`` of its words use it. To
    bound the model size, more than ``max_languages`` distinct labels raise ``ValueError``.
    Duplicate rows are counted every time they occur.
    """
    training_df = labelled_docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    language_rows = (
        training_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    languages = [row.lang for row in language_rows]
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                totals[lang] = totals.get(lang, 0) + _count_features(texts)
        for lang, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield np.full(len(nonzero), languages.index(lang)), nonzero, counts[nonzero]

    partial_counts = map_partition_slices(
        training_df, count_partition_features, "language int, feature int, times double"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("times").cast("float"))
        .toArrow()
    )
    language_ids, feature_ids, feature_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((len(languages), _NUM_HASH_BUCKETS + len(_SCRIPTS)), np.float32)
    counts[language_ids, feature_ids] = feature_counts
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_HASH_BUCKETS])
    )
    # Smooth towards the pooled distribution so that n-grams unseen in every language are neutral.
    pooled_freqs = (ngram_freqs.sum(axis=0) + 1 / _NUM_HASH_BUCKETS) / (
        len(languages) + 1
    )
    log_odds = np.log(_POOLED_SHARE + (1 - _POOLED_SHARE) * ngram_freqs / pooled_freqs)
    script_masks = (script_freqs >= min_script_share) @ (1 << np.arange(len(_SCRIPTS)))
    return LanguageModel(languages, script_masks, log_odds)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, replacing any existing columns with those names.

    Only the text is read. Spans are code point offsets aligned to word boundaries. ``lang_pred``
    is the language covering the most letters, with ties broken by sort order. ``score`` is its
    fraction of the letters multiplied by its probability over those letters. Null texts and texts
    without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. All rows are preserved, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def label_batch(texts: pa.Array) -> Columns:
        return list(
            zip(*_label_texts(texts.to_pylist(), broadcast_model.value, switch_penalty))
        )

    # Viterbi is faster on large batches, but keeps one score per word and language in memory.
    batch_bytes = BATCH_BYTES // max(2, len(model.languages) // 4)
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession,
            sanitized_text(),
            label_batch,
            _RESULT_SCHEMA,
            batch_bytes,
        ),
    )


def decode_language_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Run batched Viterbi decoding and return each text's ``(start, end, language)`` word spans.

    ``scores[language, word]`` concatenates the texts along the word axis, and ``lengths`` gives
    their word counts. All texts are decoded together, one word position per step. The best path
    stays in a language until its score falls more than ``penalty`` below the maximum.
    """
    text_ids, positions = expand_run_lengths(lengths)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(np.bincount(positions))
    step_indices = step_offsets[positions] + length_ranks[text_ids]
    relative_scores = np.empty_like(scores)
    relative_scores[:, step_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
        current = relative_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    relative_scores = relative_scores.take(step_indices, axis=1)

    next_indices = np.arange(1, len(text_ids) + 1, dtype=np.int32)
    span_starts = np.maximum.accumulate(
        np.where(relative_scores < -penalty, next_indices, np.int32(0)), axis=1
    )
    text_offsets = lengths_to_offsets(lengths).tolist()
    paths = []
    for text_start, end in zip(text_offsets, text_offsets[1:]):
        spans = []
        while end > text_start:
            language = int(relative_scores[:, end - 1].argmax())
            start = max(text_start, int(span_starts[language, end - 1]))
            spans.append((start, end, language))
            end = start
        paths.append(spans[::-1])
    return paths


def _label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple]:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return results
    words = split_words(texts)
    script_masks = _script_bits(words.vocabulary)
    words = words.only(script_masks[words.entries] != 0)
    scores = _score_words(words.vocabulary, script_masks, model).take(
        words.entries, axis=1
    )
    letter_offsets = lengths_to_offsets(words.ends - words.starts)
    paths = decode_language_spans(
        scores, np.bincount(words.texts, minlength=len(texts)), penalty
    )
    for text_id, spans in enumerate(paths):
        if not spans:
            continue
        letter_counts = np.zeros(len(model.languages))
        for start, end, language in spans:
            letter_counts[language] += letter_offsets[end] - letter_offsets[start]
        dominant = int(letter_counts.argmax())
        log_odds = sum(
            scores[:, a:b].sum(axis=1, dtype=float)
            for a, b, k in spans
            if k == dominant
        )
        odds = np.exp(log_odds - log_odds.max())
        results[text_id] = (
            model.languages[dominant],
            letter_counts[dominant] / letter_counts.sum() * odds[dominant] / odds.sum(),
            [
                (words.starts[a], words.ends[b - 1], model.languages[k])
                for a, b, k in spans
            ],
        )
    return results


def _score_words(
    vocabulary: Vocabulary, script_masks: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Score each word against the languages that share the most scripts with it."""
    script_overlap = np.bitwise_count(model.scripts[:, None] & script_masks)
    candidates = script_overlap == script_overlap.max(axis=0)
    word_ids, buckets = _hash_ngrams(vocabulary)
    scores = np.full(candidates.shape, _EXCLUDED_SCORE, np.float32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        sums = np.bincount(
            word_ids, model.log_odds[language].take(buckets), len(vocabulary)
        )
        # Average over n-gram lengths, since each length counts the same letters again.
        np.copyto(
            scores[language], sums / len(_NGRAM_LENGTHS), where=candidates[language]
        )
    return scores


def _count_features(texts: list[str]) -> np.ndarray:
    """Return the hashed n-gram counts, followed by the word count for each script."""
    words = split_words(texts)
    word_counts = np.bincount(words.entries, minlength=len(words.vocabulary))
    word_ids, buckets = _hash_ngrams(words.vocabulary)
    script_masks = _script_bits(words.vocabulary)
    script_counts = [
        word_counts[(script_masks >> bit) & 1 == 1].sum()
        for bit in range(len(_SCRIPTS))
    ]
    return np.concatenate(
        [np.bincount(buckets, word_counts[word_ids], _NUM_HASH_BUCKETS), script_counts]
    )


def _hash_ngrams(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash bucket of each whole word and each of its n-grams.

    N-grams include the word's two boundary markers.
    """
    word_ids = [np.arange(len(vocabulary))]
    hashes = [vocabulary.hashes(vocabulary.starts, vocabulary.ends)]
    for length in _NGRAM_LENGTHS:
        ngram_word_ids, positions = expand_run_lengths(
            np.maximum(vocabulary.ends - vocabulary.starts - length + 1, 0)
        )
        starts = vocabulary.starts[ngram_word_ids] + positions
        word_ids.append(ngram_word_ids)
        hashes.append(vocabulary.hashes(starts, starts + length))
    return np.concatenate(word_ids), np.concatenate(hashes).view(np.int64) & (
        _NUM_HASH_BUCKETS - 1
    )


def _script_bits(vocabulary: Vocabulary) -> np.ndarray:
    """Return each word's script bitmask, which is 0 if it contains only combining marks."""
    range_indices = np.searchsorted(_RANGE_STARTS, vocabulary.codes, side="right") - 1
    bits = _RANGE_BITS[range_indices] * letter_flags()[vocabulary.codes]
    return np.bitwise_or.reduceat(bits, vocabulary.starts)
