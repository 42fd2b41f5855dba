"""Score toxicity with a linear classifier regularised against identity-term bias.

Toxic text often mentions an identity group, so an unconstrained classifier learns to treat the term
itself as toxic. To counter this, training uses counterfactual logit pairing: each labelled sentence
that mentions a group is paired with copies that mention other groups, and the squared difference
of their logits is added to the loss (Garg et al., "Counterfactual fairness in text classification
through robustness", 2019).

Features are hashed words, prefixes and suffixes. Their weights are non-negative, and a length
feature discounts chance matches. A text's score is the maximum over its passages, so benign text
cannot dilute toxic content. Passages overlap by about one long sentence, so a toxic sentence that
crosses a passage boundary is still scored intact.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, sqrt, xxhash64

from starloom.llm.arrays import lengths_to_offsets, sorted_distinct
from starloom.llm.documents import sanitized_text
from starloom.llm.tasks import (
    SLICE_BYTES,
    Columns,
    apply_arrow_udf,
    map_partition_slices,
)
from starloom.llm.words import Vocabulary, Words, split_words
from starloom.operators.frames import alias_columns
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch

THRESHOLD = 0.3

# Neutral identity terms. Terms in the same tuple are interchangeable in counterfactual swaps.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTHS = (4, 5, 6)
_SENTENCE = re.compile(r"[^.!?\n]+")
# About 3,000 characters, extended to a word boundary. Consecutive passages overlap by about 10%.
_PASSAGE = re.compile(r"(?=(.{1,3000}\w*))(?:\1\Z|.{1,2700}\w*)", re.DOTALL)
_PASSAGES_PER_BATCH = 512
_SWAPS_PER_SENTENCE = 3
_LONG_TEXT_WORDS = 1000
_L1_PENALTY, _L2_PENALTY = 0.1, 0.01
_MAX_SWEEPS, _SETTLED = 200, 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over sorted feature hashes. The last weight belongs to the length feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        passages = [
            (i, chunk)
            for i, text in enumerate(texts)
            for chunk in _PASSAGE.findall(text)
        ]
        logits = np.array([-np.inf if text else 0.0 for text in texts])
        for start in range(0, len(passages), _PASSAGES_PER_BATCH):
            text_indices, chunks = map(
                list, zip(*passages[start : start + _PASSAGES_PER_BATCH])
            )
            rows, columns, values = _build_design_matrix(chunks, self.features)
            np.maximum.at(
                logits, text_indices, np.bincount(rows, values * self.weights[columns])
            )
        return _sigmoid(self.bias + logits)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2048,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 5.0,
) -> ToxicityModel:
    """Train a model on the full text of documents that have a ``toxic`` label in ``labels``.

    The training sample is the ``max_examples`` labelled ids with the smallest hashes. Spark selects
    the top ``max_features`` features and aggregates the swap penalty, so the driver collects feature
    counts rather than text. Null ids and labels are ignored. Duplicate ids are deduplicated by
    taking the maximum label and text. If the sample has no toxic examples, every text scores 0.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.keep(_sample_training_data(docs, labels, max_examples))
        examples = sample_df.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        sample_ids, targets = (column.to_numpy() for column in examples.columns)
        if not targets.any():
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(1), -np.inf)
        features = _select_features(
            sample_df, int(targets.sum()), len(targets), max_features
        )
        doc_ids, columns, values = _collect_design_matrix(sample_df, features)
        penalty_matrix = pairing_weight * _compute_swap_penalty_matrix(
            sample_df, features, identity_terms
        )
    weights, bias = _fit_coordinate_descent(
        np.searchsorted(sample_ids, doc_ids), columns, values, targets, penalty_matrix
    )
    is_active = weights[:-1] > 0
    return ToxicityModel(features[is_active], weights[np.append(is_active, True)], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full text; null or empty text gets the intercept-only score.
    All rows are kept, including duplicates, and existing columns with these names are overwritten.
    """
    scored_df = docs.withColumn("score", _score_column(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> Columns:
        return [model.score(texts.to_pylist())]

    return apply_arrow_udf(spark, sanitized_text(), score_batch, "score double")[
        "score"
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    matched_labels = lookup_join(
        valid_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max(sanitized_text()).alias("text")
    )


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_examples: int, max_features: int
) -> np.ndarray:
    """Select the features most significantly over-represented in toxic texts."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"].to_pylist())
            hashes = _word_features(words.vocabulary)
            features = sorted_distinct(hashes[hashes != 0])
            rows, columns, _ = _feature_counts(words, hashes, features)
            toxic_counts = np.bincount(
                columns, batch["toxic"].to_numpy()[rows], len(features)
            )
            yield features.view(np.int64), toxic_counts, np.bincount(
                columns, minlength=len(features)
            )

    # Use smaller slices: counting every feature of every word takes several times the usual memory.
    schema = "feature bigint, toxic double, texts double"
    partial_df = map_partition_slices(
        sample_df, count_doc_frequencies, schema, SLICE_BYTES // 4
    )
    totals = partial_df.groupBy("feature").agg(
        *alias_columns(toxic=F.sum("toxic"), texts=F.sum("texts"))
    )
    doc_freq = col("texts")
    excess_toxic = col("toxic") - doc_freq * (n_toxic / n_examples)
    significance = excess_toxic / sqrt(doc_freq * (1 - doc_freq / n_examples) + 1)
    top_features = (
        totals.filter(excess_toxic > 0)
        .orderBy(significance.desc(), "feature")
        .limit(max_features)
        .collect()
    )
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _collect_design_matrix(
    sample_df: DataFrame, features: np.ndarray
) -> list[np.ndarray]:
    def build_sparse_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows, columns, values = _build_design_matrix(
                batch["text"].to_pylist(), features
            )
            yield batch["doc_id"].to_numpy()[rows], columns, values

    table = map_partition_slices(
        sample_df, build_sparse_entries, "doc_id bigint, feature int, value double"
    ).toArrow()
    sorted_table = table.sort_by([("feature", "ascending"), ("doc_id", "ascending")])
    return [column.to_numpy() for column in sorted_table.columns]


def _compute_swap_penalty_matrix(
    sample_df: DataFrame, features: np.ndarray, term_groups: Sequence[Sequence[str]]
) -> np.ndarray:
    """Compute M such that ``w @ M @ w`` sums each sentence's mean squared logit change on swaps."""
    moments = np.zeros((len(features) + 1,) * 2, np.float32)
    replacements = {
        term.casefold(): [*group[i + 1 :], *group[:i]]
        for group in term_groups
        if len(group) > 1
        for i, term in enumerate(group)
    }
    if not replacements:
        return moments
    term_pattern = "|".join(re.escape(term) for group in term_groups for term in group)
    term_regex = re.compile(rf"\b(?:{term_pattern})\b", re.IGNORECASE)

    def swap_terms(sentence: str, swap_index: int) -> str:
        def get_replacement(match: re.Match) -> str:
            choices = replacements.get(match[0].casefold(), [match[0]])
            return choices[swap_index * len(choices) // _SWAPS_PER_SENTENCE]

        return term_regex.sub(get_replacement, sentence)

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_candidate = pc.match_substring_regex(
                batch["text"], term_pattern, ignore_case=True
            )
            texts = batch["text"].filter(is_candidate).to_pylist()
            sentences = [
                s
                for text in texts
                for s in _SENTENCE.findall(text)
                if term_regex.search(s)
            ]
            sums: Counter = Counter()
            for swap_index in range(_SWAPS_PER_SENTENCE):
                for delta in _compute_feature_deltas(
                    sentences, [swap_terms(s, swap_index) for s in sentences], features
                ):
                    for (i, a), (j, b) in product(delta, repeat=2):
                        sums[i, j] += a * b / _SWAPS_PER_SENTENCE
            if sums:
                yield *zip(*sums), list(sums.values())

    partial_df = map_partition_slices(
        sample_df.select("text"),
        sum_outer_products,
        "first int, second int, moment double",
    )
    totals = partial_df.groupBy("first", "second").sum("moment").toArrow()
    rows, columns, values = (column.to_numpy() for column in totals.columns)
    moments[rows, columns] = values
    return moments


def _compute_feature_deltas(
    originals: list[str], counterfactuals: list[str], features: np.ndarray
) -> list[list[tuple]]:
    """Return the non-zero ``(feature index, delta)`` entries for each sentence pair."""
    deltas = [Counter() for _ in originals]
    for sentences, sign in ((originals, 1), (counterfactuals, -1)):
        for row, column, value in zip(
            *(part.tolist() for part in _build_design_matrix(sentences, features))
        ):
            deltas[row][column] += sign * value
    return [[entry for entry in delta.items() if entry[1]] for delta in deltas]


def _fit_coordinate_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    penalty_matrix: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights by minimising log loss plus elastic net and swap penalties."""
    column_offsets = lengths_to_offsets(
        np.bincount(columns, minlength=len(penalty_matrix))
    )
    weights = np.zeros(len(penalty_matrix))
    bias = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
    logits = np.full(len(targets), bias)
    has_swap_penalty = penalty_matrix.diagonal() > 0
    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at 0, so revisit the inactive ones only on every tenth sweep.
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for column in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            column_slice = slice(column_offsets[column], column_offsets[column + 1])
            row_indices = rows[column_slice]
            x = values[column_slice]
            p = _sigmoid(logits[row_indices])
            gradient = (
                x @ (p - targets[row_indices])
                + _L1_PENALTY
                + _L2_PENALTY * weights[column]
            )
            curvature = (x * x) @ (p * (1 - p)) + _L2_PENALTY
            if has_swap_penalty[column]:
                gradient += 2 * penalty_matrix[column] @ weights
                curvature += 2 * penalty_matrix[column, column]
            step = max(min(-gradient / curvature, 0.5), -0.5, -weights[column])
            weights[column] += step
            logits[row_indices] += step * x
            max_step = max(max_step, abs(step))
        p = _sigmoid(logits)
        step = float(
            np.clip((targets - p).sum() / ((p * (1 - p)).sum() + _L2_PENALTY), -1, 1)
        )
        bias, logits = bias + step, logits + step
        if is_full_sweep and max(max_step, abs(step)) < _SETTLED:
            break
    return weights, bias


def _build_design_matrix(
    texts: list[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse feature matrix as COO rows, columns and values, with text length last."""
    words = split_words(texts)
    rows, columns, counts = _feature_counts(
        words, _word_features(words.vocabulary), features
    )
    lengths = np.bincount(words.texts, minlength=len(texts)) / _LONG_TEXT_WORDS
    return (
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([columns, np.full(len(texts), len(features))]),
        np.concatenate([np.log1p(counts), -np.log1p(lengths)]),
    )


def _feature_counts(
    words: Words, hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature indices and occurrence counts. ``features`` must be sorted."""
    columns = np.searchsorted(features, hashes)
    is_known = (np.append(features, np.uint64(0))[columns] == hashes) & (hashes != 0)
    words = words.only(is_known.any(axis=1)[words.entries])
    n_columns = len(features) + 1
    flat_indices = (words.texts[:, None] * n_columns + columns[words.entries])[
        is_known[words.entries]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return flat_indices // n_columns, flat_indices % n_columns, counts


def _word_features(vocabulary: Vocabulary) -> np.ndarray:
    """Hash each word with its prefixes and suffixes, using 0 where the word is too short."""
    starts, ends = vocabulary.starts, vocabulary.ends
    affix_spans = [(starts, starts + 1 + length) for length in _PREFIX_LENGTHS]
    affix_spans += [(ends - 1 - length, ends) for length in _SUFFIX_LENGTHS]
    hashes = np.zeros((len(vocabulary), 1 + len(affix_spans)), np.uint64)
    hashes[:, 0] = vocabulary.hashes(starts, ends)
    for column, (affix_starts, affix_ends) in enumerate(affix_spans, start=1):
        has_affix = affix_ends - affix_starts < ends - starts
        hashes[has_affix, column] = vocabulary.hashes(
            affix_starts[has_affix], affix_ends[has_affix]
        )
    return hashes


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
