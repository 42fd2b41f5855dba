"""Detect credentials using fixed regex rules and formats learned from labelled examples.

A probabilistic automaton is fitted for each kind of credential, plus one for long tokens in
ordinary text. Candidates are scored by the likelihood ratio of their best format to the best benign
model. This detects standalone credentials that lack the keyword or length a rule requires.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, min_by, pmod, xxhash64

from starloom.llm.automata import ALPHABET_SIZE, Automaton, infer_automaton
from starloom.llm.documents import sanitized_text
from starloom.llm.tasks import (
    Columns,
    apply_arrow_udf,
    map_partition_slices,
    with_struct_fields,
)

ORDINARY = "ordinary"
LEARNED = "learned"


class Rule(NamedTuple):
    """A regex rule whose last group captures a credential of at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int


# Match assignments to common secret names, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)

_MATCHERS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_LONG_TOKEN = r"[A-Za-z0-9+/_-]{16,}"
_WHOLE_LONG_TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_-]){_LONG_TOKEN}")
_RESULT_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: int, end: int, value_start: int, format: string, log_odds: double>>"
)


class _SecretCandidate(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretFormats:
    """An automaton for each kind of credential, and one for benign tokens."""

    credentials: dict[str, Automaton]
    ordinary: Automaton

    def judge(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log odds against the best benign model."""
        if not self.credentials:
            return None, None
        best_score, kind = max(
            (a.log_likelihood(value), kind) for kind, a in self.credentials.items()
        )
        is_word = value.isalpha() and (value.isupper() or value[1:].islower())
        alphabet_size = 10 if value.isdigit() else 26 if is_word else ALPHABET_SIZE
        uniform_score = -len(value) * math.log(alphabet_size)
        return kind, best_score - max(
            self.ordinary.log_likelihood(value), uniform_score
        )


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Extract the ``kind`` and ``value`` of rule matches and other long tokens in a corpus."""

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            examples = {
                (candidate.kind, text[candidate.value_start : candidate.end])
                for text, candidates in _find_candidates(batch["text"])
                for candidate in candidates
            }
            if examples:
                yield list(zip(*sorted(examples)))

    return map_partition_slices(
        docs.select(sanitized_text().alias("text")),
        extract_examples,
        "kind string, value string",
    )


def fit_formats(
    examples: DataFrame,
    max_examples: int = 1000,
    max_length: int = 256,
    max_kinds: int = 100,
) -> SecretFormats:
    """Learn a format from the ``value`` strings of each ``kind``; ``ordinary`` marks benign values.

    For each kind, values of up to ``max_length`` characters are hashed into ``max_examples``
    buckets, and one value is sampled per bucket. Rows with a null kind or value are ignored.
    Raises ``ValueError`` if there are more than ``max_kinds`` kinds.
    """
    valid_examples = (
        examples.select("kind", "value").dropna().filter(length("value") <= max_length)
    )
    value_hash = xxhash64("value")
    buckets = valid_examples.groupBy("kind", pmod(value_hash, lit(max_examples)))
    sample = buckets.agg(min_by("value", value_hash).alias("value"))
    values_by_kind = defaultdict(list)
    for row in sample.limit(max_kinds * max_examples + 1).collect():
        values_by_kind[row.kind].append(row.value)
    if len(values_by_kind) > max_kinds:
        raise ValueError(f"the examples have more than {max_kinds} kinds")
    ordinary = infer_automaton(values_by_kind.pop(ORDINARY, []))
    return SecretFormats(
        {kind: infer_automaton(values) for kind, values in values_by_kind.items()},
        ordinary,
    )


def scan_secrets(
    docs: DataFrame, formats: SecretFormats, min_log_odds: float = 10.0
) -> DataFrame:
    """Add a ``secrets`` column of findings in the full text, sorted by start, then ``RULES`` order.

    Each finding has a ``kind``; ``start``, ``end`` and ``value_start`` offsets in code points; and
    the best-fitting ``format`` with its ``log_odds``. Every leftmost, non-overlapping rule match is
    reported regardless of score. A long token that overlaps no rule match is reported as
    ``learned`` if it scores at least ``min_log_odds``. Null or empty text has no findings. All rows
    are preserved, including duplicates, and any existing ``secrets`` column is replaced.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)

    def iter_findings(text: str, candidates: list[_SecretCandidate]) -> Iterator[tuple]:
        for kind, start, end, value_start in candidates:
            best_format, log_odds = broadcast_formats.value.judge(text[value_start:end])
            if kind != ORDINARY:
                yield kind, start, end, value_start, best_format, log_odds
            elif best_format is not None and log_odds >= min_log_odds:
                yield LEARNED, start, end, value_start, best_format, log_odds

    def scan_batch(texts: pa.Array) -> Columns:
        return [
            [
                list(iter_findings(*text_and_candidates))
                for text_and_candidates in _find_candidates(texts)
            ]
        ]

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession, sanitized_text(), scan_batch, _RESULT_SCHEMA
        ),
    )


def _find_candidates(texts: pa.Array) -> Iterator[tuple[str, list[_SecretCandidate]]]:
    """Yield each text with its rule matches, plus any other long tokens labelled ``ordinary``."""
    # Prefilter with Arrow's much cheaper regex check before searching for match offsets.
    patterns = [*(rule.pattern for rule in RULES), _LONG_TOKEN]
    match_flags = zip(
        *(pc.match_substring_regex(texts, pattern).to_pylist() for pattern in patterns)
    )
    for text, (*rule_flags, has_long_token) in zip(texts.to_pylist(), match_flags):
        candidates = [
            _SecretCandidate(rule.kind, *match.span(), match.start(matcher.groups))
            for rule, matcher, has_match in zip(RULES, _MATCHERS, rule_flags)
            if has_match
            for match in matcher.finditer(text)
            if len(match[matcher.groups]) >= rule.shortest
        ]
        if has_long_token:
            matched_mask = bytearray(len(text))
            for _, start, end, _ in candidates:
                matched_mask[start:end] = b"\x01" * (end - start)
            candidates += [
                _SecretCandidate(ORDINARY, *token.span(), token.start())
                for token in _WHOLE_LONG_TOKEN.finditer(text)
                if matched_mask.find(1, *token.span()) < 0
            ]
        yield text, sorted(candidates, key=lambda candidate: candidate.start)
