"""Per-task steps of the MinHash search: signatures, collision counting and exact verification."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    expand_run_lengths,
)

# A posting key is a coordinate's minimum hash, with the coordinate index in its lowest byte.
_COORDINATE_MASK = 0xFF
_KEYS_PER_MERGE = 32


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    Two documents are near-duplicates if their shingle sets (``shingle_words`` consecutive words per
    shingle) have a Jaccard similarity of at least ``similarity``. The false negative rate is at
    most ``miss_probability`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and similarity must be above 0 and at most 1"
            )
        if not 1 <= self.coordinates <= _COORDINATE_MASK + 1 or not self.min_matches:
            raise ValueError(
                "coordinates must be 256 at most, and enough for the miss probability"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest coordinate match threshold within ``miss_probability``, by the binomial CDF."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)


class Shingles:
    """Shingles for a batch of texts, stored as one column of word ids per shingle position."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        self.words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = self.words.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        lengths = self.words.value_lengths().fill_null(0).to_numpy()
        shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
        self.bounds = lengths_to_offsets(shingle_counts)
        text_ids, positions = expand_run_lengths(shingle_counts)
        starts = lengths_to_offsets(lengths)[text_ids] + positions
        text_lengths = lengths[text_ids]
        word_ids = encoded.indices.to_numpy()
        # A text shorter than the width has one shingle, padded with an out-of-vocabulary id.
        self._columns = [
            np.where(
                offset < text_lengths,
                word_ids.take(starts + offset, mode="clip"),
                len(self._vocabulary),
            )
            for offset in range(width)
        ]

    def keys(self) -> np.ndarray:
        """Return a collision-free integer key for each shingle, comparable within this batch."""
        base, limit = len(self._vocabulary) + 1, 1
        keys = np.zeros(self.bounds[-1], np.int64)
        for column in self._columns:
            if limit * base >= 2**63:
                keys, limit = _dictionary_encode(keys).astype(np.int64), len(keys)
            keys, limit = keys * base + column, limit * base
        return keys

    def sets(self, keys: np.ndarray) -> list[np.ndarray]:
        return [
            sorted_distinct(text_keys)
            for text_keys in np.split(keys, self.bounds[1:-1])
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        words = [
            *self._vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.zeros(self.bounds[-1], np.uint64)
        for column in self._columns:
            hashes = mix64(hashes + word_hashes[column])
        return hashes


def compute_sketches(
    texts: pa.Array, settings: MinHash
) -> tuple[list[int], list[bytes | None], pa.Array]:
    """Return each text's shingle set size and, if it has words, its digest and posting keys."""
    shingles = Shingles(texts, settings.shingle_words)
    sizes = [len(shingle_set) for shingle_set in shingles.sets(shingles.keys())]
    normalized_texts = pc.binary_join(shingles.words, pa.scalar(" ", texts.type)).cast(
        pa.large_binary()
    )
    digests = [
        text and hashlib.sha256(text).digest() for text in normalized_texts.to_pylist()
    ]

    has_words = np.diff(shingles.bounds) > 0
    starts = shingles.bounds[:-1][has_words]
    hashes = shingles.hashes()
    coordinates = np.arange(settings.coordinates, dtype=np.uint64)
    salt = np.uint64(xxhash.xxh3_64_intdigest(str(settings.seed).encode()))
    permuted, min_hashes = np.empty_like(hashes), []
    for multiplier in mix64(coordinates + salt) | np.uint64(1):
        min_hashes.append(
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
        )
    keys = (
        np.column_stack(min_hashes) & ~np.uint64(_COORDINATE_MASK) | coordinates
    ).view(np.int64)
    offsets = lengths_to_offsets(has_words * settings.coordinates)
    return sizes, digests, pa.ListArray.from_arrays(offsets, keys.ravel())


def find_candidate_pairs(
    tile: pa.RecordBatch, groups: np.ndarray, settings: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile row with the later rows in other ``groups`` that match on enough coordinates.

    Each row's ``keys`` are sorted rarest first. Pairs that share a key before the tile's bucket key
    are handled by that key's posting list, so each pair is counted in only one list. The remaining
    keys are compared in chunks, and a candidate is pruned as soon as it can no longer reach the
    match threshold.
    """
    lengths = tile["keys"].value_lengths().to_numpy()
    keys = tile["keys"].flatten().to_numpy()
    offsets = lengths_to_offsets(lengths).tolist()
    rows = np.repeat(np.arange(len(tile)), lengths)
    coordinates = keys & _COORDINATE_MASK
    signatures = np.zeros((settings.coordinates, len(tile)), np.int64)
    signatures[coordinates, rows] = keys
    bucket_key_positions = np.flatnonzero(keys == tile["bucket"][0].as_py())
    scan_starts = (
        bucket_key_positions.tolist()
        if len(bucket_key_positions) == len(tile)
        else offsets
    )
    is_single_block = tile["low"][0] == tile["high"][0]
    n_left = len(tile) - int(tile["side"].to_numpy().sum())
    for row in range(n_left):
        first_candidate = row + 1 if is_single_block else n_left
        pos = scan_starts[row]
        end = offsets[row + 1]
        prefix = slice(offsets[row], pos)
        shares_prefix_key = (
            signatures[coordinates[prefix], first_candidate:] == keys[prefix, None]
        ).any(axis=0)
        candidates = first_candidate + np.flatnonzero(
            (groups[first_candidate:] != groups[row]) & ~shares_prefix_key
        )
        match_counts = np.zeros(len(candidates), np.int64)
        while pos < end and len(candidates):
            chunk = slice(pos, pos := min(pos + _KEYS_PER_MERGE, end))
            match_counts += (
                signatures[coordinates[chunk, None], candidates] == keys[chunk, None]
            ).sum(axis=0)
            is_viable = match_counts + (end - pos) >= settings.min_matches
            candidates = candidates[is_viable]
            match_counts = match_counts[is_viable]
        if len(candidates):
            yield row, candidates


def find_verified_edges(
    tile: pa.RecordBatch, settings: MinHash
) -> list[tuple[int, int]]:
    """Return row pairs that form a spanning forest of the tile's near-duplicates.

    Each candidate pair is verified on the full shingle sets, unless its rows are already connected.
    """
    threshold = Fraction(settings.similarity).limit_denominator()
    shingles = Shingles(tile["text"], settings.shingle_words)
    shingle_sets = shingles.sets(_dictionary_encode(shingles.keys()))
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    in_probe = np.zeros(shingles.bounds[-1], bool)
    groups = tile["group"].to_numpy().copy()
    edges = []
    for row, candidates in find_candidate_pairs(tile, groups, settings):
        in_probe[shingle_sets[row]] = True
        is_shared = in_probe[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_probe[shingle_sets[row]] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        verified = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(verified):
            merged_groups, first_indices = np.unique(
                groups[verified], return_index=True
            )
            groups[np.isin(groups, merged_groups)] = groups[row]
            edges += [
                (row, candidate) for candidate in verified[first_indices].tolist()
            ]
    return edges


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy()
