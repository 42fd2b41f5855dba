"""Split batches of text into lowercase words, dictionary-encoded so each is analysed only once."""

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import lengths_to_offsets, mix64

# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words stored as code points, with a 0 delimiter before and after each word.

    Word ``i``, including both delimiters, is ``codes[edges[i] : edges[i + 1] + 1]``.
    """

    codes: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.edges[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1:] + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each ``codes[start:end]`` slice."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum((self.codes + np.uint64(1)) * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers


@dataclass(frozen=True)
class Words:
    """Word occurrences in order, as parallel arrays of text index, offsets and vocabulary index."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    vocabulary: Vocabulary

    def only(self, mask: np.ndarray) -> "Words":
        columns = (self.texts, self.starts, self.ends, self.entries)
        return Words(*(column[mask] for column in columns), self.vocabulary)


def split_words(texts: list[str]) -> Words:
    """Split texts into runs of letters and combining marks. Offsets are in code points."""
    raw_codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    codes = _build_word_char_table().take(raw_codes, mode="clip")
    word_mask = codes != 0
    boundaries = 1 + np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]

    word_mask[starts - 1] = True
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts + 1)),
        pa.py_buffer(codes[word_mask]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets_buffer, data_buffer = encoded.dictionary.buffers()
    vocab_offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(encoded.dictionary) + 1) // 4
    )
    vocab_codes = np.append(
        np.frombuffer(data_buffer, np.uint32, vocab_offsets[-1]), np.uint32(0)
    )

    text_offsets = 1 + lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return Words(
        text_indices,
        starts - text_offsets[text_indices],
        ends - text_offsets[text_indices],
        encoded.indices.to_numpy(),
        Vocabulary(vocab_codes, vocab_offsets),
    )


@cache
def letter_flags() -> np.ndarray:
    """Return a boolean lookup table marking which code points are letters."""
    return np.array([chr(code).isalpha() for code in range(_CODE_POINTS)])


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase, and other code points to 0."""
    return np.array(
        [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LM"
                else 0
            )
            for character in map(chr, range(_CODE_POINTS))
        ],
        np.uint32,
    )
