"""Pre-tokenize text into the pieces that BPE encodes independently, matching tiktoken's splits.

Regex engines may use different Unicode versions, so a character that only one classifies as a
letter shifts a split boundary. For splitting only, each such ambiguous character is replaced with
a stable placeholder from the character class that tiktoken assigns to it.
"""

from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A letter and a number with stable Unicode categories, and a permanent noncharacter.
_PLACEHOLDERS = {
    r"\p{L}": "\N{HEBREW LETTER ALEF}",
    r"\p{N}": "\N{ARABIC-INDIC DIGIT ZERO}",
}
_NONCHARACTER = chr(0xFFFF)
_PIECES_PER_BATCH = 2**18


class Splitter:
    """Regex pre-tokenizer that yields matches in bounded batches, regardless of text length."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._stand_ins = _build_unicode_substitutions()
        self._disputed = f"[{''.join(map(chr, self._stand_ins)) or _NONCHARACTER}]"

    def split(self, texts: pa.Array) -> Iterator[Iterator[list[str]]]:
        """Return one iterator per text, yielding its pieces in order and in batches."""
        has_ambiguous_chars = pc.match_substring_regex(
            texts, self._disputed
        ).to_pylist()
        return map(self._pieces, texts.to_pylist(), has_ambiguous_chars)

    def _pieces(self, text: str, has_ambiguous_chars: bool) -> Iterator[list[str]]:
        if not has_ambiguous_chars and len(text) <= _PIECES_PER_BATCH:
            yield self._pattern.findall(text, concurrent=False)
            return
        substituted_text = (
            text.translate(self._stand_ins) if has_ambiguous_chars else text
        )
        spans = map(
            regex.Match.span, self._pattern.finditer(substituted_text, concurrent=False)
        )
        while pieces := [
            text[start:end] for start, end in islice(spans, _PIECES_PER_BATCH)
        ]:
            yield pieces


@cache
def _build_unicode_substitutions() -> dict[int, str]:
    """Map code points that only one regex engine treats as a letter or number to placeholders."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in _PLACEHOLDERS.items():
        # The encoder drops unmatched characters, so a round trip enumerates the character class.
        probe = tiktoken.Encoding(
            "probe",
            pat_str=f"{pattern}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        regex_only |= dict.fromkeys(sorted(regex_chars - tiktoken_chars), _NONCHARACTER)
        tiktoken_only |= dict.fromkeys(
            sorted(tiktoken_chars - regex_chars), placeholder
        )
    return str.maketrans(regex_only | tiktoken_only)
