"""Broadcastable BPE tokenizers loaded from SentencePiece or Hugging Face tokenizers files."""

import json
import re
import unicodedata
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from starloom.llm.bpe import SPLIT_PATTERN
from starloom.llm.transducer import Merges

# Split patterns and normalizers inspect only a few characters of context, so this is a safe bound.
_CONTEXT_CHARS = 16
# tiktoken's regex engine uses stack space proportional to the length of a whitespace run.
_MAX_FAST_PATH_LENGTH = 100_000
_NON_LATIN_PATTERN = re.compile(r"[^\x00-ſ]")


class Tokens(NamedTuple):
    """Token offsets in code points, and whether each token starts a pre-tokenized piece."""

    starts: np.ndarray
    ends: np.ndarray
    opens_piece: np.ndarray


class SentencePieceFile:
    """A tokenizer loaded from a SentencePiece ``.model`` file.

    ``margin`` is the distance from a chunk edge within which pre-tokenization may be affected.
    """

    margin = _CONTEXT_CHARS

    def __init__(self, content: bytes) -> None:
        self._content = content

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def tokens(self, text: str) -> Tokens:
        offsets = self._processor.encode(text, return_type="offset_mapping")["offsets"]
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        return Tokens(starts, ends, np.zeros(len(starts), bool))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)


class TokenizersFile:
    """A tokenizer loaded from a Hugging Face tokenizers ``.json`` file.

    ``margin`` is the distance from a chunk edge within which pre-tokenization may be affected.
    """

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError(
                "chunks can be spliced only for a BPE model without dropout"
            )
        self._content = content
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_byte_ranks(config)
        self.margin = _CONTEXT_CHARS + max(map(len, self._specials), default=0)

    def count(self, text: str) -> int:
        """Count tokens, using tiktoken (5x as fast) when it is guaranteed to give the same count."""
        if self._ranks and self._is_ordinary(text):
            return len(self._fast_encoder.encode_ordinary(text))
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def tokens(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        return Tokens(starts, ends, np.diff(encoding.word_ids, prepend=-1) != 0)

    def _is_ordinary(self, text: str) -> bool:
        if len(text) > _MAX_FAST_PATH_LENGTH or any(
            special in text for special in self._specials
        ):
            return False
        return text.isascii() or all(
            map(_has_stable_unicode_category, set(_NON_LATIN_PATTERN.findall(text)))
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


TokenizerFile = SentencePieceFile | TokenizersFile


def read_tokenizer(path: str) -> TokenizerFile:
    class_by_suffix = {".json": TokenizersFile, ".model": SentencePieceFile}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"a tokenizer file ends in .json or .model, unlike {path}")
    return class_by_suffix[Path(path).suffix](Path(path).read_bytes())


@lru_cache(maxsize=65536)
def _has_stable_unicode_category(character: str) -> bool:
    """Check whether a character's letter/number classification is stable across Unicode versions."""
    current = unicodedata.category(character)
    legacy = unicodedata.ucd_3_2_0.category(character)
    return current != "Cn" and (
        current[0] == legacy[0] or not {current[0], legacy[0]} & {"L", "N"}
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Return merge ranks for a plain rank-ordered byte-level BPE with the default split, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    # The file encodes printable bytes as themselves and the rest, in order, starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    merge_rules = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    if (
        not {*"".join(map("".join, merge_rules))}
        <= char_to_byte.keys()
        <= model["vocab"].keys()
    ):
        return None
    pairs = [
        tuple(bytes(map(char_to_byte.get, symbol)) for symbol in merge)
        for merge in merge_rules
    ]
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in pairs
    ]
    merges = Merges({token: rank for rank, token in enumerate(tokens)})
    inferred_pairs = [
        (tokens[left], tokens[right]) for left, right in merges.halves.values()
    ]
    return merges.ranks if inferred_pairs == pairs else None
