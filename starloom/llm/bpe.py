"""Byte-level BPE with a transducer-based encoder and a streaming decoder.

Encoding and decoding each take a single pass with no shuffle. The vocabulary is compiled once and
broadcast; its size does not depend on the corpus.
"""

import base64
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.documents import sanitized_text
from starloom.llm.pieces import Splitter
from starloom.llm.tasks import Columns, apply_arrow_udf, with_struct_fields
from starloom.llm.transducer import Merges, Transducer, Utf8StreamDecoder, pack_tokens

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 170_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_STEP = 4096


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in the full text independently.

    ``rank_file`` has one base64 token and its rank per line. There are no special tokens. Null or
    empty text yields an empty array. All rows, including duplicates, and all other columns are
    preserved; an existing ``token_ids`` column is replaced.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        Codec(read_merges(rank_file), pattern)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        return [codec.value.encode(texts)]

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession, sanitized_text(), encode_batch, "token_ids array<int>"
        ),
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing it if it already exists.

    A null or empty array decodes to an empty string. Each null id, unknown id and invalid UTF-8
    sequence decodes to U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec(read_merges(rank_file)))

    def decode_batch(token_ids: pa.Array) -> Columns:
        return [codec.value.decode(token_ids)]

    token_ids = col("token_ids").cast("array<bigint>")
    return with_struct_fields(
        df, apply_arrow_udf(df.sparkSession, token_ids, decode_batch, "decoded string")
    )


def round_trip(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in one Python worker, for verifying that encoding is lossless."""
    codec = docs.sparkSession.sparkContext.broadcast(
        Codec(read_merges(rank_file), pattern)
    )

    def round_trip_batch(texts: pa.Array) -> Columns:
        token_ids = codec.value.encode(texts)
        return [token_ids, codec.value.decode(token_ids)]

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        apply_arrow_udf(docs.sparkSession, sanitized_text(), round_trip_batch, schema),
    )


def read_merges(rank_file: str) -> Merges:
    return _compile_merges(Path(rank_file).read_bytes())


@lru_cache(maxsize=2)
def _compile_merges(listing: bytes) -> Merges:
    entries = (line.split() for line in listing.splitlines() if line.strip())
    return Merges({base64.b64decode(token): int(rank) for token, rank in entries})


class Codec:
    """Worker-side BPE encoder and decoder. Lazily built caches live as long as the broadcast."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN) -> None:
        self._merges = merges
        self._splitter = Splitter(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_piece = self._pieces.__getitem__
        packed_ids = bytearray()
        offsets = [0]
        for piece_batches in self._splitter.split(texts):
            for pieces in piece_batches:
                packed_ids += b"".join(map(encode_piece, pieces))
            offsets.append(len(packed_ids) // 4)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(packed_ids, np.int32))

    def decode(self, id_lists: pa.Array) -> list[str]:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        _, byte_offsets, data = token_bytes.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(ids) + 1)
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        texts = []
        for start, end in zip(row_offsets, row_offsets[1:]):
            decoder, parts = Utf8StreamDecoder(), []
            for i in range(start, end, _IDS_PER_STEP):
                chunk = data[
                    byte_offsets[i] : byte_offsets[min(i + _IDS_PER_STEP, end)]
                ]
                parts.append(decoder.feed(chunk.to_pybytes()))
            texts.append("".join(parts) + decoder.finish())
        return texts

    @cached_property
    def _pieces(self) -> "_PieceIds":
        return _PieceIds(self._merges)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a final U+FFFD entry for unknown ids."""
        tokens = self._merges.tokens
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        token_bytes = [tokens.get(rank, replacement) for rank in range(max(tokens) + 2)]
        return pa.array(token_bytes, pa.large_binary())


class _PieceIds(dict):
    """Cache of packed token ids for recent pieces, to avoid re-encoding frequent words."""

    def __init__(self, merges: Merges) -> None:
        self._ranks = merges.ranks
        self._transducer = Transducer(merges)

    def __missing__(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        rank = self._ranks.get(piece_bytes)
        packed_ids = (
            self._transducer.encode(piece_bytes)
            if rank is None
            else pack_tokens((rank,))
        )
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids
