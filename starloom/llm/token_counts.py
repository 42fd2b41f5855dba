"""Compute exact token counts, distributing chunks of very large documents across tasks.

Adjacent chunks overlap, and each is encoded with offsets. Near a chunk's edges, its tokens may
differ from those of the full document. However, a BPE encoding is the unique token sequence in
which every adjacent pair is stable. If both chunks contain the same complete token (an anchor), far
enough from either edge that pre-tokenization is unaffected, splicing them at that token reproduces
the document's encoding. If any overlap has no anchor, the document is re-chunked with wider
overlaps until all its chunks align or it fits in a single chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    col,
    get,
    isnotnull,
    isnull,
    lead,
    length,
    monotonically_increasing_id,
    octet_length,
    when,
)

from starloom.llm.documents import sanitized_text
from starloom.llm.tasks import (
    Columns,
    apply_arrow_udf,
    map_partition_slices,
    with_struct_fields,
)
from starloom.llm.tokenizer_files import Tokens, read_tokenizer
from starloom.operators.frames import alias_columns, union_all
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch, materialize

_WIDENING_FACTOR = 8
_ANCHORS_TYPE = (
    "array<struct<span: struct<start: bigint, end: bigint>, tokens_before: bigint>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer's own count.

    The file must be a BPE model: ``.json`` for tokenizers or ``.model`` for sentencepiece. No
    BOS/EOS tokens, truncation or padding are applied. Chunks start every ``chunk_chars`` code
    points and overlap by ``overlap``; neither setting affects the counts. Null or empty text counts
    as 0. Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most chunk_chars")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_single_chunk = length("text") <= chunk_chars + overlap

    def count_batch_tokens(batch: pa.Array) -> Columns:
        return [list(map(tokenizer.value.count, batch.to_pylist()))]

    count_struct = apply_arrow_udf(
        spark, col("text"), count_batch_tokens, "n_tokens bigint"
    )
    results = [with_struct_fields(texts.filter(is_single_chunk), count_struct)]
    with Scratch(spark) as scratch:
        large_docs = scratch.keep(
            texts.filter(~is_single_chunk).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        pending_docs = large_docs
        while True:
            chunks = _cut(pending_docs, chunk_chars, overlap).repartition(
                "row", "start"
            )
            merged_counts = _merge_chunk_counts(
                _encode_chunks(chunks, tokenizer, chunk_chars, overlap)
            )
            doc_counts = materialize(
                lookup_join(large_docs.drop("text"), merged_counts, "row")
            )
            results.append(doc_counts.filter("aligned"))
            unaligned_rows = doc_counts.filter("NOT aligned").select("row")
            if not unaligned_rows.count():
                return union_all(
                    df.select("doc_id", "n_bytes", "n_tokens") for df in results
                )
            pending_docs = lookup_join(large_docs, unaligned_rows, "row", "left_semi")
            overlap *= _WIDENING_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap)


def _cut(huge: DataFrame, step: int, overlap: int) -> DataFrame:
    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_id, text in zip(
                batch["row"].to_pylist(), batch["text"].to_pylist()
            ):
                starts = list(range(0, max(len(text) - overlap, 1), step))
                yield [row_id] * len(starts), starts, [
                    text[start : start + step + overlap] for start in starts
                ]

    return map_partition_slices(
        huge.select("row", "text"),
        split_into_chunks,
        "row bigint, start bigint, text string",
    )


def _encode_chunks(
    chunks: DataFrame, tokenizer: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the anchors in its leading and trailing overlaps."""

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        margin = tokenizer.value.margin
        for batch in batches:
            summaries = []
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                tokens = tokenizer.value.tokens(text)
                head, tail = (
                    _find_anchors(
                        tokens,
                        start,
                        overlap_start + margin,
                        overlap_start + overlap - margin,
                    )
                    for overlap_start in (0, step)
                )
                summaries.append((len(tokens.starts), head, tail))
            yield batch["row"], batch["start"], *zip(*summaries)

    schema = f"row bigint, start bigint, size bigint, head {_ANCHORS_TYPE}, tail {_ANCHORS_TYPE}"
    return map_partition_slices(chunks, summarize_chunks, schema)


def _find_anchors(tokens: Tokens, origin: int, low: int, high: int) -> list[tuple]:
    """Return spans between consecutive boundaries in ``[low, high]``, with preceding token counts.

    Token boundaries inside a character are skipped. Each boundary is encoded as twice its document
    offset, plus 1 if it also starts a pre-tokenized piece, so that chunks must agree on both.
    """
    starts, ends, is_piece_start = tokens
    is_char_boundary = (starts[:-1] < ends[:-1]) & (ends[:-1] <= starts[1:])
    token_indices = 1 + np.flatnonzero(
        is_char_boundary & (low <= starts[1:]) & (starts[1:] <= high)
    )
    boundaries = (
        2 * (origin + starts[token_indices]) + is_piece_start[token_indices]
    ).tolist()
    return list(zip(zip(boundaries, boundaries[1:]), token_indices.tolist()))


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum token counts per document, splicing adjacent chunks at their first shared anchor."""
    next_head = lead("head").over(Window.partitionBy("row").orderBy("start"))
    overlaps = encoded_chunks.withColumn("next_head", next_head).withColumn(
        "shared", get(array_intersect("tail.span", "next_head.span"), 0)
    )
    left_count, right_count = (
        get(F.filter(anchors_col, lambda anchor: anchor["span"] == col("shared")), 0)[
            "tokens_before"
        ]
        for anchors_col in ("tail", "next_head")
    )
    contribution = when(isnull("next_head"), col("size")).otherwise(
        left_count - right_count
    )
    return (
        overlaps.select("row", contribution.alias("share"))
        .groupBy("row")
        .agg(
            *alias_columns(
                n_tokens=F.sum("share"), aligned=bool_and(isnotnull("share"))
            )
        )
    )
