"""Helpers shared by the operators for sanitizing, fingerprinting and filtering documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from starloom.operators.frames import has_fixed_width
from starloom.storage.scratch import materialize

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_BROADCAST_ROWS = 500_000


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def fingerprint() -> Column:
    """Hash the text to distinguish rows with a null or duplicate ``doc_id``."""
    return xxhash64(sanitized_text())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small and has fixed-width rows."""
    is_small = has_fixed_width(df) and df.count() <= MAX_BROADCAST_ROWS
    return broadcast(df) if is_small else df


def filter_by_document_keys(
    docs: DataFrame, doc_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join ``docs`` to materialized ``doc_keys`` on ``doc_id`` and ``fingerprint``.

    A small key table is broadcast to avoid shuffling the text; a large one uses a shuffle join.
    """
    id_col, fingerprint_col = (f"_{uuid4().hex}" for _ in range(2))
    join_keys = broadcast_if_small(
        doc_keys.select("doc_id", "fingerprint").toDF(id_col, fingerprint_col)
    )
    condition = col("doc_id").eqNullSafe(col(id_col)) & (
        fingerprint() == col(fingerprint_col)
    )
    return docs.join(join_keys, condition, how)


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts``, which has one row per document.

    Among rows with the same id and text, at most one is kept: the first when sorted as a string.
    """
    keep_flags = verdicts.groupBy("doc_id", "fingerprint").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    affected_keys = materialize(keep_flags.filter("NOT all_stay"))
    unaffected_docs = filter_by_document_keys(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("one_stays")
    if not duplicate_keys.count():
        return unaffected_docs
    duplicates = filter_by_document_keys(docs, duplicate_keys).select(
        "doc_id", fingerprint().alias("fingerprint"), struct("*").alias("row")
    )
    first_row = min_by("row", col("row").cast("string")).alias("row")
    return unaffected_docs.union(
        duplicates.groupBy("doc_id", "fingerprint").agg(first_row).select("row.*")
    )
