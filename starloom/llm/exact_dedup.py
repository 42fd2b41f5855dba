"""Find exact duplicate documents, ignoring whitespace, with salting to handle skew.

Duplicates are aggregated in three stages: per task, per salted digest, and across a digest's salts.
Every stage groups by the full content as well as its digest, so a hash collision cannot merge
different texts. Rows are first counted per digest, and salts are allocated in proportion. Most
digests need only one salt, so their content is shuffled once and the second stage is final.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.llm.documents import (
    WHITESPACE_CHARS,
    fingerprint,
    filter_kept_documents,
    sanitized_text,
)
from starloom.operators.frames import alias_columns
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Scratch, materialize

# Duplicates in a partition whose ids differ only in these low bits share a salt, so they are
# combined map-side.
_NEIGHBOUR_BITS = 16


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    rows_per_salt: int = 1000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns ``doc_id``, ``fingerprint``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for
    each input row. Texts are compared with spaces, tabs and line breaks removed; null counts as
    empty. The longest original text is kept, with ties broken by smallest id (nulls last). Exactly
    one row per group is kept, even among identical rows. Other columns are ignored.
    """
    member = struct(
        *alias_columns(shortness=-length(sanitized_text()), unnamed=isnull("doc_id")),
        "doc_id",
        fingerprint().alias("fingerprint"),
    )
    content = regexp_replace(sanitized_text(), f"[{WHITESPACE_CHARS}]+", "")
    rows = docs.select(*alias_columns(member=member, content=content))
    rows = rows.withColumn("digest", digest(col("content")))
    with Scratch(docs.sparkSession) as scratch:
        salt_counts = rows.groupBy("digest").agg(
            ceil(count("*") / rows_per_salt).alias("salts")
        )
        groups = materialize(
            _aggregate_by_salt(rows, scratch.keep(salt_counts.filter("salts > 1")))
        )
    unsalted_groups = groups.filter("salt IS NULL").select(
        "digest",
        "members",
        *alias_columns(winner="best", group_size="size", holds_winner=lit(True)),
    )
    resolved_groups = unsalted_groups.unionByName(
        _merge_salted_aggregates(groups.filter("salt IS NOT NULL"))
    )
    return resolved_groups.select(
        "*", posexplode("members").alias("place", "member")
    ).select(
        "member.doc_id",
        "member.fingerprint",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("holds_winner") & (col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, rows_per_salt: int = 1000) -> DataFrame:
    """Return the rows marked ``kept`` by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, rows_per_salt))


def _aggregate_by_salt(rows: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Run the first two stages: Spark aggregates map-side, then again after the shuffle.

    Each salt gets roughly the requested number of rows, or one partition's range of adjacent ids.
    """
    id_range_hash = xxhash64(
        spark_partition_id(), shiftright("member.doc_id", _NEIGHBOUR_BITS)
    )
    salted = lookup_join(
        rows.withColumn("run", id_range_hash), salt_counts, "digest", "left"
    )
    groups = salted.groupBy(
        "digest", pmod("run", "salts").alias("salt"), "content"
    ).agg(sort_array(collect_list("member")).alias("members"))
    return groups.withColumns(
        {
            "content": when(isnotnull("salt"), col("content")),
            "best": col("members")[0],
            "size": size("members").cast("long"),
        }
    )


def _merge_salted_aggregates(groups: DataFrame) -> DataFrame:
    """Run the third stage: merge the partial aggregates, given one row per content and salt."""
    merged = groups.groupBy("digest", "content").agg(
        *alias_columns(first=F.min(struct("best", "salt")), group_size=F.sum("size"))
    )
    return lookup_join(groups, merged, ["digest", "content"]).select(
        "digest",
        "members",
        "group_size",
        *alias_columns(
            winner="first.best", holds_winner=col("salt") == col("first.salt")
        ),
    )
