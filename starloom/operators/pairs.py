"""Exact pair matching that prunes candidates first and splits large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from starloom.operators.frames import alias_columns
from starloom.operators.joins import adaptive_lookup_join
from starloom.storage.scratch import materialize

TILE_SIDE = 128
_TEXT_BLOCK = 64


def frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Return the pairs ``item < other`` found in at least ``min_baskets`` baskets, with their lift.

    Infrequent items are pruned first. The ``min_baskets - 1`` largest baskets are never expanded
    into pairs: any qualifying pair also occurs elsewhere, so it can be looked up in them later. The
    remaining baskets are counted per tile, and only each task's partial counts are shuffled.
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, not {min_baskets}")
    basket_items_df = materialize(
        df.select(*alias_columns(basket=basket_col, item=item_col)).distinct()
    )
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    largest_baskets = [
        row.basket for row in sizes_df.orderBy(desc("size")).take(min_baskets - 1)
    ]
    in_largest = col("basket").isin(largest_baskets)
    item_stats_df = basket_items_df.groupBy("item").agg(
        *alias_columns(
            baskets=count("*"), largest=collect_list(when(in_largest, col("basket")))
        )
    )
    frequent_df = item_stats_df.filter(col("baskets") >= min_baskets)
    remaining_df = basket_items_df.filter(~in_largest)
    pruned_df = adaptive_lookup_join(
        remaining_df, frequent_df.select("item"), "item", "left_semi"
    )
    sized_df = adaptive_lookup_join(pruned_df, sizes_df.filter("size > 1"), "basket")
    pair_counts_df = (
        _tiled_self_join(
            sized_df.withColumns({"left": lit(True), "right": lit(True)}), ["basket"]
        )
        .filter("item < other")
        .groupBy("item", "other")
        .count()
    )
    for side in ("item", "other"):
        lookup_df = frequent_df.toDF(side, f"{side}_baskets", f"{side}_largest")
        pair_counts_df = adaptive_lookup_join(pair_counts_df, lookup_df, side)
    pair_support = col("count") + size(array_intersect("item_largest", "other_largest"))
    total_baskets = sizes_df.agg(count("*")).scalar()
    support_product = col("item_baskets").cast("double") * col("other_baskets")
    return pair_counts_df.filter(pair_support >= min_baskets).select(
        "item",
        "other",
        pair_support.alias("pair_baskets"),
        "item_baskets",
        "other_baskets",
        (pair_support.cast("double") * total_baskets / support_product).alias("lift"),
    )


def within_one_edit(df: DataFrame) -> DataFrame:
    """Find pairs of ``(item, scope, text)`` rows in the same scope within edit distance 1.

    Returns ``item < other`` and ``edits``. Identical texts are grouped and compared once, and only
    matching groups are expanded into row pairs, so the cost scales with the output size.
    """
    df = materialize(df).filter("scope != '' AND text != ''")
    texts_df = _distinct_texts(df)
    fuzzy_matches_df = _one_edit_apart(texts_df)
    matches_df = fuzzy_matches_df.select(
        "a", "b", greatest("a_size", "b_size").alias("size")
    ).unionByName(
        texts_df.filter("size > 1").select(*alias_columns(a="group", b="group"), "size")
    )
    match_groups_df = matches_df.withColumn(
        "group", explode(array_distinct(array("a", "b")))
    )
    item_groups_df = adaptive_lookup_join(df, texts_df.drop("size"), ["scope", "text"])
    members_df = adaptive_lookup_join(
        item_groups_df, match_groups_df, "group"
    ).withColumns({"left": col("group") == col("a"), "right": col("group") == col("b")})
    return (
        _tiled_self_join(members_df, ["a", "b"])
        .filter("a != b OR item < other")
        .select(
            *alias_columns(
                item=least("item", "other"),
                other=greatest("item", "other"),
                edits=(col("a") != col("b")).cast("int"),
            )
        )
    )


def texts_within_one_edit(df: DataFrame) -> DataFrame:
    """Like ``within_one_edit``, but pair distinct texts so that duplicates add no output rows.

    Returns ``scope``, ``text <= other``, ``edits`` and the row count of each text. A text is
    paired with itself if it occurs in more than one row.
    """
    texts_df = _distinct_texts(df)
    sides = [
        struct(*alias_columns(text=f"{side}_text", size=f"{side}_size"))
        for side in ("a", "b")
    ]
    text_struct = struct("text", "size")
    fuzzy_matches_df = _one_edit_apart(texts_df).select(
        "a_scope", least(*sides), greatest(*sides), lit(1)
    )
    pairs_df = fuzzy_matches_df.union(
        texts_df.filter("size > 1").select("scope", text_struct, text_struct, lit(0))
    )
    return pairs_df.toDF("scope", "low", "high", "edits").selectExpr(
        "scope",
        "low.text",
        "high.text AS other",
        "edits",
        "low.size",
        "high.size AS other_size",
    )


def _distinct_texts(df: DataFrame) -> DataFrame:
    texts_df = df.groupBy("scope", "text").agg(
        *alias_columns(group=F.min("item"), size=count("*"))
    )
    return materialize(texts_df).filter("scope != '' AND text != ''")


def _one_edit_apart(texts_df: DataFrame) -> DataFrame:
    candidates_df = _one_edit_candidates(texts_df)
    for side in ("a", "b"):
        lookup_df = texts_df.toDF(f"{side}_scope", f"{side}_text", side, f"{side}_size")
        candidates_df = adaptive_lookup_join(candidates_df, lookup_df, side)
    return candidates_df.filter(
        "a_scope = b_scope AND levenshtein(a_text, b_text, 1) = 1"
    )


def _one_edit_candidates(texts_df: DataFrame) -> DataFrame:
    """Find groups ``a`` and ``b`` at edit distance 1. Hash collisions may add false positives.

    Every single-character deletion of each text is hashed. Two texts differ by a substitution if
    they share a deletion hash at the same position, and by an insertion if a deletion hash of one
    equals the full-text hash of the other. To keep long texts cheap, they are split into blocks,
    and the prefix and suffix around each block are hashed only once.
    """
    start = col("start")
    block = col("block")
    block_size = lit(_TEXT_BLOCK)
    blocks_df = (
        texts_df.withColumn(
            "start", explode(sequence(lit(0), length("text"), block_size))
        )
        .withColumn("before", xxhash64("scope", left("text", start)))
        .withColumn("block", substr("text", start + 1, block_size))
    )
    # To match a deletion from a longer text, the shorter text's block ends one character earlier.
    suffix_hash = xxhash64(substr("text", start + block_size))
    full_hash = xxhash64("before", left(block, block_size - 1), suffix_hash)
    full_hashes_df = blocks_df.select(*alias_columns(b="group", signature=full_hash))
    deletion_hash = xxhash64("before", overlay(block, lit(""), "place", 1), "after")
    deletions_df = (
        blocks_df.filter(block != "")
        .withColumn("after", xxhash64(substr("text", start + block_size + 1)))
        .withColumn("place", explode(sequence(lit(1), length(block))))
        .select(*alias_columns(a="group", signature=deletion_hash), "place")
    )
    join_keys = ["signature", "place"]
    buckets_df = (
        deletions_df.groupBy(*join_keys)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    members_df = adaptive_lookup_join(
        deletions_df.withColumnRenamed("a", "item"), buckets_df, join_keys
    )
    substitutions_df = _tiled_self_join(
        members_df.withColumns({"left": lit(True), "right": lit(True)}), join_keys
    )
    insertions_df = adaptive_lookup_join(
        deletions_df, full_hashes_df, "signature"
    ).select("a", "b")
    candidates_df = insertions_df.union(
        substitutions_df.filter("item < other").select("item", "other")
    )
    return candidates_df.select(
        *alias_columns(a=least("a", "b"), b=greatest("a", "b"))
    ).distinct()


def _tiled_self_join(members_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Cross join each group's ``left`` items with its ``right`` items, as ``item`` and ``other``.

    ``size`` is an upper bound on both sides of a group. The group's pair matrix is split into tiles
    of about ``TILE_SIDE`` items per side, and work is partitioned by tile rather than by group.
    """
    is_left, is_right, num_buckets, bucket, tile = map(
        col, ("left", "right", "parts", "part", "tile")
    )
    row_tiles = sequence(bucket * num_buckets, bucket * num_buckets + num_buckets - 1)
    column_tiles = sequence(bucket, num_buckets * num_buckets - 1, num_buckets)
    tiles = (
        when(~is_right, row_tiles)
        .when(~is_left, column_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    sides = alias_columns(
        item=when(
            is_left & (tile - tile % num_buckets == bucket * num_buckets), col("item")
        ),
        other=when(is_right & (tile % num_buckets == bucket), col("item")),
    )
    # Pin the partition count, since Spark would size partitions by input rather than output pairs.
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        members_df.withColumn("parts", ceil(col("size") / TILE_SIDE))
        .withColumn("part", pmod(xxhash64("item"), num_buckets))
        .withColumn("tile", explode(tiles))
        .select(*group_cols, tile, *sides)
        .repartition(num_partitions, *group_cols, "tile")
        .groupBy(*group_cols, "tile")
        .agg(*alias_columns(item=collect_list("item"), other=collect_list("other")))
        .withColumn("item", explode("item"))
        .withColumn("other", explode("other"))
    )
