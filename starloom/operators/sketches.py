"""Lightweight profiling of integer keys in a single scan, without shuffling the input rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
)

from starloom.operators.frames import (
    filter_without_pushdown,
    alias_columns,
    union_with_label,
)
from starloom.storage.scratch import materialize

# Broadcast limit for the orphan-check bitmap, in 64-bit words (one word per row).
MAX_BROADCAST_KEYS = 2_000_000
# 2**14 HyperLogLog registers give a standard error below 1%.
_HLL_BITS = 14


def distinct_estimates(
    sides: Mapping[str, DataFrame], key: str, combined_label: str
) -> DataFrame:
    """Return exact ``keyed_rows`` and approximate distinct key counts, per ``side`` and combined.

    The combined estimate merges the per-side sketches to avoid another scan.
    """
    agg_exprs = alias_columns(
        rows=count("key"), sketch=hll_sketch_agg("key", _HLL_BITS)
    )
    sketches_df = union_with_label(
        {
            name: df.select(col(key).alias("key")).agg(*agg_exprs)
            for name, df in sides.items()
        },
        "own",
    )
    return (
        sketches_df.withColumn("side", explode(array("own", lit(combined_label))))
        .groupBy("side")
        .agg(
            *alias_columns(
                keyed_rows=F.sum("rows"),
                distinct_estimate=hll_sketch_estimate(hll_union_agg("sketch")),
            )
        )
    )


def range_bounds(
    rows: DataFrame, key: str, num_ranges: int, error: float = 0.0005
) -> DataFrame:
    """Estimate the boundary keys of equal-sized ranges, within a relative rank error of ``error``."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    sketch_df = rows.agg(
        *alias_columns(
            keyed_rows=count(key),
            bounds=percentile_approx(key, quantiles, int(1 / error)),
        )
    )
    return sketch_df.select(
        "keyed_rows", posexplode("bounds").alias("place", "bound_key")
    ).select((col("place") + 1).alias("bound_no"), "keyed_rows", "bound_key")


def hot_keys(rows: DataFrame, key: str, min_fraction: float = 0.005) -> DataFrame:
    """Find every key with at least ``min_fraction`` of the keyed rows, and none below half of that.

    A frequent-items sketch with n counters is off by at most 3.5 / n of the rows. It is sized for
    an error below a quarter of ``min_fraction``, and the reporting cutoff is three quarters of it.
    """
    num_counters = int(16 / min_fraction)
    max_keys = int(2 / min_fraction)
    top_k = call_function("approx_top_k", "key_value", lit(max_keys), lit(num_counters))
    return (
        _non_null_keys(rows, key)
        .agg(*alias_columns(keyed_rows=count("*"), top=top_k))
        .select(inline("top").alias("key_value", "row_estimate"), "keyed_rows")
        .filter(col("row_estimate") >= 0.75 * min_fraction * col("keyed_rows"))
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``fact_rows`` for each child key missing from the parent.

    Parent keys are packed into a bitmap with 64 consecutive keys per word. For surrogate keys this
    is exact and several times smaller than a Bloom filter. If the bitmap is small enough to
    broadcast, only orphan keys are shuffled; otherwise the child's distinct keys are shuffled to
    join with it.
    """
    word_index = shiftright(col("key_value").cast("long"), 6)
    bit_index = col("key_value").bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    keys_by_word = _non_null_keys(parent, key).groupBy(word_index.alias("word"))
    bitmap_df = materialize(keys_by_word.agg(bit_or(bit_mask).alias("bits")))
    child_keys_df = _non_null_keys(child, key).withColumn("fact_rows", lit(1))
    row_count = F.sum("fact_rows").alias("fact_rows")
    if bitmap_df.count() <= MAX_BROADCAST_KEYS:
        bitmap_df = broadcast(bitmap_df)
    else:
        child_keys_df = child_keys_df.groupBy("key_value").agg(row_count)
    is_orphan = getbit(coalesce("bits", lit(0)), bit_index) == 0
    orphans_df = child_keys_df.join(
        bitmap_df, word_index == col("word"), "left"
    ).filter(is_orphan)
    return orphans_df.groupBy("key_value").agg(row_count)


def _non_null_keys(rows: DataFrame, key: str) -> DataFrame:
    return filter_without_pushdown(
        rows.select(*alias_columns(key_value=key)), isnotnull("key_value")
    )
