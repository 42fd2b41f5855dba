"""Skew-tolerant joins that only broadcast data known to be small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, shiftright
from pyspark.sql.types import IntegerType, IntegralType

from starloom.operators.frames import has_fixed_width, alias_columns, quoted, union_all

# Row limit for an explicit broadcast. This many bitmap blocks take about 40 MB as a hash table.
MAX_BROADCAST_KEYS = 160_000
# Number of low key bits that address a position in a bitmap word (64 keys) and block (512 keys).
_WORD_BITS, _BLOCK_BITS = 6, 9


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    stored_keys: bool = False,
) -> DataFrame:
    """Join many ``rows`` to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    across tasks. It can only split when both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning, so a plain join next to an aggregation on the
    same key stays skewed. Null-safe equality makes the join partition on a different expression,
    which keeps the skew join optimization available. It also stops Spark from inferring a
    not-null filter that would clean each raw id a second time.

    With ``stored_keys``, nulls never match and the join uses plain equality on the keys and their
    hashes. Skewed partitions can still be split, and a key filter on either side is pushed down
    to both scans.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}

    def build_key_condition(key: str) -> str:
        if stored_keys:
            cast_key = f"try_cast({quoted(key)} AS {lookup_df.schema[key].dataType.simpleString()})"
            return f"{quoted(key)} = {aliases[key]} AND hash({cast_key}) = hash({aliases[key]})"
        if rows.schema[key].dataType == lookup_df.schema[key].dataType == IntegerType():
            # Hash joins are fastest on a single long key, so encode null just past the int range.
            return " = ".join(
                f"coalesce({side}, {2**31}L)" for side in (quoted(key), aliases[key])
            )
        return f"{quoted(key)} <=> {aliases[key]}"

    condition = expr(" AND ".join(map(build_key_condition, keys)))
    renamed = lookup_df.toDF(*[aliases.get(name, name) for name in lookup_df.columns])
    return rows.join(renamed, condition, how).drop(*aliases.values())


def defer_broadcast(rows: DataFrame) -> DataFrame:
    """Return the same rows, deferring the broadcast decision until their size is known at runtime.

    Spark estimates table size from compressed files, so the keys of ten million rows can look like
    a few megabytes but take hundreds on the driver. A union with an empty relation of unknown size
    invalidates that estimate and leaves the decision to adaptive query execution (AQE).
    """
    spark = rows.sparkSession
    # Create it in the JVM so that no Python function is serialized with the tasks.
    empty_jdf = spark._jsparkSession.createDataFrame(
        spark._jsc.emptyRDD(), rows._jdf.schema()
    )
    return rows.union(DataFrame(empty_jdf, spark))


def adaptive_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    stored_keys: bool = False,
) -> DataFrame:
    """Run ``lookup_join`` with ``defer_broadcast``, for inputs that both grow with the data."""
    # Only an inner join can broadcast its left side.
    return lookup_join(
        defer_broadcast(rows) if how == "inner" else rows,
        defer_broadcast(lookup_df),
        on,
        how,
        stored_keys,
    )


def fits_bitmap(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether the join key is one integer column whose bitmap can be broadcast."""
    key, *other_keys = keys.columns
    if other_keys or not all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (rows, keys)
    ):
        return False
    blocks = keys.select(shiftright(quoted(key), _BLOCK_BITS)).distinct()
    return blocks.count() <= MAX_BROADCAST_KEYS


def bitmap_lookup(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join ``rows`` to a (key, boolean) table whose keys satisfy ``fits_bitmap``.

    The table is broadcast as a bitmap with up to 512 keys per row, so ``rows`` is not shuffled.
    """
    flag = quoted(flags.columns[1])
    joined = _with_bitmap_blocks(rows, flags, _listed="true", _flagged=flag)
    flag_sql = f"if({_has_bit('_listed')}, {_has_bit('_flagged')}, NULL) AS {flag}"
    return joined.selectExpr(*map(quoted, rows.columns), flag_sql)


def bitmap_contains(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's key is in ``keys``.

    The keys must satisfy ``fits_bitmap``. This broadcasts one bit per key, whereas
    ``bitmap_lookup`` needs two.
    """
    contains_sql = f"coalesce({_has_bit('_listed')}, false) AS {quoted(name)}"
    return _with_bitmap_blocks(rows, keys, _listed="true").selectExpr(
        *map(quoted, rows.columns), contains_sql
    )


def _with_bitmap_blocks(
    rows: DataFrame, lookup_df: DataFrame, **conditions: str
) -> DataFrame:
    """Add each row's bitmap block per condition, and its ``_word`` index and ``_bit`` mask."""
    key = quoted(lookup_df.columns[0])
    # Without the coalesce, Spark would infer a not-null filter that cleans each raw id again.
    offset = f"int(coalesce({key}, 0) & {2**_BLOCK_BITS - 1})"
    address = [
        f"shiftright({key}, {_BLOCK_BITS}) AS _block",
        f"shiftright({offset}, {_WORD_BITS}) AS _word",
        f"shiftleft(1L, {offset} & {2**_WORD_BITS - 1}) AS _bit",
    ]

    def aggregate_words(condition: str) -> Column:
        word_indices = range(2 ** (_BLOCK_BITS - _WORD_BITS))
        word_exprs = (
            f"bit_or(if(_word = {i} AND {condition}, _bit, 0L))" for i in word_indices
        )
        return expr(f"array({', '.join(word_exprs)})")

    blocks = lookup_df.selectExpr("*", *address).groupBy("_block")
    bitmap = blocks.agg(
        *[
            aggregate_words(condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    return lookup_join(
        rows.selectExpr("*", *address), broadcast(bitmap), "_block", "left"
    )


def _has_bit(block: str) -> str:
    return f"(get({block}, _word) & _bit) != 0"


def prefilter_by_keys(
    keys: DataFrame, n_keys: int, stored_df: DataFrame, exactly: bool = False
) -> DataFrame:
    """Filter ``stored_df`` to ``keys`` with a broadcast semi join if they are few and fixed-width.

    This avoids shuffling a large table to check a small batch against it. Otherwise all stored
    rows are returned for a later shuffle join, unless ``exactly`` is set. In that case the keys
    are broadcast as a bitmap if they fit one, which also avoids the shuffle, with an adaptive
    semi join as the fallback.
    """
    if n_keys <= MAX_BROADCAST_KEYS and has_fixed_width(keys):
        return lookup_join(stored_df, broadcast(keys), keys.columns, "left_semi")
    if exactly and fits_bitmap(stored_df, keys):
        return (
            bitmap_contains(stored_df, keys, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )
    if exactly:
        return adaptive_lookup_join(
            stored_df, keys.distinct(), keys.columns, "left_semi"
        )
    return stored_df


def count_keys_by_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per key in each side, returning one count column per side.

    Every side must contain only the key columns. This replaces an outer join and pre-aggregates
    before the shuffle, so a hot key contributes one row per task.
    """
    keys = next(iter(sides.values())).columns
    tagged = union_all(
        df.selectExpr("*", f"{i} AS _side") for i, df in enumerate(sides.values())
    )
    counts = [expr(f"count_if(_side = {i}) AS {name}") for i, name in enumerate(sides)]
    return tagged.groupBy(*keys).agg(*counts)
