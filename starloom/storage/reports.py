"""Reports on table file layout and size. Tables must be passed in as plain file scans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lag, lit
from pyspark.sql.types import DecimalType, StructField

from starloom.operators.frames import alias_columns, explode_rows, quoted, total

# Logical size in bytes of each fixed-width type.
_TYPE_BYTE_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add each row's source ``file_name`` and its zero-based index in that file, ``file_row``."""
    return df.selectExpr(
        "*", "_metadata.file_name AS file_name", "_metadata.row_index AS file_row"
    )


def file_listing(df: DataFrame, key: str, sized: bool = False) -> DataFrame:
    """Return each non-empty file's row count, key range and whether it is in ascending key order.

    If ``sized`` is set, also compute each file's logical and stored bytes in the same scan.
    """
    row_index = col("_metadata.row_index")
    file_size = col("_metadata.file_size")
    key_size_aggs = alias_columns(
        logical_bytes=F.sum(_row_bytes(df)), stored_bytes=F.max(file_size)
    )
    file_size_aggs = alias_columns(
        logical_bytes=F.sum("logical_bytes"), stored_bytes=F.max("stored_bytes")
    )
    key_stats_df = df.groupBy(
        *alias_columns(file_name="_metadata.file_name", key=key)
    ).agg(
        *alias_columns(rows=count("*"), first=F.min(row_index), last=F.max(row_index)),
        *(key_size_aggs if sized else ()),
    )
    prev_key_end = lag("last", default=-1).over(
        Window.partitionBy("file_name").orderBy("key")
    )
    return (
        key_stats_df.withColumn("in_order", prev_key_end < col("first"))
        .groupBy("file_name")
        .agg(
            *alias_columns(
                row_count=F.sum("rows"),
                min_key=F.min("key"),
                max_key=F.max("key"),
                is_sorted=bool_and("in_order"),
            ),
            *(file_size_aggs if sized else ()),
        )
    )


def table_size_from_listing(listing_df: DataFrame) -> DataFrame:
    """Compute the ``table_size`` metrics from a ``file_listing`` built with ``sized=True``."""
    return listing_df.agg(
        *[total(c).alias(c) for c in ("row_count", "logical_bytes", "stored_bytes")]
    )


def layout_summary(listings_df: DataFrame) -> DataFrame:
    """Summarize clustering quality per ``table_name`` from file listings.

    Two files overlap if each one's minimum key is below the other's maximum. Pairs are counted with
    a sweep line over the keys: each file overlaps every range that is still open at its start.
    """
    has_range = col("min_key") < col("max_key")
    start_event = alias_columns(
        at="min_key", opens=has_range.cast("int"), starts=lit(True)
    )
    end_event = alias_columns(
        at="max_key", opens=-has_range.cast("int"), starts=lit(False)
    )
    events_df = listings_df.select("*", explode_rows([start_event, end_event]))
    sweep_window = Window.partitionBy("table_name").orderBy("at", "opens")
    open_count = F.sum("opens").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events_df.withColumn("overlaps", open_count)
        .filter("starts")
        .groupBy("table_name")
        .agg(
            *alias_columns(
                unsorted_files=count_if(~col("is_sorted")),
                overlapping_pairs=total("overlaps"),
                file_count=count("*"),
                largest_file_rows=F.max("row_count"),
            )
        )
    )


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the row count, distinct key count and key range."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("_rows"))
    return key_counts_df.agg(
        *alias_columns(
            row_count=total("_rows"),
            distinct_keys=count(key),
            min_key=F.min(key),
            max_key=F.max(key),
        )
    )


def table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the logical and stored sizes in bytes."""
    file_columns = alias_columns(
        file="_metadata.file_path", stored_bytes="_metadata.file_size"
    )
    size_aggs = alias_columns(row_count=count("*"), logical_bytes=F.sum(_row_bytes(df)))
    return table_size_from_listing(df.groupBy(*file_columns).agg(*size_aggs))


def _row_bytes(df: DataFrame) -> Column:
    return expr(" + ".join(["0L", *map(_value_bytes, df.schema)]))


def _value_bytes(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, DecimalType):
        size = 8 if field.dataType.precision <= 18 else 16
    else:
        size = _TYPE_BYTE_WIDTHS.get(
            field.dataType.simpleString(), f"octet_length(string({name}))"
        )
    return f"if({name} IS NULL, 0, {size})"
