"""Exact profiling of raw values, for tables too large to inspect manually."""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from starloom.functions.dates import DATE_ORDERS, parse_date
from starloom.functions.numbers import DECIMAL_TEXT, to_integer
from starloom.functions.text import normalize_for_comparison, digit_pattern
from starloom.operators.cleaning import converted
from starloom.operators.counting import value_counts
from starloom.operators.frames import (
    any_of,
    literal_at_index,
    case_when,
    alias_columns,
    quoted,
    total,
    union_all,
    pad_groups,
)
from starloom.operators.joins import lookup_join
from starloom.parallel import parallel_map
from starloom.specs.model import Field

# Identifies a column as (table name, column name).
ColumnId = tuple[str, str]


def melt(tables: Mapping[str, DataFrame], columns: Sequence[ColumnId]) -> DataFrame:
    """Unpivot the columns into a string ``value`` and ``column_no``, the index into ``columns``."""

    def unpivot_table(name: str) -> DataFrame:
        stack_args = [
            f"{index}, string({quoted(column)})"
            for index, (table, column) in enumerate(columns)
            if table == name
        ]
        stacked_df = tables[name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)})"
        )
        return stacked_df.toDF("column_no", "value")

    return union_all(
        unpivot_table(name) for name in dict.fromkeys(table for table, _ in columns)
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with null and distinct counts, top value and string quality metrics.

    Value counts are computed first, and all other metrics are derived from them.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    values_df = melt(tables, columns)
    cell_counts = parallel_map(
        values_df.sparkSession, lambda df: df.count() * len(df.columns), tables.values()
    )
    counts_df = value_counts(values_df, sum(cell_counts), "rows")
    counts_df = pad_groups(counts_df, "column_no", range(len(columns)))
    value, row_count = col("value"), col("rows")
    is_blank = trim(value) == ""
    profile_df = counts_df.groupBy("column_no").agg(
        *alias_columns(
            row_count=total(row_count),
            null_rows=total(when(value.isNull(), row_count)),
            distinct_values=count(value),
            top=F.min(
                when(value.isNotNull(), struct((-row_count).alias("fewest"), value))
            ),
            blank_rows=total(when(is_blank, row_count)),
            padded_rows=total(when(~is_blank & (trim(value) != value), row_count)),
            max_length=F.max(length(value)),
        )
    )
    is_string = literal_at_index(
        "column_no", [dict(tables[t].dtypes)[c] == "string" for t, c in columns]
    )
    return profile_df.select(
        *_column_names(columns),
        "row_count",
        "null_rows",
        "distinct_values",
        *alias_columns(
            top_value="top.value", top_rows=coalesce(-col("top.fewest"), lit(0))
        ),
        *[
            when(is_string, col(name)).alias(name)
            for name in ("blank_rows", "padded_rows", "max_length")
        ],
    )


def spelling_variants(
    tables: Mapping[str, DataFrame], columns: Sequence[ColumnId]
) -> DataFrame:
    """Find values that differ from a more frequent value only in case or surrounding spaces."""
    counts_df = (
        melt(tables, columns)
        .filter("trim(value) != ''")
        .groupBy("column_no", "value")
        .count()
    )
    spellings_df = counts_df.withColumn(
        "tidied", normalize_for_comparison(col("value"))
    )
    most_frequent = F.min(struct(-col("count"), "value"))["value"]
    canonical_df = spellings_df.groupBy("column_no", "tidied").agg(
        most_frequent.alias("usual_spelling")
    )
    variants_df = lookup_join(
        spellings_df, canonical_df, ["column_no", "tidied"]
    ).filter("value != usual_spelling")
    variant_cols = alias_columns(spelling="value", row_count="count")
    return variants_df.select(*_column_names(columns), *variant_cols, "usual_spelling")


def _column_names(columns: Sequence[ColumnId]) -> list[Column]:
    """Map the ``column_no`` produced by ``melt`` back to ``table_name`` and ``column_name``."""
    tables, names = zip(*columns)
    return alias_columns(
        table_name=literal_at_index("column_no", tables),
        column_name=literal_at_index("column_no", names),
    )


def id_format_profile(raw_df: DataFrame, field: Field) -> DataFrame:
    """Count the rows in each format of an ID column, and how many its cleaning rule can convert."""
    id_pattern = digit_pattern(col(field.name)).alias("id_shape")
    return raw_df.groupBy(id_pattern).agg(
        *alias_columns(
            row_count=count("*"),
            rows_with_key=count(converted(field)),
            example_id=F.min(field.name),
        )
    )


def date_order_profile(raw_df: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of values each date order parses and the best-fitting order."""
    row_count = col("rows")
    is_null = isnull(column)

    def count_where(condition: Column) -> Column:
        return total(when(condition, row_count))

    counts_df = _parse_all_date_orders(raw_df, column).agg(
        *alias_columns(
            row_count=total(row_count),
            null_rows=count_where(is_null),
            **{f"{order}_rows": count_where(isnotnull(order)) for order in DATE_ORDERS},
            ambiguous_rows=count_where(col("dmy") != col("mdy")),
            unreadable_rows=count_where(~is_null & coalesce(*DATE_ORDERS).isNull()),
        )
    )
    return counts_df.withColumn(
        "best_order", _value_for_best_order({order: order for order in DATE_ORDERS})
    )


def date_order_by_group(raw_df: DataFrame, group_col: str, column: str) -> DataFrame:
    """For each group with dates, such as a file, pick the date order that parses the most values.

    The choice is ``ambiguous`` if another order parses as many values but yields different dates.
    """
    row_count = col("rows")
    agg_exprs = {"date_values": total(when(isnotnull(column), row_count))}
    for order in DATE_ORDERS:
        agg_exprs[f"{order}_rows"] = total(when(isnotnull(order), row_count))
        agg_exprs[f"{order}_first"], agg_exprs[f"{order}_last"] = F.min(order), F.max(
            order
        )
    for order, other in permutations(DATE_ORDERS, 2):
        differs = isnotnull(order) & ~col(order).eqNullSafe(col(other))
        agg_exprs[f"{order}_not_{other}"] = bool_or(differs)

    def summarize_order(order: str) -> Column:
        is_ambiguous = any_of(
            (col(f"{other}_rows") == col(f"{order}_rows")) & col(f"{order}_not_{other}")
            for other in DATE_ORDERS
            if other != order
        )
        return struct(
            *alias_columns(
                chosen_order=lit(order),
                readable_values=f"{order}_rows",
                ambiguous=is_ambiguous,
                first_date=f"{order}_first",
                last_date=f"{order}_last",
            )
        )

    return (
        _parse_all_date_orders(raw_df, column, group_col)
        .groupBy(group_col)
        .agg(*alias_columns(**agg_exprs))
        .filter("date_values > 0")
        .withColumn(
            "best",
            _value_for_best_order(
                {order: summarize_order(order) for order in DATE_ORDERS}
            ),
        )
        .select(group_col, "date_values", "best.*")
    )


def _parse_all_date_orders(
    raw_df: DataFrame, column: str, *group_cols: str
) -> DataFrame:
    """Parse each distinct value in every date order. Dates repeat, so count their ``rows`` first."""
    counts_df = raw_df.groupBy(*group_cols, column).agg(count("*").alias("rows"))
    return counts_df.withColumns(
        {order: parse_date(col(column), order) for order in DATE_ORDERS}
    )


def _value_for_best_order(values_by_order: Mapping[str, Column | str]) -> Column:
    max_parsed = greatest(*[f"{order}_rows" for order in DATE_ORDERS])
    cases = [
        (col(f"{order}_rows") == max_parsed, values_by_order[order])
        for order in DATE_ORDERS
    ]
    return case_when(cases)


def inferred_types(
    values_df: DataFrame, group_cols: Sequence[str], date_order: str = "dmy"
) -> DataFrame:
    """Per group, infer the first of int, decimal, date and string that fits all non-null values.

    An all-null group is ``unknown``. Also returns each group's ``value_count`` and ``max_length``.
    """
    value = col("value")
    # Numbers and dates start with a space, sign, decimal point or digit, which all sort below ":".
    maybe_parseable = value < ":"
    type_checks = {
        "int": to_integer(value).isNotNull(),
        "decimal": value.rlike(DECIMAL_TEXT),
        "date": parse_date(value, date_order).isNotNull(),
    }
    checked_df = values_df.select(
        *group_cols,
        length(value).alias("length"),
        *[
            (value.isNull() | (maybe_parseable & check)).alias(name)
            for name, check in type_checks.items()
        ],
    )
    type_cases = [
        (count("length") == 0, "unknown"),
        *[(bool_and(name), name) for name in type_checks],
    ]
    return checked_df.groupBy(*group_cols).agg(
        *alias_columns(
            inferred_type=case_when(type_cases, "string"),
            value_count=count("length"),
            max_length=F.max("length"),
        )
    )
