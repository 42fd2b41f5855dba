"""Infer candidate constraints from typed tables for manual review.

The data is assumed to be mostly valid: a rule is suggested if nearly all rows satisfy it, and its
violations are then counted exactly. All thresholds are ratios, so the suggestions do not depend
on table size. Each rule is reported with its number of supporting rows.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    regexp_replace,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from starloom.functions.text import digit_pattern
from starloom.operators.frames import (
    literal_at_index,
    literal,
    alias_columns,
    empty_dataframe,
    explode_rows,
    quoted,
    union_with_label,
)
from starloom.operators.profiling import melt
from starloom.parallel import parallel_map

_METRICS_SCHEMA = (
    "column_name string, kind string, rule string, "
    "row_count bigint, supporting_rows bigint, affected_rows bigint"
)


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support ratios required to suggest a rule for a column.

    ``not_null`` is the fraction of rows that must be non-null. The others are fractions of the
    non-null values: ``listed`` is the total coverage of a value or pattern list, ``member`` is the
    frequency of each list entry, and ``default`` is the frequency of the default value.
    """

    not_null: float = 0.985
    listed: float = 0.95
    member: float = 0.005
    default: float = 0.4

    def __post_init__(self) -> None:
        if not all(0 < threshold <= 1 for threshold in astuple(self)):
            raise ValueError("each share must be above 0 and at most 1")


class Suggestion(NamedTuple):
    """A suggested rule. ``rule`` is Spark SQL: a ``Check`` condition or a default value."""

    column: str
    kind: str
    rule: str


def suggest_constraints(
    tables: Mapping[str, DataFrame],
    key_columns: Sequence[str] = (),
    support: SupportThresholds = SupportThresholds(),
) -> DataFrame:
    """Return one row per suggested not_null, range, value_list, pattern or default rule.

    ``supporting_rows`` counts rows that satisfy the rule or equal the default. ``affected_rows``
    counts rows that violate the rule or would be filled. No range or default is suggested for
    ``key_columns``, since new keys fall outside the existing values.
    """
    spark = next(iter(tables.values())).sparkSession

    def suggest_for_table(df: DataFrame) -> DataFrame:
        return _evaluate_suggestions(df, _infer_rules(df, key_columns, support))

    return union_with_label(
        dict(zip(tables, parallel_map(spark, suggest_for_table, tables.values()))),
        "table_name",
    )


def _infer_rules(
    df: DataFrame, key_columns: Sequence[str], support: SupportThresholds
) -> list[Suggestion]:
    supported_types = (StringType, NumericType, DateType)
    fields = [
        f
        for f in df.schema
        if isinstance(f.dataType, supported_types) and f.name not in key_columns
    ]
    range_fields = [
        field for field in fields if not isinstance(field.dataType, StringType)
    ]
    summary = df.agg(
        *alias_columns(
            rows=F.count("*"),
            filled=struct(*[F.count(name).alias(name) for name in df.columns]),
            bounds=array(*map(_plausible_bounds, range_fields)).cast(
                "array<array<string>>"
            ),
        )
    ).first()
    suggestions = [
        Suggestion(name, "not_null", f"{quoted(name)} IS NOT NULL")
        for name in df.columns
        if summary.filled[name] >= support.not_null * summary.rows > 0
    ]
    for field, bounds in zip(range_fields, summary.bounds):
        if None not in bounds:
            low, high = (_literal(bound, field) for bound in bounds)
            rule = f"{quoted(field.name)} BETWEEN {low} AND {high}"
            suggestions.append(Suggestion(field.name, "range", rule))
    fields = [field for field in fields if summary.filled[field.name]]
    frequencies = (
        _frequent_values_and_shapes(df, fields, summary.filled, support.member)
        if fields
        else {}
    )
    for field in fields:
        value_freqs = frequencies[field.name, False]
        shape_freqs = frequencies[field.name, True]
        suggestions += _suggest_value_rules(field, value_freqs, shape_freqs, support)
    return suggestions


def _plausible_bounds(field: StructField) -> Column:
    """Return the 1st to 99th percentile range, extended on each side by its own width.

    For numeric columns, the lower bound is clamped to zero if the 1st percentile is non-negative.
    """
    is_date = isinstance(field.dataType, DateType)
    numeric_col = unix_date(field.name) if is_date else col(field.name)
    percentiles = percentile_approx(numeric_col.cast("double"), [0.01, 0.99], 2000)
    low, high = 2 * percentiles[0] - percentiles[1], 2 * percentiles[1] - percentiles[0]
    if is_date:
        bounds = [date_from_unix_date(bound.cast("int")) for bound in (low, high)]
    else:
        low = when(percentiles[0] >= 0, greatest(low, lit(0.0))).otherwise(low)
        bounds = [bound.try_cast(field.dataType) for bound in (low, high)]
    return array(*[bound.cast("string") for bound in bounds])


def _frequent_values_and_shapes(
    df: DataFrame,
    fields: Sequence[StructField],
    non_null_counts: Row,
    min_support: float,
) -> dict[tuple[str, bool], dict[str, float]]:
    """Return the relative frequencies of values and shapes that meet ``min_support``.

    The result is keyed by (column name, is_shape), with at most 1 / min_support entries per key.
    A shape replaces each word with ``w`` and each number with ``9``. Blank or padded strings are
    treated as dirty data and excluded regardless of frequency.
    """
    value = col("value")
    shape = regexp_replace(digit_pattern(value), r"9?\p{L}[\p{L}\p{M}9]*", "w")
    min_counts = [ceil(min_support * non_null_counts[field.name]) for field in fields]
    candidates = explode_rows(
        [
            alias_columns(is_shape=lit(False), text=value),
            alias_columns(is_shape=lit(True), text=shape),
        ]
    )
    counts_df = (
        melt({"": df}, [("", field.name) for field in fields])
        .groupBy("column_no", "value")
        .count()
        .select("column_no", "count", candidates)
        .groupBy("column_no", "is_shape", "text")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") >= literal_at_index("column_no", min_counts))
        .filter("trim(text) = text AND text != ''")
    )
    frequencies = defaultdict(dict)
    for column_index, is_shape, text, count in counts_df.collect():
        name = fields[column_index].name
        frequencies[name, is_shape][text] = count / non_null_counts[name]
    return frequencies


def _suggest_value_rules(
    field: StructField,
    value_freqs: Mapping[str, float],
    shape_freqs: Mapping[str, float],
    support: SupportThresholds,
) -> Iterator[Suggestion]:
    def meets_coverage(frequencies: Mapping[str, float]) -> bool:
        is_string = isinstance(field.dataType, StringType)
        return is_string and sum(frequencies.values()) >= support.listed

    # For values that differ only in case, treat the most frequent spelling as canonical.
    canonical_values = {
        value.lower(): value
        for value in sorted(sorted(value_freqs), key=value_freqs.get)
    }
    canonical_freqs = {
        value: value_freqs[value] for value in sorted(canonical_values.values())
    }
    if meets_coverage(canonical_freqs):
        allowed_values = ", ".join(map(literal, canonical_freqs))
        yield Suggestion(
            field.name, "value_list", f"{quoted(field.name)} IN ({allowed_values})"
        )
    elif meets_coverage(shape_freqs):
        pattern = literal(
            f"(?U)^({'|'.join(map(_shape_to_regex, sorted(shape_freqs)))})$"
        )
        yield Suggestion(field.name, "pattern", f"{quoted(field.name)} RLIKE {pattern}")
    most_frequent = max(sorted(value_freqs), key=value_freqs.get, default=None)
    if most_frequent is not None and value_freqs[most_frequent] >= support.default:
        yield Suggestion(field.name, "default", _literal(most_frequent, field))


def _shape_to_regex(shape: str) -> str:
    token_patterns = {"w": r"\w+", "9": r"\d+", " ": " ", "-": "-"}
    return "".join(token_patterns.get(char) or re.escape(char) for char in shape)


def _literal(text: str, field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return text if text[-1].isdigit() else f"double('{text}')"
    return (
        f"DATE {literal(text)}"
        if isinstance(field.dataType, DateType)
        else literal(text)
    )


def _evaluate_suggestions(
    df: DataFrame, suggestions: Sequence[Suggestion]
) -> DataFrame:
    if not suggestions:
        return empty_dataframe(df.sparkSession, _METRICS_SCHEMA)
    metric_exprs = []
    for column, kind, rule in suggestions:
        matches_rule = expr(f"{quoted(column)} = {rule}" if kind == "default" else rule)
        is_affected = isnull(column) if kind == "default" else ~matches_rule
        metric_exprs.append(array(count_if(matches_rule), count_if(is_affected)))
    counts_df = df.agg(
        *alias_columns(row_count=F.count("*"), evidence=array(*metric_exprs))
    )
    per_rule_df = counts_df.select(
        "row_count", posexplode("evidence").alias("number", "rows")
    )
    column, kind, rule = (
        literal_at_index("number", values) for values in zip(*suggestions)
    )
    rule_columns = alias_columns(column_name=column, kind=kind, rule=rule)
    metric_columns = alias_columns(
        supporting_rows=col("rows")[0], affected_rows=col("rows")[1]
    )
    return per_rule_df.select(*rule_columns, "row_count", *metric_columns)
