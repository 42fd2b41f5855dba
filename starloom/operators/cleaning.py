"""Cast raw string columns to their declared types in a single projection, with no shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starloom.errors import DataRefused
from starloom.functions.dates import parse_date
from starloom.functions.keys import to_key
from starloom.functions.numbers import to_decimal, to_integer
from starloom.operators.frames import isolate_codegen, literal, quoted
from starloom.specs.model import INTEGER_TYPES, Field, TableSpec

RAW_COLUMN = "_raw"


@cache
def converted(field: Field, date_order: str = "dmy") -> Column:
    """Parse the string column for ``field`` as its declared type; invalid values become null."""
    return isolate_codegen(_parse_field(col(field.name), field, date_order))


def _parse_field(text: Column, field: Field, date_order: str) -> Column:
    if field.id_rule:
        return to_key(text, field.id_rule, field.type)
    if field.type in INTEGER_TYPES:
        return to_integer(text, field.type)
    if field.type.startswith("decimal"):
        return to_decimal(text, field.type)
    if field.type == "date":
        return parse_date(text, date_order)
    return text.try_cast(field.type)


def normalize_column_names(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename columns to match the schema's casing, e.g. ``Cust_ID`` to ``cust_id``."""
    declared_names = {name.lower(): name for name in table.column_names}
    names = [declared_names.get(name.lower(), name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _fields_to_convert(df: DataFrame, table: TableSpec) -> list[Field]:
    """Return the fields that are strings in ``df`` but are declared with another type."""
    dtypes = dict(df.dtypes)
    return [
        f for f in table.fields if f.type != "string" and dtypes.get(f.name) == "string"
    ]


def cast_to_schema(
    df: DataFrame, table: TableSpec, date_order: str = "dmy"
) -> DataFrame:
    """Cast string columns to their declared types, keeping rows, other columns and column order."""
    df = normalize_column_names(df, table)
    fields = _fields_to_convert(df, table)
    return df.withColumns(
        {field.name: converted(field, date_order) for field in fields}
    )


def cast_preserving_raw(
    df: DataFrame, table: TableSpec, date_order: str = "dmy"
) -> DataFrame:
    """Apply ``cast_to_schema``, keeping the cast columns' raw text in the ``RAW_COLUMN`` struct."""
    df = normalize_column_names(df, table)
    names = [field.name for field in _fields_to_convert(df, table)]
    return (
        cast_to_schema(df.withColumn(RAW_COLUMN, struct(*names)), table, date_order)
        if names
        else df
    )


def get_raw_column_names(df: DataFrame) -> list[str]:
    """Return the names of the columns whose raw text was saved by ``cast_preserving_raw``."""
    return df.schema[RAW_COLUMN].dataType.names if RAW_COLUMN in df.columns else []


def nullify_redundant_raw(df: DataFrame, table: TableSpec) -> DataFrame:
    """Set ``RAW_COLUMN`` to null where it can be reconstructed from the typed values.

    Raw text makes up most of a fact row, so this halves the shuffle size.
    """
    match_conditions = [
        f"{RAW_COLUMN}.{name} <=> {expr}"
        for name, expr in _canonical_text_exprs(df, table).items()
    ]
    return (
        df.withColumn(
            RAW_COLUMN,
            F.expr(f"if({' AND '.join(match_conditions)}, NULL, {RAW_COLUMN})"),
        )
        if match_conditions
        else df
    )


def reconstruct_raw_text(df: DataFrame, table: TableSpec) -> Column:
    """Reconstruct ``RAW_COLUMN`` as it was before ``nullify_redundant_raw``."""
    fields_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _canonical_text_exprs(df, table).items()
    )
    return F.expr(f"coalesce({RAW_COLUMN}, struct({fields_sql}))")


def _canonical_text_exprs(df: DataFrame, table: TableSpec) -> dict[str, str]:
    """Map each quoted column name to a SQL expression for its most likely raw text."""
    exprs = {}
    for field in map(table.field, get_raw_column_names(df)):
        name = quoted(field.name)
        prefix = field.id_rule.usual_prefix if field.id_rule else ""
        exprs[name] = f"concat({literal(prefix)}, string({name}))"
    return exprs


def restore_raw_columns(df: DataFrame) -> DataFrame:
    """Undo ``cast_preserving_raw`` by restoring the raw text and dropping ``RAW_COLUMN``."""
    raw_exprs = {
        name: f"{RAW_COLUMN}.{quoted(name)} AS {quoted(name)}"
        for name in get_raw_column_names(df)
    }
    return df.selectExpr(
        *[
            raw_exprs.get(name, quoted(name))
            for name in df.columns
            if name != RAW_COLUMN
        ]
    )


def find_cast_failures(df: DataFrame, table: TableSpec) -> DataFrame | None:
    """Return the optional values that ``cast_preserving_raw`` failed to parse, with their row keys.

    Returns None if no optional column was cast.
    """
    entries = []
    for name in get_raw_column_names(df):
        if name not in table.required:
            failed_value_sql = (
                f"if({quoted(name)} IS NULL, {RAW_COLUMN}.{quoted(name)}, NULL)"
            )
            reason = f"unreadable_{table.field(name).type.partition('(')[0]}"
            entries.append(
                f"struct({literal(name)}, {failed_value_sql}, {literal(reason)})"
            )
    if not entries:
        return None
    unpivot_sql = (
        f"inline(array({', '.join(entries)})) AS (column_name, raw_value, reason)"
    )
    return df.selectExpr(*map(quoted, table.required), unpivot_sql).filter(
        "raw_value IS NOT NULL"
    )


def cast_column(
    df: DataFrame, field: Field, date_order: str = "dmy", strict: bool = False
) -> DataFrame:
    """Cast a single string column to the type of ``field``.

    Unparseable values become null, or raise ``DataRefused`` if ``strict`` is set.
    """
    parsed = converted(field, date_order)
    if strict:
        failed_df = df.filter(col(field.name).isNotNull() & parsed.isNull())
        count, example = failed_df.agg(F.count("*"), F.min(field.name)).first()
        if count:
            raise DataRefused(
                f"{count} values of {field.name} are no {field.type}, such as {example!r}"
            )
    return df.withColumn(field.name, parsed)


def fill_defaults(
    df: DataFrame, table: TableSpec, fill_nulls: bool = False
) -> DataFrame:
    """Add any missing declared columns, filled with their default or null if they have none.

    Nulls in existing columns are preserved unless ``fill_nulls`` is set.
    """
    df = normalize_column_names(df, table)
    dtypes = dict(df.dtypes)
    fill_exprs = {}
    for field in table.fields:
        if field.name not in dtypes:
            if field.name in table.required and field.default is None:
                raise ValueError(
                    f"the rows for {table.name} lack the column {field.name}"
                )
            fill_exprs[field.name] = lit(field.default).cast(field.type)
        elif fill_nulls and field.default is not None:
            default = lit(field.default).cast(dtypes[field.name])
            fill_exprs[field.name] = coalesce(field.name, default)
    return df.withColumns(fill_exprs) if fill_exprs else df
