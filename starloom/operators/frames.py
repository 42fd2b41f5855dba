"""Small helpers for combining columns and DataFrames."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY_TYPE = "decimal(22,2)"

Constant = str | int | bool


def quoted(name: str) -> str:
    """Quote a column name for use in a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a constant as a Spark SQL literal."""
    if isinstance(value, str):
        # Also escape the brace in "${" to prevent Spark's variable substitution.
        return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return str(value)


def literal_at_index(index: Column | str, values: Iterable[Constant]) -> Column:
    """Return the constant at the 0-based ``index``, or null if that is null or out of range."""
    return get(expr(f"array({', '.join(map(literal, values))})"), index)


def has_fixed_width(df: DataFrame) -> bool:
    """Return whether every column has a fixed-width type (no strings or collections)."""
    fixed_width_types = (
        NumericType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    return all(isinstance(field.dataType, fixed_width_types) for field in df.schema)


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` already has a column that the job is about to add."""
    if conflicts := sorted({name.lower() for name in df.columns}.intersection(names)):
        raise ValueError(
            f"rename the input's {', '.join(conflicts)}: this job adds such a column"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with each one's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def pad_groups(df: DataFrame, column: str, groups: Sequence[Constant]) -> DataFrame:
    """Add a row of nulls for each group, so that an aggregation reports empty groups too."""
    groups_sql = f"explode(array({', '.join(map(literal, groups))})) AS {column}"
    return df.unionByName(
        df.sparkSession.sql(f"SELECT {groups_sql}"), allowMissingColumns=True
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    empty_df = spark.range(0).where("false")
    return empty_df.select(lit(None).cast(row_type).alias("row")).select("row.*")


def get_latest_rows(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Return the latest row for each key according to ``time_column``."""
    return (
        df.groupBy(key)
        .agg(max_by(F.struct("*"), time_column).alias("row"))
        .select("row.*")
    )


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or column name to its keyword."""
    return [
        (col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()
    ]


def explode_rows(projections: Iterable[Iterable[Column]]) -> Column:
    """Explode a row into one row per projection. Projections must have the same column names."""
    return inline(array(*[F.struct(*columns) for columns in projections]))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the first non-null value whose condition is true, falling back to ``otherwise``."""
    return coalesce(
        *[when(condition, value) for condition, value in cases], lit(otherwise)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return zeroifnull(F.sum(column))


def sum_money(amounts: Column | str) -> Column:
    return total(amounts).cast(MONEY_TYPE)


def isolate_codegen(value: Column) -> Column:
    """Move a large projected expression into its own generated method, preserving its value.

    Whole-stage codegen emits a stage as one method, and the JVM does not JIT-compile methods over
    8,000 bytes, which halves load throughput. Repeating the expression triggers subexpression
    elimination, so it is still evaluated only once, but in a separate method.
    """
    return least(value, value)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a plain filter below the projection that defines its columns and
    duplicates their expressions. A filter on a generator's output cannot be pushed below it.
    """
    keep_flag = explode_outer(array(condition))
    return df.withColumn("_kept", keep_flag).where("_kept").drop("_kept")
