"""Queries that run individual cleaning steps and show the input alongside the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
)

from starloom.functions import dates
from starloom.functions.numbers import integer_parse_status
from starloom.functions.text import trimmed_length
from starloom.operators.cleaning import (
    converted,
    fill_defaults,
    cast_column,
    cast_preserving_raw,
    find_cast_failures,
)
from starloom.operators.frames import alias_columns, union_with_label
from starloom.operators.ordering import number_rows
from starloom.queries.inputs import (
    raw_table,
    raw_tables,
    repartitioned_facts,
    typed_table,
)
from starloom.sources.tables import read_table
from starloom.specs.model import Field
from starloom.specs.retail import (
    CUST_ID,
    DATE_COLUMNS,
    DIMENSIONS,
    FACTS,
    ORD_ID,
    ORDERS,
    PROD_ID,
    SHIP_ID,
    SHIPMENTS,
)


def key_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact's customer, product and shipment ids before and after token removal."""
    columns = {}
    for field in (CUST_ID, PROD_ID, SHIP_ID):
        columns[field.name] = field.name
        columns[field.name.replace("_id", "_text")] = _clean_id(field)
    return raw_table(spark, folder, FACTS).select(*alias_columns(**columns))


def key_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Return order ids from the order and fact tables, with their length and unprefixed value."""
    length = trimmed_length(col("ord_id"))
    columns = ["ord_id", *alias_columns(id_length=length, ord_text=_clean_id(ORD_ID))]
    raw_dfs = raw_tables(spark, folder, [ORDERS, FACTS])
    return union_with_label(
        {name: df.select(*columns) for name, df in raw_dfs.items()}, "table_name"
    )


def update_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with all four id columns cleaned but still typed as strings."""
    cleaned_ids = {
        field.name: _clean_id(field) for field in FACTS.fields if field.id_rule
    }
    return raw_table(spark, folder, FACTS).withColumns(cleaned_ids)


def len_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and space-padded fact rows by order id length, ignoring trailing spaces."""
    length = trimmed_length(col("ord_id"))
    counts = alias_columns(
        row_count=count("*"), padded_rows=count_if(F.length("ord_id") > length)
    )
    return (
        raw_table(spark, folder, FACTS).groupBy(length.alias("id_length")).agg(*counts)
    )


def _clean_id(field: Field) -> Column:
    return field.id_rule.clean(col(field.name))


def retype_int(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cast dimension ids to 32-bit keys, with a parse status. ``strict`` raises on any failure."""
    results = {}
    for table, raw_df in zip(
        DIMENSIONS, raw_tables(spark, folder, DIMENSIONS).values()
    ):
        field = table.field(table.key_column)
        df = cast_column(
            raw_df.withColumn("raw_id", col(field.name)), field, strict=strict
        )
        status = integer_parse_status(
            field.id_rule.clean(col("raw_id")), col(field.name)
        )
        results[table.name] = df.select(
            "raw_id", *alias_columns(key_value=field.name, outcome=status)
        )
    return union_with_label(results, "table_name")


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct date string in all three field orders and flag valid day-first dates."""
    text = col("date_text")
    parsed_dates = {
        f"{order}_date": dates.parse_date(text, order) for order in dates.DATE_ORDERS
    }
    return (
        _date_texts(spark, folder)
        .groupBy(col("raw_date").alias("date_text"))
        .agg(count("*").alias("row_count"))
        .withColumns(parsed_dates)
        .withColumn("is_date", dates.is_valid_parsed_date(col("dmy_date")))
    )


def is_date(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each order and shipment date string is a valid day-first date."""
    return _date_texts(spark, folder).withColumn(
        "is_date", dates.is_date(col("raw_date"))
    )


def date_to_iso_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders with their day-first date strings reformatted as ``yyyy-MM-dd``."""
    iso_text = dates.to_iso_text(col("order_date"))
    return raw_table(spark, folder, ORDERS).withColumn("order_date", iso_text)


def retype_date(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cast both date columns to dates and ISO strings. Flag failures, or raise if ``strict``."""
    raw_df = _date_texts(spark, folder)
    field = Field("date_value", "date")
    df = cast_column(
        raw_df.withColumn(field.name, col("raw_date")), field, strict=strict
    )
    return df.select(
        *raw_df.columns,
        col("date_value").cast("string").alias("iso_text"),
        "date_value",
        (isnotnull("raw_date") & isnull("date_value")).alias("failed"),
    )


def unreadable_date_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unparseable date strings that a load sets to null, with their row keys."""
    logs = {}
    for table, _ in DATE_COLUMNS:
        failures_df = find_cast_failures(
            cast_preserving_raw(raw_table(spark, folder, table), table), table
        )
        logs[table.name] = failures_df.withColumnRenamed(table.key_column, "key_value")
    return union_with_label(logs, "table_name")


def _date_texts(spark: SparkSession, folder: str) -> DataFrame:
    raw_dfs = raw_tables(spark, folder, [table for table, _ in DATE_COLUMNS])
    date_dfs = {
        table.name: raw_dfs[table.name].select(
            *alias_columns(raw_id=table.key_column, raw_date=column)
        )
        for table, column in DATE_COLUMNS
    }
    return union_with_label(date_dfs, "table_name")


def top_n_probe(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Check whether each table's first ``n`` dates, by key, parse as month-first and day-first."""
    raw_dfs = raw_tables(spark, folder, [table for table, _ in DATE_COLUMNS])
    top_n_dfs = {
        table.name: raw_dfs[table.name]
        .select(
            *alias_columns(
                key_value=converted(table.field(table.key_column)), raw_date=column
            )
        )
        .orderBy(asc_nulls_last("key_value"), asc_nulls_last("raw_date"))
        .limit(n)
        for table, column in DATE_COLUMNS
    }
    text = col("raw_date")
    flags = {f"is_date_{order}": dates.is_date(text, order) for order in ("mdy", "dmy")}
    return union_with_label(top_n_dfs, "table_name").withColumns(flags)


def filter_project(
    spark: SparkSession,
    folder: str,
    depot: str = "Naskby",
    modes: tuple[str, ...] = ("courier", "air"),
) -> DataFrame:
    """Filter shipments by depot and ship mode, and select their typed key, date and mode."""
    return (
        typed_table(spark, folder, SHIPMENTS)
        .filter((col("depot") == depot) & col("ship_mode").isin(*modes))
        .select(
            *alias_columns(
                shipment_key="ship_id", shipped_on="ship_date", carried_by="ship_mode"
            )
        )
    )


def fill_default(spark: SparkSession, folder: str) -> DataFrame:
    """Default the missing depot in shipment messages, and fill null modes in a separate column."""
    table = SHIPMENTS.with_defaults(depot="central", ship_mode="road")
    messages_df = read_table(spark, folder, "shipping_feed").dropDuplicates(
        ["message_id"]
    )
    loaded_df = fill_defaults(messages_df, table).withColumn(
        "as_loaded", struct(*table.column_names)
    )
    return fill_defaults(loaded_df, table, fill_nulls=True).select(
        "message_id", "as_loaded.*", col("ship_mode").alias("ship_mode_filled")
    )


def assign_identity(
    spark: SparkSession, folder: str, start: int = 1000, step: int = 5
) -> DataFrame:
    """Assign each fact row a deterministic, gapless ``line_id``, ordering by all columns."""
    facts_df = repartitioned_facts(spark, folder)
    return number_rows(facts_df, FACTS.column_names, "line_id", start, step)
