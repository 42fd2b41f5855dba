"""Shared retail inputs for the queries, read with their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from starloom.functions.text import normalize_for_comparison, digits_only
from starloom.operators.cleaning import cast_to_schema
from starloom.operators.constraints import filter_unique_keys
from starloom.operators.star import Star
from starloom.plans.prepare import prepare
from starloom.plans.publish import publish_star
from starloom.sources.landing import CSV_FILES_SCHEMA, WORKBOOK_FILES_SCHEMA
from starloom.sources.tables import (
    repartition_small_scan,
    feed_schema,
    raw_schema,
    read_table,
    stream_table,
)
from starloom.specs.model import TableSpec
from starloom.specs.retail import CUSTOMERS, FACTS, ORDERS, RETAIL, SHIPMENTS
from starloom.storage.warehouse import Version, Warehouse

# The name and schema of each table's feed.
_FEEDS = {
    CUSTOMERS: ("cust_feed", feed_schema(CUSTOMERS, changes=True)),
    ORDERS: ("orders_feed", feed_schema(ORDERS)),
    SHIPMENTS: ("shipping_feed", feed_schema(SHIPMENTS)),
    FACTS: ("fact_feed", feed_schema(FACTS)),
}


def raw_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    return read_table(spark, folder, table.name, raw_schema(table))


def raw_tables(
    spark: SparkSession, folder: str, tables: Iterable[TableSpec] = RETAIL.tables
) -> dict[str, DataFrame]:
    return {table.name: raw_table(spark, folder, table) for table in tables}


def raw_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five raw tables for queries that join or write the entire fact table."""
    tables = raw_tables(spark, folder)
    return {**tables, FACTS.name: repartition_small_scan(tables[FACTS.name])}


def typed_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read all rows of a table and cast them, setting unparseable keys and dates to null."""
    return cast_to_schema(raw_table(spark, folder, table), table)


def repartitioned_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all typed facts, repartitioning small scans for sorts or expensive per-row work."""
    return cast_to_schema(
        repartition_small_scan(raw_table(spark, folder, FACTS)), FACTS
    )


def typed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table.name: typed_table(spark, folder, table) for table in RETAIL.tables}


def published_dimension(
    spark: SparkSession, folder: str, table: TableSpec
) -> DataFrame:
    return filter_unique_keys(
        typed_table(spark, folder, table), table.primary_key.columns
    )


def customer_contacts() -> list[Column]:
    """Return customer email and phone columns normalized for matching, null where invalid."""
    email = when(col("email").contains("@"), normalize_for_comparison(col("email")))
    return [email, nullif(digits_only(col("phone")), lit(""))]


def published_star(spark: SparkSession, folder: str) -> Star:
    """Build the star schema that a load would publish, without writing it."""
    return Star.from_raw(raw_star(spark, folder), RETAIL)


def stored_star(spark: SparkSession, folder: str) -> Version:
    """Publish the star schema to a new warehouse."""
    return publish_star(Warehouse.temporary(spark), published_star(spark, folder))


def star_with_quarantine(spark: SparkSession, folder: str) -> Version:
    """Publish the star schema and its quarantined rows to a new warehouse."""
    return prepare(
        raw_star(spark, folder), Warehouse.temporary(spark), RETAIL, report=False
    )


def feed(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    return read_table(spark, folder, *_FEEDS[table])


def feeds_for(
    spark: SparkSession, folder: str, *tables: TableSpec
) -> dict[str, DataFrame]:
    """Read the feeds for the given tables, keyed by target table name."""
    return {table.name: feed(spark, folder, table) for table in tables}


def feed_stream(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    return stream_table(spark, folder, *_FEEDS[table])


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files", CSV_FILES_SCHEMA)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files", WORKBOOK_FILES_SCHEMA)
