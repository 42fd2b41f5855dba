"""Queries that import landed CSV files and workbooks as raw string tables and profile them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null

from starloom.operators.cleaning import converted
from starloom.operators.frames import case_when, filter_without_pushdown, union_all
from starloom.operators.joins import lookup_join
from starloom.operators.profiling import date_order_by_group, inferred_types
from starloom.plans.publish import publish_tables, quarantine_table_name
from starloom.queries.inputs import csv_files, workbook_files
from starloom.sources.csv_files import CsvImport
from starloom.sources.workbooks import WorkbookImport
from starloom.specs.model import Field
from starloom.specs.retail import DATE_COLUMNS, ORDERS, RETAIL
from starloom.storage.scratch import Scratch, materialize
from starloom.storage.warehouse import Warehouse


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the order CSV files as raw strings and quarantine data that cannot be loaded."""
    files_df = csv_files(spark, folder)
    with Scratch(spark) as scratch:
        imported = CsvImport.of_tables(files_df, RETAIL.only(ORDERS.name)).staged(
            scratch
        )
        outputs = {
            **imported.tables(),
            quarantine_table_name("csv_files"): imported.quarantine(),
        }
        version = publish_tables(Warehouse.temporary(spark), outputs)
    return version.read(ORDERS.name).drop("delivery_id")


def csv_import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV file's target table, outcome and records with the wrong field count."""
    return CsvImport.of(csv_files(spark, folder), RETAIL).report()


def excel_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the order sheets of all workbooks as raw strings and quarantine failed imports."""
    files_df = workbook_files(spark, folder)
    with Scratch(spark) as scratch:
        imported = WorkbookImport.of(files_df, RETAIL, scratch, only=[ORDERS.name])
        outputs = {
            ORDERS.name: imported.table(ORDERS.name),
            quarantine_table_name("workbooks"): imported.refused(),
        }
        return publish_tables(Warehouse.temporary(spark), outputs).read(ORDERS.name)


def multi_table_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import all five workbook tables under their canonical names; return each sheet's outcome."""
    with Scratch(spark) as scratch:
        imported = WorkbookImport.of(workbook_files(spark, folder), RETAIL, scratch)
        outputs = {**imported.tables(), "sheets": imported.sheets}
        return publish_tables(Warehouse.temporary(spark), outputs).read("sheets")


def import_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV file's column types and count files by table, column and inferred type."""
    values_df = CsvImport.of_tables(csv_files(spark, folder), RETAIL).values()
    file_types_df = inferred_types(values_df, ["file_id", "table_name", "column_name"])
    return file_types_df.groupBy("table_name", "column_name", "inferred_type").agg(
        count("*").alias("file_count"),
        F.sum("value_count").alias("value_count"),
        F.max("max_length").alias("max_length"),
    )


def date_order_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each CSV file's date field order so that month-first exports parse correctly."""
    return date_order_by_group(_date_texts(spark, folder), "file_id", "date_text")


def csv_date_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return CSV dates that day-first parsing gets wrong, reparsed in their file's field order.

    Files with an ambiguous date order are skipped.
    """
    dates_df = materialize(_date_texts(spark, folder))
    date_orders_df = date_order_by_group(dates_df, "file_id", "date_text")
    unambiguous_df = date_orders_df.filter("NOT ambiguous").select(
        "file_id", "chosen_order"
    )
    field = Field("date_text", "date")
    repaired_dfs = []
    for date_order in ("mdy", "ymd"):
        files_df = unambiguous_df.filter(col("chosen_order") == date_order)
        parsed_dates = {
            "day_first_date": converted(field),
            "repaired_date": converted(field, date_order),
        }
        repaired_dfs.append(
            lookup_join(dates_df, files_df, "file_id").withColumns(parsed_dates)
        )
    return filter_without_pushdown(
        union_all(repaired_dfs), ~equal_null("day_first_date", "repaired_date")
    )


def _date_texts(spark: SparkSession, folder: str) -> DataFrame:
    date_tables_spec = RETAIL.only(*[table.name for table, _ in DATE_COLUMNS])
    entries_df = CsvImport.of_tables(csv_files(spark, folder), date_tables_spec).entries
    date_text = case_when(
        (
            col("table_name") == table.name,
            col("fields")[table.column_names.index(column)],
        )
        for table, column in DATE_COLUMNS
    )
    return entries_df.select("file_id", "record_no", date_text.alias("date_text"))
