"""Data retention queries that archive old orders and clean up old versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from starloom.operators.frames import (
    MONEY_TYPE,
    sum_money,
    alias_columns,
    union_with_label,
    total,
)
from starloom.plans.append import append_messages
from starloom.plans.archive import archive_rows
from starloom.plans.publish import archive_table_name, rewrite
from starloom.queries.inputs import feeds_for, stored_star
from starloom.specs.model import TableSpec
from starloom.specs.retail import FACTS, ORDERS, RETAIL, SHIPMENTS
from starloom.storage import files
from starloom.storage.cleanup import clean_up, unused_folders


def star_archive(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Archive orders dated before ``cutoff`` and their facts; return live and archive totals."""
    warehouse = stored_star(spark, folder).warehouse
    is_before_cutoff = col("order_date") < cutoff.isoformat()
    version = archive_rows(
        warehouse, RETAIL, ORDERS.name, is_before_cutoff, followers=[SHIPMENTS.name]
    )

    def compute_totals(table: TableSpec, stored_name: str) -> DataFrame:
        amount = (
            sum_money("sales_amount") if table == FACTS else lit(None).cast(MONEY_TYPE)
        )
        metrics = alias_columns(
            row_count=count("*"), key_sum=total(_key(table)), sales_amount=amount
        )
        return version.read(stored_name).agg(*metrics)

    live_totals = {
        table.name: compute_totals(table, table.name) for table in RETAIL.tables
    }
    archive_totals = {
        table.name: compute_totals(table, archive_table_name(table.name))
        for table in RETAIL.tables
    }
    totals_by_star = {
        "live": union_with_label(live_totals, "table_name"),
        "archive": union_with_label(archive_totals, "table_name"),
    }
    return union_with_label(totals_by_star, "star_name")


def version_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish three versions, abandon a fourth and retain two; report retained and freed data."""
    warehouse = stored_star(spark, folder).warehouse
    append_messages(
        warehouse, RETAIL, feeds_for(spark, folder, ORDERS, SHIPMENTS, FACTS)
    )
    is_valid_quantity = expr("(order_quantity > 0) IS NOT FALSE")
    third_version = rewrite(
        warehouse, FACTS.name, lambda df: df.filter(is_valid_quantity)
    )
    third_version.draft().replace(FACTS.name, third_version.read(FACTS.name))
    removed_entries = [
        entry for entry in clean_up(warehouse, keep_versions=2) if entry.removed
    ]

    readable_versions = warehouse.readable_versions()
    unused_paths = unused_folders(warehouse)
    retained_versions = dict(
        zip(
            ("previous", "current"),
            map(warehouse.version, readable_versions),
            strict=True,
        )
    )

    def summarize_table(table: TableSpec) -> DataFrame:
        keys_by_version = {
            label: version.read(table.name).select(_key(table))
            for label, version in retained_versions.items()
        }
        key_exprs = {
            label: when(col("age") == label, col(_key(table)))
            for label in retained_versions
        }
        stale_paths = [
            warehouse.path(path)
            for path in unused_paths
            if path.rpartition("/")[0] == table.name
        ]
        unused_file_count = sum(
            files.count_matches(spark, path, "*.parquet") for path in stale_paths
        )
        freed_bytes = sum(
            entry.bytes for entry in removed_entries if entry.table_name == table.name
        )
        return union_with_label(keys_by_version, "age").agg(
            lit(len(readable_versions)).alias("readable_versions"),
            *[count(key).alias(f"{label}_rows") for label, key in key_exprs.items()],
            *[total(key).alias(f"{label}_key_sum") for label, key in key_exprs.items()],
            lit(unused_file_count).cast("long").alias("unused_files"),
            lit(freed_bytes).cast("long").alias("freed_bytes"),
        )

    return union_with_label(
        {table.name: summarize_table(table) for table in RETAIL.tables}, "table_name"
    )


def _key(table: TableSpec) -> str:
    return "ord_id" if table == FACTS else table.key_column
