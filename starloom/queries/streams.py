"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import filter_unique_keys
from starloom.operators.frames import alias_columns
from starloom.operators.star import Star
from starloom.plans.append import append_messages
from starloom.plans.publish import cluster_by_index, publish_tables
from starloom.queries.inputs import (
    feed_stream,
    feeds_for,
    published_dimension,
    typed_table,
)
from starloom.sources.landing import CSV_FILES_SCHEMA
from starloom.sources.tables import stream_table
from starloom.specs.retail import (
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LINE_RULES,
    ORDERS,
    RETAIL,
    SHIP_ID,
    SHIPMENTS,
)
from starloom.storage.warehouse import Warehouse
from starloom.streaming.ingest import append_stream, ingest_csv_stream, ingest_summary
from starloom.streaming.keyed import (
    insert_verdicts,
    latest_state_table_name,
    track_latest_state,
    enforce_primary_key,
)
from starloom.streaming.late_parents import (
    EXPIRED,
    RELEASED,
    expire_pending,
    match_late_parents,
)
from starloom.streaming.quality import hourly_quality_table_name, monitor_quality


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage incoming CSV files, deduplicated by content; return counts per delivery and table."""
    file_stream = stream_table(spark, folder, "csv_files", CSV_FILES_SCHEMA)
    version = ingest_csv_stream(
        file_stream, Warehouse.temporary(spark), RETAIL
    ).catch_up()
    return ingest_summary(version, RETAIL)


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed facts against up-to-date dimensions and return the appended rows."""
    warehouse = Warehouse.temporary(spark)
    dimensions = {
        t.name: cluster_by_index(published_dimension(spark, folder, t), t)
        for t in DIMENSIONS
    }
    publish_tables(warehouse, dimensions)
    append_messages(warehouse, RETAIL, feeds_for(spark, folder, ORDERS, SHIPMENTS))
    fact_stream = feed_stream(spark, folder, FACTS)
    version = append_stream(fact_stream, warehouse, RETAIL, FACTS.name).catch_up()
    facts_df = Star.stored(version, RETAIL).facts("order_date")
    return facts_df.select("message_id", *FACTS.column_names, "order_date")


def stream_late_parent_match(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer streamed facts up to two days for their shipment; return outcome and release time."""
    warehouse = Warehouse.temporary(spark)
    fact_stream, shipment_stream = (
        feed_stream(spark, folder, table) for table in (FACTS, SHIPMENTS)
    )
    match_late_parents(fact_stream, shipment_stream, warehouse, SHIP_ID).catch_up()
    version = expire_pending(warehouse)
    outcomes_df = version.read(RELEASED).unionByName(version.read(EXPIRED))
    shipment_cols = alias_columns(
        ship_id="parent_key", ship_message_id="parent_message_id"
    )
    return outcomes_df.select("message_id", *shipment_cols, "outcome", "released_at")


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest state from the change stream, including deletes."""
    change_stream = feed_stream(spark, folder, CUSTOMERS)
    job = track_latest_state(change_stream, Warehouse.temporary(spark), CUSTOMERS)
    return job.catch_up().read(latest_state_table_name(CUSTOMERS.name))


def stream_primary_key_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce the orders' primary key on streamed inserts and return each message's outcome."""
    existing_keys_df = filter_unique_keys(
        typed_table(spark, folder, ORDERS).select("ord_id"), ["ord_id"]
    )
    insert_stream = feed_stream(spark, folder, ORDERS)
    job = enforce_primary_key(
        insert_stream, existing_keys_df, Warehouse.temporary(spark), ORDERS
    )
    return insert_verdicts(job.catch_up(), ORDERS)


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fact feed's invalid IDs, rule violations, late messages and sales per hour."""
    fact_stream = feed_stream(spark, folder, FACTS)
    warehouse = Warehouse.temporary(spark)
    job = monitor_quality(fact_stream, warehouse, FACTS, LINE_RULES, "sales_amount")
    return job.catch_up().read(hourly_quality_table_name(FACTS.name))
