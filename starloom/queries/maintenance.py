"""Queries that maintain a published star schema: appends, merges, replays and change history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from starloom.operators.changes import (
    apply_changes,
    diff_tables,
    get_latest_changes,
    get_valid_changes,
    build_scd2_history,
    join_history_as_of,
)
from starloom.operators.cleaning import cast_to_schema
from starloom.operators.frames import union_with_label
from starloom.operators.joins import defer_broadcast
from starloom.operators.star import Star
from starloom.plans.append import append_messages, message_verdicts
from starloom.plans.increment import load_batch
from starloom.plans.masters import merge_duplicate_keys
from starloom.plans.merge import merge_changes, merge_log_name
from starloom.plans.publish import cluster_by_index, publish_table, recluster
from starloom.plans.replay import replay_quarantine
from starloom.queries.inputs import (
    customer_contacts,
    feed,
    feeds_for,
    published_dimension,
    star_with_quarantine,
    stored_star,
)
from starloom.specs.retail import CUSTOMERS, FACTS, ORDERS, RETAIL, SHIPMENTS
from starloom.storage.reports import with_file_positions
from starloom.storage.warehouse import Warehouse

# The dates on which the incremental load starts a new batch.
BATCH_STARTS = ("2025-01-09", "2025-01-17", "2025-01-25")


def constrained_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the order, shipment and fact feeds as one batch; return each message's outcome."""
    feeds = feeds_for(spark, folder, ORDERS, SHIPMENTS, FACTS)
    version = append_messages(stored_star(spark, folder).warehouse, RETAIL, feeds)
    return union_with_label(
        {name: message_verdicts(version, name) for name in feeds}, "table_name"
    )


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer feed, rejecting deletes of customers with facts; return all customers."""
    warehouse = stored_star(spark, folder).warehouse
    version = merge_changes(
        warehouse, RETAIL, CUSTOMERS.name, feed(spark, folder, CUSTOMERS)
    )
    outcomes_df = version.read(merge_log_name(CUSTOMERS.name)).select(
        "cust_id", "outcome"
    )
    customers_df = version.read(CUSTOMERS.name).join(
        defer_broadcast(outcomes_df), "cust_id", "left"
    )
    return customers_df.fillna({"outcome": "untouched"})


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Append late orders and shipments, replay quarantined facts and return those accepted."""
    warehouse = star_with_quarantine(spark, folder).warehouse
    before_replay = append_messages(
        warehouse, RETAIL, feeds_for(spark, folder, ORDERS, SHIPMENTS)
    )
    after_replay = replay_quarantine(warehouse, RETAIL, FACTS.name)
    tables = after_replay.read_all(RETAIL.table_names)
    tables[FACTS.name] = after_replay.read_added(FACTS.name, since=before_replay)
    order_message_col, ship_message_col = (
        f"{table.name}_message_id" for table in (ORDERS, SHIPMENTS)
    )
    late_dimension = (
        when(isnull(order_message_col), "shipment")
        .when(isnull(ship_message_col), "order")
        .otherwise("both")
    )
    facts_df = Star(RETAIL, tables).facts(
        "order_date", "ship_date", order_message_col, ship_message_col
    )
    return facts_df.withColumn("waited_for", late_dimension).drop(
        order_message_col, ship_message_col
    )


def star_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all four feeds in successive batches; return each stored fact with its batch number."""
    warehouse = star_with_quarantine(spark, folder).warehouse
    feeds = feeds_for(spark, folder, CUSTOMERS, ORDERS, SHIPMENTS, FACTS)
    received_at = col("received_at")
    for batch_no, (start, end) in enumerate(
        pairwise([None, *BATCH_STARTS, None]), start=1
    ):
        in_batch = received_at >= start if start else lit(True)
        if end:
            in_batch &= received_at < end
        batch = {name: feed_df.filter(in_batch) for name, feed_df in feeds.items()}
        load_batch(warehouse, RETAIL, batch, batch_no)
    dimension_cols = ("province", "order_date", "ship_date")
    facts_df = (
        Star.stored(warehouse.current(), RETAIL)
        .facts(*dimension_cols)
        .fillna({"batch_no": 0})
    )
    return facts_df.select(
        *FACTS.column_names, "message_id", "batch_no", *dimension_cols
    )


def master_key_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by email or phone; return each fact with its master customer."""
    warehouse = stored_star(spark, folder).warehouse
    version = merge_duplicate_keys(
        warehouse, RETAIL, CUSTOMERS.name, customer_contacts(), ["parent_cust_id"]
    )
    return Star.stored(version, RETAIL).facts("customer_name", "parent_cust_id")


def fact_recluster(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feeds and recluster by customer; return each fact with its file and position."""
    warehouse = stored_star(spark, folder).warehouse
    append_messages(
        warehouse, RETAIL, feeds_for(spark, folder, ORDERS, SHIPMENTS, FACTS)
    )
    return with_file_positions(recluster(warehouse, FACTS).read(FACTS.name))


def version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers before and after applying their change feed; return the changed values."""
    warehouse = Warehouse.temporary(spark)
    key = CUSTOMERS.key_column
    customers_df = cluster_by_index(
        published_dimension(spark, folder, CUSTOMERS), CUSTOMERS
    )
    latest_changes_df = get_latest_changes(
        get_valid_changes(feed(spark, folder, CUSTOMERS), CUSTOMERS), key
    )
    old_version = publish_table(warehouse, CUSTOMERS.name, customers_df)
    updated_df = apply_changes(old_version.read(CUSTOMERS.name), latest_changes_df, key)
    new_version = publish_table(
        warehouse, CUSTOMERS.name, cluster_by_index(updated_df, CUSTOMERS)
    )
    return diff_tables(
        old_version.read(CUSTOMERS.name), new_version.read(CUSTOMERS.name), key
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's province and segment."""
    version = publish_table(
        Warehouse.temporary(spark), "cust_history", _history(spark, folder)
    )
    return version.read("cust_history")


def facts_at_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact message to its customer's province and segment as of the time it was sent."""
    messages_df = cast_to_schema(feed(spark, folder, FACTS), FACTS).select(
        "message_id", "cust_id", coalesce("sent_at", "received_at").alias("sold_at")
    )
    history_df = _history(spark, folder)
    return join_history_as_of(
        messages_df.distinct(), history_df, "cust_id", col("sold_at")
    )


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return build_scd2_history(
        published_dimension(spark, folder, CUSTOMERS),
        get_valid_changes(feed(spark, folder, CUSTOMERS), CUSTOMERS),
        CUSTOMERS.key_column,
        ["province", "customer_segment"],
    )
