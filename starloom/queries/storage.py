"""Queries for clustered writes, table updates, scans and file layout reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from starloom.functions.dates import to_iso_text
from starloom.operators.frames import alias_columns, union_with_label
from starloom.plans.publish import (
    cluster_by_index,
    publish_table,
    store_clustered,
    update,
)
from starloom.queries.inputs import (
    published_star,
    raw_table,
    raw_tables,
    repartitioned_facts,
    stored_star,
)
from starloom.sources.tables import read_table
from starloom.specs.retail import FACTS, RETAIL, SHIP_ID, SHIPMENTS
from starloom.storage.ranges import read_key_range
from starloom.storage.reports import (
    file_listing,
    key_summary,
    layout_summary,
    table_size,
    with_file_positions,
)
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Warehouse


def table_scan(spark: SparkSession, folder: str, name: str = FACTS.name) -> DataFrame:
    """Read every row and column of a raw table."""
    return read_table(spark, folder, name)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write all typed facts clustered by customer; return each with its file and position."""
    facts_df = cluster_by_index(repartitioned_facts(spark, folder), FACTS)
    version = publish_table(Warehouse.temporary(spark), FACTS.name, facts_df)
    return with_file_positions(version.read(FACTS.name))


def customer_range_lookup(
    spark: SparkSession, folder: str, low: int = 20, high: int = 99
) -> DataFrame:
    """Write the facts clustered by customer, then read a customer ID range with file pruning."""
    draft = Warehouse.temporary(spark).current().draft()
    with Scratch(spark) as scratch:
        store_clustered(
            draft, FACTS, scratch.keep(published_star(spark, folder).facts())
        )
    return read_key_range(draft.commit(), FACTS.name, "cust_id", low, high)


def table_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish shipments, commit two column updates, abandon a third; return the current table."""
    warehouse = Warehouse.temporary(spark)
    name = SHIPMENTS.name
    publish_table(warehouse, name, raw_table(spark, folder, SHIPMENTS))
    update(warehouse, name, ship_id=SHIP_ID.id_rule.clean(col("ship_id")))
    update(warehouse, name, ship_date=to_iso_text(col("ship_date")))
    uncommitted_draft = warehouse.current().draft()
    uncommitted_draft.replace(
        name, uncommitted_draft.read(name).withColumn("depot", lit(None).cast("string"))
    )
    return warehouse.current().read(name)


def layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, publish its file listing and report how each table is clustered."""
    version = stored_star(spark, folder)
    listings, summaries = {}, {}
    for table in RETAIL.tables:
        table_df = version.read(table.name)
        key = table.clustering.columns[0]
        index_cols = alias_columns(
            index_name=lit(table.clustering.name), key_column=lit(key)
        )
        listings[table.name] = file_listing(table_df, key)
        summaries[table.name] = key_summary(table_df, key).select(*index_cols, "*")
    listing_version = publish_table(
        version.warehouse, "reports/files", union_with_label(listings, "table_name")
    )
    layout_df = layout_summary(listing_version.read("reports/files"))
    report_df = union_with_label(summaries, "table_name").join(
        broadcast(layout_df), "table_name", "left"
    )
    return report_df.fillna(0, layout_df.columns)


def size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count, logical bytes and stored bytes of each raw and published table."""
    stages = {
        "raw": raw_tables(spark, folder),
        "published": stored_star(spark, folder).read_all(RETAIL.table_names),
    }
    sizes = {
        name: union_with_label(
            {stage: table_size(tables[name]) for stage, tables in stages.items()},
            "stage",
        )
        for name in RETAIL.table_names
    }
    return union_with_label(sizes, "table_name")
