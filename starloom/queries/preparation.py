"""End-to-end preparation queries for each source format and invalid-row policy."""

import json
from contextlib import suppress
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit

from starloom.analytics.reconciliation import monthly_control_totals
from starloom.errors import DataRefused
from starloom.operators.frames import (
    alias_columns,
    empty_dataframe,
    union_with_label,
    total,
    union_all,
    pad_groups,
)
from starloom.operators.joins import count_keys_by_side, defer_broadcast
from starloom.operators.screening import validate_tables
from starloom.operators.star import Star
from starloom.plans.deliveries import DELIVERY_RESULTS_TABLE, prepare_deliveries
from starloom.plans.placeholders import prepare_with_placeholders
from starloom.plans.prepare import (
    Load,
    prepare,
    prepare_csv,
    prepare_folder,
    prepare_workbooks,
)
from starloom.plans.publish import publish_tables, quarantine_table_name
from starloom.plans.sample import publish_sample
from starloom.queries.inputs import (
    csv_files,
    published_star,
    raw_star,
    raw_table,
    star_with_quarantine,
    workbook_files,
)
from starloom.sources.tables import read_extract
from starloom.specs.model import SchemaSpec
from starloom.specs.retail import CUSTOMERS, DIMENSIONS, FACTS, KEYS, RETAIL
from starloom.storage.scratch import new_folder
from starloom.storage.warehouse import Version, Warehouse


def star_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, validate, cluster and publish the raw tables; return the facts with their dates."""
    return _dated_facts(prepare_folder(spark, folder, new_folder(spark), RETAIL))


def star_prepare_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed CSV files into one star schema; return the facts with their dates."""
    return _dated_facts(
        prepare_csv(csv_files(spark, folder), new_folder(spark), RETAIL)
    )


def star_prepare_excel(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed workbooks into one star schema; return the facts with their dates."""
    workbooks_df = workbook_files(spark, folder)
    return _dated_facts(prepare_workbooks(workbooks_df, new_folder(spark), RETAIL))


def _dated_facts(version: Version) -> DataFrame:
    date_cols = ("order_date", "ship_date")
    return (
        Star.stored(version, RETAIL)
        .facts(*date_cols)
        .select(*FACTS.column_names, *date_cols)
    )


def star_prepare_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each CSV delivery atomically; report its first failed step and stored row counts."""
    files_df = csv_files(spark, folder)
    version = prepare_deliveries(files_df, Warehouse.temporary(spark), RETAIL)
    delivery_ids = {
        name: version.read(name).select("delivery_id") for name in RETAIL.table_names
    }
    sides = {
        "fact_rows": delivery_ids.pop(FACTS.name),
        "dimension_rows": union_all(delivery_ids.values()),
    }
    return (
        version.read(DELIVERY_RESULTS_TABLE)
        .join(count_keys_by_side(sides), "delivery_id", "left")
        .select(
            "delivery_id",
            isnull("failed_step").alias("published"),
            "failed_step",
            *sides,
        )
        .fillna(0, list(sides))
    )


def star_prepare_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Report the totals readers see after interrupted, resumed, repeated and rejected loads."""
    raw_dfs = raw_star(spark, folder)
    warehouse = Warehouse.temporary(spark)
    Load(warehouse, RETAIL, "drill").store(
        {table.name: raw_dfs[table.name] for table in DIMENSIONS}
    )
    totals_by_run = {"stopped": _visible_totals(warehouse)}
    for run_name in ("resumed", "repeated"):
        prepare(raw_dfs, warehouse, RETAIL, "drill", report=False)
        totals_by_run[run_name] = _visible_totals(warehouse)
    with suppress(DataRefused):
        prepare(raw_dfs, warehouse, RETAIL, strict=True, report=False)
    totals_by_run["strict"] = _visible_totals(warehouse)
    return union_with_label(totals_by_run, "run_name")


def _visible_totals(warehouse: Warehouse) -> DataFrame:
    version = warehouse.current()
    keys_by_table = {}
    for table in RETAIL.tables:
        key = "ord_id" if table == FACTS else table.key_column
        if table.name in version:
            keys_by_table[table.name] = version.read(table.name).select(
                *alias_columns(key=key)
            )
        else:
            keys_by_table[table.name] = empty_dataframe(version.spark, "key int")
    keys_df = pad_groups(
        union_with_label(keys_by_table, "table_name"), "table_name", RETAIL.table_names
    )
    return keys_df.groupBy("table_name").agg(
        *alias_columns(row_count=count("key"), key_sum=total("key"))
    )


def star_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rejected row and return its raw IDs, failed column and rejection reason."""
    validations = validate_tables(raw_star(spark, folder), RETAIL)
    quarantine_tables = {
        quarantine_table_name(name): result.rejected()
        for name, result in validations.items()
    }
    version = publish_tables(Warehouse.temporary(spark), quarantine_tables)
    rejected_by_table = {}
    null_string = lit(None).cast("string")
    for table in RETAIL.tables:
        id_cols = {
            key: key if key in table.column_names else null_string for key in KEYS
        }
        quarantine_df = version.read(quarantine_table_name(table.name))
        rejected_by_table[table.name] = quarantine_df.select(
            *alias_columns(**id_cols), "failed_column", "reason"
        )
    return union_with_label(rejected_by_table, "table_name")


def prepare_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wholesale schema from its JSON spec and count each table's rows by status."""
    spec_json = resources.files("starloom.specs").joinpath("wholesale.json").read_text()
    spec = SchemaSpec.from_dict(json.loads(spec_json))
    raw_dfs = read_extract(spark, folder, spec)
    version = prepare(raw_dfs, Warehouse.temporary(spark), spec, report=False)
    statuses_by_table = {}
    for name in spec.table_names:
        rejected_df = version.read(quarantine_table_name(name))
        statuses_by_table[name] = (
            raw_dfs[name]
            .selectExpr("'input' AS fate")
            .union(rejected_df.selectExpr("if(own_fault, 'own_fault', 'cascaded')"))
            .union(version.read(name).selectExpr("'published'"))
        )
    count_exprs = [
        expr(f"count_if(fate = '{status}') AS {status}_rows")
        for status in ("input", "own_fault", "cascaded", "published")
    ]
    statuses_df = pad_groups(
        union_with_label(statuses_by_table, "table_name"),
        "table_name",
        spec.table_names,
    )
    return statuses_df.groupBy("table_name").agg(*count_exprs)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly row counts and amounts across raw, published and quarantined facts."""
    version = star_with_quarantine(spark, folder)
    return monthly_control_totals(raw_table(spark, folder, FACTS), version)


def orphan_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all keyed facts, adding placeholder parents; return each dimension row's origin."""
    raw_dfs = raw_star(spark, folder)
    warehouse = Warehouse.temporary(spark)
    version = prepare_with_placeholders(raw_dfs, warehouse, RETAIL)
    keys_by_table = {}
    for table in DIMENSIONS:
        key = col(table.key_column).alias("key_value")
        keys_by_table[table.name] = version.read(table.name).select(
            key, "origin", "fact_rows"
        )
    return union_with_label(keys_by_table, "table_name")


def star_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Publish a customer sample with referential integrity intact; return per-customer counts."""
    star = published_star(spark, folder)
    warehouse = Warehouse.temporary(spark)
    sample = Star.stored(
        publish_sample(star, warehouse, CUSTOMERS.name, fraction, seed), RETAIL
    )
    count_exprs = alias_columns(
        fact_rows=count("*"),
        order_count=count_distinct("ord_id"),
        product_count=count_distinct("prod_id"),
        shipment_count=count_distinct("ship_id"),
    )
    customers_df = sample.dimension(CUSTOMERS.name).select("cust_id")
    counts_df = sample.facts().groupBy("cust_id").agg(*count_exprs)
    return customers_df.join(defer_broadcast(counts_df), "cust_id", "left").fillna(0)
