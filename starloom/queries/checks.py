"""Constraint checks on the raw tables, plus consistency checks that constraints cannot express."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct

from starloom.analytics.shipping import shipped_before_ordered
from starloom.functions.keys import to_key
from starloom.operators.cleaning import (
    restore_raw_columns,
    converted,
    cast_preserving_raw,
)
from starloom.operators.constraints import (
    audit,
    find_primary_key_violations,
    find_check_violations,
    find_null_violations,
    find_orphan_keys,
    find_duplicate_values,
)
from starloom.operators.discovery import find_dependency_violations
from starloom.operators.frames import sum_money, alias_columns, union_with_label
from starloom.operators.graphs import resolve_roots
from starloom.operators.joins import lookup_join
from starloom.queries.inputs import (
    published_dimension,
    published_star,
    raw_table,
    raw_tables,
    typed_table,
    typed_tables,
)
from starloom.specs.retail import (
    CONTACT_RULES,
    CUST_ID,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    KEYS,
    LINE_RULES,
    RETAIL,
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw fact rows in which a required key is null after casting."""
    facts_df = cast_preserving_raw(raw_table(spark, folder, FACTS), FACTS)
    null_count = sum(isnull(key).cast("int") for key in KEYS)
    return restore_raw_columns(find_null_violations(facts_df, KEYS)).withColumn(
        "null_ids", null_count
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and duplicate dimension keys, with counts of distinct raw ids and row variants."""
    violations = {}
    for table, raw_df in zip(
        DIMENSIONS, raw_tables(spark, folder, DIMENSIONS).values()
    ):
        key = table.key_column
        df = raw_df.withColumn("key_value", converted(table.field(key)))
        aggregations = alias_columns(
            row_count=count("*"),
            spellings=count_distinct(key),
            variants=count_distinct(struct(*raw_df.drop(key).columns)),
        )
        invalid_df = lookup_join(
            df, find_primary_key_violations(df, ["key_value"]), "key_value", "left_semi"
        )
        violations[table.primary_key.name] = invalid_df.groupBy("key_value").agg(
            *aggregations
        )
    return union_with_label(violations, "constraint_name")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys with no matching dimension row, with their fact row count and sales."""
    tables = typed_tables(spark, folder)
    measures = {"fact_rows": count("*"), "sales_amount": sum_money("sales_amount")}
    violations = {}
    for fk in FACTS.foreign_keys:
        orphans_df = find_orphan_keys(
            tables[FACTS.name], tables[fk.parent], fk.columns, **measures
        )
        violations[fk.name] = orphans_df.toDF("key_value", *measures)
    return union_with_label(violations, "constraint_name")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return emails and (name, phone) pairs that appear in more than one customer row."""
    customers_df = typed_table(spark, folder, CUSTOMERS)
    violations = {}
    customer_count = count_distinct("cust_id")
    for rule in CONTACT_RULES:
        first, second = [*rule.columns, lit(None).cast("string")][:2]
        violations[rule.name] = find_duplicate_values(
            customers_df, rule.columns, customer_count=customer_count
        ).select(
            *alias_columns(value_1=first, value_2=second), "row_count", "customer_count"
        )
    return union_with_label(violations, "constraint_name")


def check_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw facts with an invalid quantity, discount or amount, one row per violated rule."""
    return find_check_violations(raw_table(spark, folder, FACTS), LINE_RULES)


def constraint_audit(
    spark: SparkSession,
    folder: str,
    table_names: Collection[str] | None = None,
    kinds: Collection[str] | None = None,
) -> DataFrame:
    """Report violations for each constraint, optionally filtered by table and constraint kind."""
    return audit(typed_tables(spark, folder), RETAIL, table_names, kinds)


def key_dependency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that map to multiple customers and shipments that map to multiple orders."""
    facts_df = typed_table(spark, folder, FACTS)
    violations = {
        "order_customer": find_dependency_violations(facts_df, "ord_id", "cust_id"),
        "shipment_order": find_dependency_violations(facts_df, "ship_id", "ord_id"),
    }
    return union_with_label(violations, "rule_name")


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipments dated before their order and flag those a day/month swap would explain."""
    return shipped_before_ordered(published_star(spark, folder))


def account_root_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer's root billing account, or report a broken or cyclic hierarchy."""
    parent_id = col("parent_cust_id")
    edge_columns = alias_columns(
        parent=to_key(parent_id, CUST_ID.id_rule), is_root=parent_id.isNull()
    )
    nodes_df = published_dimension(spark, folder, CUSTOMERS).select(
        *alias_columns(node="cust_id"), *edge_columns
    )
    return resolve_roots(nodes_df).selectExpr(
        "node AS cust_id", "outcome", "root AS root_cust_id", "int(hops) AS hops"
    )
