"""Queries for duplicate fact rows and duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import normalize_for_comparison, collapse_spaces
from starloom.operators.duplicates import (
    group_linked_records,
    deduplicate_by_completeness,
    find_duplicate_rows,
)
from starloom.operators.frames import MONEY_TYPE
from starloom.operators.pairs import texts_within_one_edit, within_one_edit
from starloom.queries.inputs import (
    customer_contacts,
    published_dimension,
    raw_table,
    typed_table,
)
from starloom.specs.retail import CUSTOMERS, FACTS


def repeated_fact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate fact rows and the amount by which they overstate sales."""
    surplus = col("sales_amount") * (col("copies") - 1)
    duplicates_df = find_duplicate_rows(raw_table(spark, folder, FACTS), FACTS)
    return duplicates_df.withColumn("surplus_amount", surplus.cast(MONEY_TYPE))


def dimension_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by primary key, keeping the most complete row for each key."""
    return deduplicate_by_completeness(
        typed_table(spark, folder, CUSTOMERS), CUSTOMERS.key_column
    )


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs in the same province whose normalized names are within edit distance 1."""
    return within_one_edit(_normalized_names(spark, folder)).toDF(
        "cust_id", "other_cust_id", "edits"
    )


def similar_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find normalized names within edit distance 1 in each province, with customer counts."""
    return texts_within_one_edit(_normalized_names(spark, folder)).toDF(
        "province",
        "customer_name",
        "other_name",
        "edits",
        "customer_count",
        "other_count",
    )


def _normalized_names(spark: SparkSession, folder: str) -> DataFrame:
    normalized = [
        collapse_spaces(normalize_for_comparison(col(name)))
        for name in ("province", "customer_name")
    ]
    customers_df = published_dimension(spark, folder, CUSTOMERS)
    return customers_df.select("cust_id", *normalized).toDF("item", "scope", "text")


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer a master key: the lowest id linked transitively by email or phone."""
    customers_df = published_dimension(spark, folder, CUSTOMERS)
    groups_df = group_linked_records(customers_df, "cust_id", customer_contacts())
    return groups_df.withColumnRenamed("master", "master_cust_id")
