"""Customer purchase analytics. Facts may be skewed toward one customer, such as a guest account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    month,
    trunc,
    year,
)

from starloom.operators.frames import MONEY_TYPE, sum_money, alias_columns
from starloom.operators.joins import defer_broadcast
from starloom.operators.ordering import rank_descending, scan_groups
from starloom.operators.star import Star
from starloom.specs.retail import CUSTOMERS


def aggregate_customer_purchases(star: Star, *metric_names: str) -> DataFrame:
    """Aggregate facts by customer: row, order and product counts, revenue and order date range.

    ``metric_names`` selects a subset of the metrics. If it includes no date metric, orders are
    only checked for a matching key, like the other dimensions, without joining their rows.
    """
    date_aggs = {
        "first_order_date": F.min("order_date"),
        "last_order_date": F.max("order_date"),
    }
    all_aggs = {
        "fact_rows": count("*"),
        "order_count": count_distinct("ord_id"),
        "product_count": count_distinct("prod_id"),
        "revenue": sum_money("sales_amount"),
        **date_aggs,
    }
    selected_aggs = {name: all_aggs[name] for name in metric_names or all_aggs}
    facts_df = (
        star.facts("order_date")
        if date_aggs.keys() & selected_aggs.keys()
        else star.facts()
    )
    return facts_df.groupBy("cust_id").agg(*alias_columns(**selected_aggs))


def customer_summary(star: Star) -> DataFrame:
    """Return purchase metrics and a revenue rank for every customer, even those without facts."""
    customers_df = star.dimension(CUSTOMERS.name).select("cust_id", "customer_name")
    joined_df = customers_df.join(
        defer_broadcast(aggregate_customer_purchases(star)), "cust_id", "left"
    )
    summary_df = joined_df.fillna(
        0, ["fact_rows", "order_count", "product_count", "revenue"]
    )
    return rank_descending(summary_df, "revenue", "revenue_rank")


def order_gaps(star: Star) -> DataFrame:
    """Number each customer's dated orders, adding days since the previous one and running spend."""
    orders_df = (
        star.facts("order_date")
        .filter(isnotnull("order_date"))
        .groupBy("cust_id", "ord_id", "order_date")
        .agg(sum_money("sales_amount").alias("order_amount"))
    )
    sequenced_df = scan_groups(
        orders_df,
        "cust_id",
        ["order_date", "ord_id"],
        running={"order_no": lit(1), "running_amount": col("order_amount")},
        previous={"previous_date": col("order_date")},
    )
    return sequenced_df.select(
        *orders_df.columns,
        "order_no",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("running_amount").cast(MONEY_TYPE),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    The windows run over distinct months, so partition size is bounded regardless of customer skew.
    """
    customer_months_df = (
        star.facts("order_date")
        .filter(isnotnull("order_date"))
        .select("cust_id", trunc("order_date", "month").alias("month"))
        .distinct()
    )
    months_since = 12 * (year("month") - year("cohort_month")) + (
        month("month") - month("cohort_month")
    )
    cohort_window = Window.partitionBy("cohort_month")
    return (
        customer_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cust_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
