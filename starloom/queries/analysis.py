"""Reports and models over the published star schema, computed directly from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import customers, sales, shipping
from starloom.analytics.recommendations import recommend_products
from starloom.analytics.repeat_purchases import predict_repeat_purchases
from starloom.analytics.segments import segment_customers
from starloom.queries.inputs import published_star

# Models are trained on orders before the holdout period and evaluated on orders within it.
HOLDOUT_START = date(2024, 7, 1)
HOLDOUT_END = date(2024, 12, 31)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each published fact to all columns of its customer, order, product and shipment."""
    return published_star(spark, folder).wide()


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year, month and product category, with subtotals."""
    return sales.revenue_rollup(published_star(spark, folder))


def top_products_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products in each province."""
    return sales.top_products_by_province(published_star(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that appear together in at least five orders."""
    return sales.product_pairs(published_star(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's line items, orders, products, revenue and revenue rank."""
    return customers.customer_summary(published_star(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each customer's orders, with days since the previous order and cumulative spend."""
    return customers.order_gaps(published_star(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count returning customers in each month after their first-order month."""
    return customers.cohort_retention(published_star(spark, folder))


def shipping_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from order to shipment by ship mode and order priority."""
    return shipping.delay_summary(published_star(spark, folder))


def ship_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict days from order to shipment, including where a date is missing or implausible."""
    return shipping.predict_delays(published_star(spark, folder))


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the second half of 2024."""
    return predict_repeat_purchases(
        published_star(spark, folder), HOLDOUT_START, HOLDOUT_END
    )


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, variety and spend."""
    return segment_customers(published_star(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products per customer, training on orders before July 2024."""
    return recommend_products(published_star(spark, folder), HOLDOUT_START)
