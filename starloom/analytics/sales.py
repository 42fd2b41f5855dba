"""Sales analytics: revenue rollups, top products and products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    month,
    sequence,
    when,
    year,
)

from starloom.operators.frames import (
    literal_at_index,
    sum_money,
    alias_columns,
    total,
    pad_groups,
)
from starloom.operators.joins import adaptive_lookup_join
from starloom.operators.ordering import top_per_group
from starloom.operators.pairs import frequent_pairs
from starloom.operators.star import Star
from starloom.specs.retail import PRODUCTS

_ROLLUP_COLUMNS = ("order_year", "order_month", "product_category")
# Grain names, indexed by the number of rolled-up columns.
_GRAINS = ["category", "month", "year", "total"]


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up sales by year, month and product category, always including a grand total row.

    Grouping sets deduplicate orders and customers at each grain, and the sums come from the
    customer groups. An order has one date, so its month-level row is reused for the year and grand
    total. This produces half as many intermediate rows as distinct counts over a rollup.
    """
    facts_df = star.facts("order_date", "product_category").withColumns(
        {"order_year": year("order_date"), "order_month": month("order_date")}
    )
    key_cols = ("cust_id", "ord_id")
    grouping_sets = [
        [*_ROLLUP_COLUMNS[:depth], "cust_id"]
        for depth in range(len(_ROLLUP_COLUMNS) + 1)
    ]
    grouping_sets += [[*_ROLLUP_COLUMNS, "ord_id"], [*_ROLLUP_COLUMNS[:-1], "ord_id"]]
    per_key_df = facts_df.groupingSets(grouping_sets, *_ROLLUP_COLUMNS, *key_cols).agg(
        *alias_columns(
            rolled_up=sum(grouping(level) for level in _ROLLUP_COLUMNS),
            lines=F.count("*"),
            units=F.sum("order_quantity"),
            revenue=F.sum("sales_amount"),
        )
    )
    is_customer_group = isnotnull("cust_id")
    rollup_level = col("rolled_up").cast("int")
    max_rollup_level = when(
        ~is_customer_group & (rollup_level == 1), len(_ROLLUP_COLUMNS)
    ).otherwise(rollup_level)
    per_grain_df = per_key_df.withColumn(
        "rolled_up", explode(sequence(rollup_level, max_rollup_level))
    )
    group_cols = [
        when(rollup_level < len(_ROLLUP_COLUMNS) - depth, col(level)).alias(level)
        for depth, level in enumerate(_ROLLUP_COLUMNS)
    ]
    return (
        pad_groups(per_grain_df, "rolled_up", [len(_ROLLUP_COLUMNS)])
        .groupBy(literal_at_index("rolled_up", _GRAINS).alias("grain"), *group_cols)
        .agg(
            *alias_columns(
                fact_rows=total(when(is_customer_group, col("lines"))),
                order_count=F.count("ord_id"),
                customer_count=F.count("cust_id"),
                units=total(when(is_customer_group, col("units"))),
                revenue=sum_money(when(is_customer_group, col("revenue"))),
            )
        )
    )


def top_products_by_province(star: Star, count: int = 5) -> DataFrame:
    """Return each province's top ``count`` products by revenue, with distinct customer counts."""
    agg_exprs = alias_columns(
        revenue=sum_money("sales_amount"), customer_count=count_distinct("cust_id")
    )
    sales_df = star.facts("province").groupBy("province", "prod_id").agg(*agg_exprs)
    top_products_df = top_per_group(
        sales_df, "province", [desc("revenue"), "prod_id"], count
    )
    return adaptive_lookup_join(
        top_products_df, star.dimension(PRODUCTS.name), "prod_id"
    ).select(
        "province", "place", "prod_id", "product_name", "revenue", "customer_count"
    )


def product_pairs(star: Star, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return frequent_pairs(star.facts(), "ord_id", "prod_id", min_orders).toDF(
        "prod_id", "other_prod_id", "pair_orders", "prod_orders", "other_orders", "lift"
    )
