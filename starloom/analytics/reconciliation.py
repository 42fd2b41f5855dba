"""Control totals that reconcile a load's row counts and amounts against its input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, trunc, when

from starloom.operators.cleaning import cast_to_schema
from starloom.operators.frames import sum_money, alias_columns, union_with_label
from starloom.operators.joins import adaptive_lookup_join
from starloom.plans.publish import quarantine_table_name
from starloom.specs.retail import FACTS, ORDERS
from starloom.storage.warehouse import Version


def monthly_control_totals(raw_facts_df: DataFrame, version: Version) -> DataFrame:
    """Return row counts and amounts per order month for input, published and quarantined facts.

    Each set of totals is computed independently from its own table. Rows without a published,
    dated order have a null month.
    """
    datasets = {
        "input": cast_to_schema(raw_facts_df, FACTS),
        "published": version.read(FACTS.name),
        "rejected": cast_to_schema(
            version.read(quarantine_table_name(FACTS.name)), FACTS
        ),
    }
    combined_df = union_with_label(
        {name: df["ord_id", "sales_amount"] for name, df in datasets.items()}, "side"
    )
    order_month = trunc("order_date", "month").alias("order_month")
    order_months_df = version.read(ORDERS.name).select("ord_id", order_month)
    joined_df = adaptive_lookup_join(combined_df, order_months_df, "ord_id", "left")
    count_aggs, amount_aggs = {}, {}
    for name in datasets:
        in_dataset = col("side") == name
        count_aggs[f"{name}_rows"] = count_if(in_dataset)
        amount_aggs[f"{name}_amount"] = sum_money(when(in_dataset, col("sales_amount")))
    return joined_df.groupBy("order_month").agg(
        *alias_columns(**count_aggs, **amount_aggs)
    )
