"""Predict repeat purchases from each customer's order recency and frequency."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from starloom.operators.frames import alias_columns
from starloom.operators.star import Star
from starloom.storage.scratch import materialize


def predict_repeat_purchases(star: Star, cutoff: date, end_date: date) -> DataFrame:
    """Predict the probability of reordering by ``end_date`` for customers active before ``cutoff``.

    The logistic regression's features use only orders before the cutoff. Every fifth customer is
    held out from training in the ``test`` split.
    """
    history_df = materialize(_aggregate_order_history(star, cutoff, end_date))
    labelled_df = history_df.withColumns(
        {
            "features": _build_feature_vector(),
            "label": col("ordered_again").cast("double"),
        }
    )
    train_df = labelled_df.filter(col("split") == "train")
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        scored_df = labelled_df.withColumn(
            "probability", lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = LogisticRegression(
            regParam=0.01, tol=1e-4, probabilityCol="chances"
        ).fit(train_df)
        scored_df = model.transform(labelled_df).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    return scored_df.select(
        "cust_id",
        "split",
        "prior_orders",
        "days_since_last",
        "ordered_again",
        "probability",
    )


def _aggregate_order_history(star: Star, cutoff: date, end_date: date) -> DataFrame:
    days_before_cutoff = datediff(lit(cutoff.isoformat()).cast("date"), "order_date")
    facts_df = star.facts("order_date").select(
        "cust_id", "ord_id", days_before_cutoff.alias("age")
    )
    order_age = col("age")
    prior_order_age = when(order_age > 0, order_age)
    return (
        facts_df.distinct()
        .groupBy("cust_id")
        .agg(
            *alias_columns(
                prior_orders=count(prior_order_age),
                recent_orders=count_if(prior_order_age <= 365),
                days_since_last=F.min(prior_order_age),
                days_since_first=F.max(prior_order_age),
                ordered_again=bool_or(order_age.between((cutoff - end_date).days, 0)),
            )
        )
        .filter("prior_orders > 0")
        .withColumn("split", when(col("cust_id") % 5 == 0, "test").otherwise("train"))
    )


def _build_feature_vector() -> Column:
    recency = col("days_since_last")
    expected_orders_since_last = recency * col("prior_orders") / col("days_since_first")
    feature_cols = [
        "prior_orders",
        "recent_orders",
        "days_since_first",
        recency,
        expected_orders_since_last,
    ]
    return array_to_vector(array(*map(log1p, feature_cols)))
