"""Order-to-shipment delays: invalid dates, summary statistics and prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from starloom.functions.dates import swap_day_and_month
from starloom.functions.text import normalize_for_comparison
from starloom.operators.frames import filter_without_pushdown, alias_columns, total
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import cumulative_histogram, quantile
from starloom.operators.star import Star
from starloom.storage.scratch import Scratch, materialize

DELAY_FEATURES = ("ship_mode", "depot", "order_priority")
MAX_PLAUSIBLE_DAYS = 60


def shipped_before_ordered(star: Star, max_plausible_days: int = 30) -> DataFrame:
    """Find shipments dated before their order and flag those explained by a day/month swap."""
    order_date = col("order_date")
    ship_date = col("ship_date")
    is_plausible_if_swapped = datediff(
        swap_day_and_month(ship_date), order_date
    ).between(0, max_plausible_days) | (
        datediff(ship_date, swap_day_and_month(order_date)).between(
            0, max_plausible_days
        )
    )
    return (
        star.facts("order_date", "ship_date")
        .filter(ship_date < order_date)
        .withColumn("days_early", datediff(order_date, ship_date))
        .groupBy("ord_id", "ship_id", order_date, ship_date, "days_early")
        .agg(F.count("*").alias("fact_rows"))
        .withColumn("swap_explains", coalesce(is_plausible_if_swapped, lit(False)))
    )


def delay_summary(star: Star, slow_after_days: int = 10) -> DataFrame:
    """Summarize delays by ship mode and order priority, with exact quantiles from a histogram."""
    group_cols = ["ship_mode", "order_priority"]
    delays_df = filter_without_pushdown(
        _compute_shipping_delays(star, *group_cols), isnotnull("days")
    )
    histogram_df = delays_df.groupBy(*group_cols, "days").count()
    days, count = col("days"), col("count")
    return (
        cumulative_histogram(histogram_df, group_cols, "days", "count")
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                pair_count=F.sum(count),
                early_pairs=total(when(days < 0, count)),
                slow_pairs=total(when(days > slow_after_days, count)),
                median_days=quantile("days", 50),
                p90_days=quantile("days", 90),
            )
        )
    )


def predict_delays(star: Star) -> DataFrame:
    """Predict the delay of each order-shipment pair from the ``DELAY_FEATURES``.

    Pairs without a plausible delay go in the ``fill`` split. Of the rest, every fifth order is
    held out as ``test``. The model starts from the global mean and successively adds shrunken mean
    residuals for each normalized feature, their combination, and the combination of raw values.
    It is stored as a table with one row per combination, so feature cardinality is not limited.
    """
    actual_days = when(col("days").between(0, MAX_PLAUSIBLE_DAYS), col("days"))
    is_holdout = col("ord_id") % 5 == 0
    split = (
        when(actual_days.isNull(), "fill").when(is_holdout, "test").otherwise("train")
    )
    delays_df = materialize(
        _compute_shipping_delays(star, *DELAY_FEATURES).select(
            "ord_id",
            "ship_id",
            *alias_columns(split=split, actual_days=actual_days),
            *DELAY_FEATURES
        )
    )
    train_days = when(col("split") == "train", col("actual_days"))
    agg_exprs = alias_columns(
        weight=F.count(train_days), mean=avg(train_days), variance=var_pop(train_days)
    )
    normalized_features = [
        normalize_for_comparison(col(name)) for name in DELAY_FEATURES
    ]
    clipped_estimate = least(
        greatest("estimate", lit(0.0)), lit(float(MAX_PLAUSIBLE_DAYS))
    )
    with Scratch(delays_df.sparkSession) as scratch:
        stats_df = scratch.keep(delays_df.groupBy(*DELAY_FEATURES).agg(*agg_exprs))
        global_mean, pooled_variance = _mean_and_pooled_variance(stats_df)
        stats_df = stats_df.withColumn("estimate", lit(global_mean))
        for group_key in (
            *normalized_features,
            array(*normalized_features),
            array(*DELAY_FEATURES),
        ):
            stats_df = scratch.keep(
                _apply_group_correction(
                    stats_df.withColumn("group", group_key), pooled_variance
                )
            )
        predictions_df = materialize(
            stats_df.select(*DELAY_FEATURES, clipped_estimate.alias("predicted_days"))
        )
    return lookup_join(delays_df, predictions_df, DELAY_FEATURES).drop(*DELAY_FEATURES)


def _compute_shipping_delays(star: Star, *extra_cols: str) -> DataFrame:
    """Return distinct order-shipment pairs with their delay in ``days`` and any ``extra_cols``."""
    days = datediff("ship_date", "order_date").alias("days")
    facts_df = star.facts("order_date", "ship_date", *extra_cols)
    return facts_df.select("ord_id", "ship_id", days, *extra_cols).distinct()


def _mean_and_pooled_variance(stats_df: DataFrame) -> tuple[float, float]:
    """Return the global mean delay and the pooled variance within feature combinations."""
    summary_df = stats_df.filter("weight > 0").selectExpr(
        "sum(weight * mean) / sum(weight)",
        "try_divide(sum(weight * variance), sum(weight - 1))",
    )
    global_mean, pooled_variance = summary_df.first()
    return global_mean or 0.0, pooled_variance or 0.0


def _apply_group_correction(stats_df: DataFrame, noise_variance: float) -> DataFrame:
    """Add each ``group``'s mean residual to its estimates, shrunk toward zero to discount noise."""
    weight, residual = col("weight"), col("error")
    mean_residual = expr("sum(weight * (mean - estimate)) / sum(weight)")
    residuals_df = (
        stats_df.filter(weight > 0)
        .groupBy("group")
        .agg(*alias_columns(error=mean_residual, weight=F.sum(weight)))
    )
    between_group_variance = F.sum(
        weight * residual * residual - noise_variance
    ) / F.sum(weight)
    signal = (
        weight * residuals_df.agg(greatest(between_group_variance, lit(0.0))).scalar()
    )
    corrections_df = residuals_df.select(
        "group", try_divide(residual * signal, signal + noise_variance).alias("step")
    )
    joined_df = lookup_join(stats_df, corrections_df, "group", "left")
    return joined_df.withColumn("estimate", col("estimate") + zeroifnull("step")).drop(
        "step"
    )
