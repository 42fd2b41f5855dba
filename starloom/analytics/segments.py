"""Segment customers by order count, distinct product count and revenue.

Uses k-means with one aggregation per iteration. Unlike MLlib's, it accepts initial assignments:
initializing from revenue quantile buckets makes it deterministic and never worse than that baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from starloom.analytics.customers import aggregate_customer_purchases
from starloom.operators.ordering import number_rows
from starloom.operators.star import Star

FEATURES = ("order_count", "product_count", "revenue")
_SCALED_FEATURES = [f"scaled_{name}" for name in FEATURES]
# Squared distances below this are floating-point noise.
_SQUARED_DISTANCE_EPSILON = 1e-24

Centroid = Sequence[float]


def segment_customers(star: Star, count: int = 5, tolerance: float = 0.02) -> DataFrame:
    """Assign each customer with facts a ``cluster_no`` from 0 to ``count - 1``.

    ``tolerance`` is the maximum fraction of customers left closer to another cluster's centroid
    than to their own. Distances use the log-transformed, standardized ``FEATURES``.
    """
    features_df = aggregate_customer_purchases(star, *FEATURES)
    ranked_df = number_rows(features_df, ["revenue", "cust_id"], "place", start=0)
    points_df, n_customers = _standardize_features(ranked_df)
    revenue_bucket = floor(col("place") * count / max(n_customers, 1))
    cluster_id = (
        _k_means(points_df, revenue_bucket, count, tolerance * n_customers)
        if n_customers
        else revenue_bucket
    )
    return points_df.select(
        *features_df.columns, cluster_id.cast("int").alias("cluster_no")
    )


def _standardize_features(customers_df: DataFrame) -> tuple[DataFrame, int]:
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    agg_exprs = [
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in log_features
    ]
    n_customers, *stats = customers_df.agg(F.count("*"), *agg_exprs).first()
    scaled_cols = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    return (
        customers_df.withColumns(dict(zip(_SCALED_FEATURES, scaled_cols))),
        n_customers,
    )


def _k_means(
    points_df: DataFrame, start: Column, count: int, max_reassignments: float
) -> Column:
    """Run k-means from ``start`` and return the first converged nearest-centroid assignment.

    Convergence means another iteration would reassign at most ``max_reassignments`` points.
    """
    assignment, candidate = start, None
    while True:
        is_reassigned = lit(True) if candidate is None else assignment != candidate
        cluster_stats = (
            points_df.groupBy(assignment)
            .agg(count_if(is_reassigned), *map(avg, _SCALED_FEATURES))
            .collect()
        )
        if (
            candidate is not None
            and sum(row[1] for row in cluster_stats) <= max_reassignments
        ):
            return candidate
        means = {row[0]: row[2:] for row in cluster_stats}
        centroids = _reseed_empty_clusters(
            points_df, [means[cluster_id] for cluster_id in sorted(means)], count
        )
        is_valid_candidate = assignment is not start and sorted(means) == list(
            range(len(centroids))
        )
        candidate = assignment if is_valid_candidate else None
        distances = _squared_distances(centroids)
        assignment = array_position(distances, array_min(distances)) - 1


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[Centroid], count: int
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while len(centroids) < count:
        nearest_distance = array_min(_squared_distances(centroids))
        distance, *farthest_point = points_df.agg(
            F.max(struct(nearest_distance, *_SCALED_FEATURES))
        ).first()[0]
        if distance <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, farthest_point]
    return centroids


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(_SCALED_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")
