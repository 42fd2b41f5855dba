"""Recommend products by collaborative filtering with implicit-feedback matrix factorisation.

Every purchase contributes to training, and every product a customer has not bought is scored.
Scoring runs on customer-by-product tiles, so neither factor matrix has to fit in a single task.
"""

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
)

from starloom.operators.frames import alias_columns, empty_dataframe
from starloom.operators.joins import adaptive_lookup_join
from starloom.operators.ordering import top_per_group
from starloom.operators.star import Star
from starloom.storage.scratch import materialize

TILE_SIDE = 2048

_SCORES_SCHEMA = "cust_id int, prod_id int, score double"
_TILE_COLUMNS = ["customer_block", "product_block"]


def recommend_products(star: Star, before: date, count: int = 10) -> DataFrame:
    """Recommend ``count`` unpurchased products per customer, using orders prior to ``before``."""
    history_df = star.facts("order_date").filter(col("order_date") < before.isoformat())
    purchases_df = materialize(
        history_df.groupBy("cust_id", "prod_id").agg(F.count("*").alias("lines"))
    )
    if purchases_df.isEmpty():
        scores_df = empty_dataframe(purchases_df.sparkSession, _SCORES_SCHEMA)
    else:
        scores_df = _top_products_per_tile(
            purchases_df, *_fit_latent_factors(purchases_df), count
        )
    top_products_df = top_per_group(
        scores_df, "cust_id", [desc("score"), "prod_id"], count
    )
    return top_products_df.select("cust_id", "place", "prod_id", "score")


def _fit_latent_factors(purchases_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the customer and product factors, each with ``id`` and ``features``."""
    als = ALS(
        rank=24,
        maxIter=6,
        regParam=0.5,
        alpha=4.0,
        implicitPrefs=True,
        userCol="cust_id",
        itemCol="prod_id",
        checkpointInterval=-1,
        seed=0,
    )
    als.setNumBlocks(purchases_df.rdd.getNumPartitions())
    model = als.fit(purchases_df.withColumn("rating", log2(1 + col("lines"))))
    return materialize(model.userFactors), materialize(model.itemFactors)


def _top_products_per_tile(
    purchases_df: DataFrame,
    customer_factors_df: DataFrame,
    product_factors_df: DataFrame,
    count: int,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products within each product block."""

    def score_tile(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("id")
        cust_ids = customers["id"].to_numpy()
        prod_ids = products["id"].to_numpy()
        scores = np.zeros((len(customers), len(products)))
        if scores.size:
            customer_factors, product_factors = (
                np.stack(table["features"].to_numpy())
                for table in (customers, products)
            )
            scores = customer_factors.astype(float) @ product_factors.astype(float).T
            purchased_ids = customers["owned"].combine_chunks()
            purchased_indices = np.searchsorted(prod_ids, purchased_ids.flatten())
            scores[purchased_ids.value_parent_indices(), purchased_indices] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        row_indices, ranks = np.nonzero(
            np.take_along_axis(scores, top_indices, axis=1) > -np.inf
        )
        col_indices = top_indices[row_indices, ranks]
        output_arrays = [
            cust_ids[row_indices],
            prod_ids[col_indices],
            scores[row_indices, col_indices],
        ]
        return pa.table(output_arrays, ["cust_id", "prod_id", "score"])

    n_blocks = [
        ceil(df.count() / TILE_SIDE) for df in (customer_factors_df, product_factors_df)
    ]
    hash_blocks = [pmod(F.hash("id"), lit(n)) for n in n_blocks]
    all_blocks = [explode(sequence(lit(0), lit(n - 1))) for n in n_blocks]
    purchased_ids_df = purchases_df.groupBy(
        *alias_columns(
            id="cust_id", product_block=pmod(F.hash("prod_id"), lit(n_blocks[1]))
        )
    ).agg(collect_list("prod_id").alias("owned"))
    customer_tiles_df = customer_factors_df.select(
        "*", *alias_columns(customer_block=hash_blocks[0], product_block=all_blocks[1])
    )
    product_tiles_df = product_factors_df.select(
        "*", *alias_columns(customer_block=all_blocks[0], product_block=hash_blocks[1])
    )
    customer_tiles_df = adaptive_lookup_join(
        customer_tiles_df, purchased_ids_df, ["id", "product_block"], "left"
    )
    return (
        customer_tiles_df.groupBy(*_TILE_COLUMNS)
        .cogroup(product_tiles_df.groupBy(*_TILE_COLUMNS))
        .applyInArrow(score_tile, _SCORES_SCHEMA)
    )
