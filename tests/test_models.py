"""Tests that check model inputs against SQL and model quality against simple holdout baselines."""

from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
from pyspark.sql.functions import lit

from starloom.analytics import recommendations
from starloom.analytics.segments import FEATURES, segment_customers
from starloom.analytics.shipping import predict_delays
from starloom.operators.constraints import find_check_violations
from starloom.operators.frames import empty_dataframe
from starloom.operators.star import Star
from starloom.operators.suggestions import SupportThresholds, suggest_constraints
from starloom.specs.model import Check
from starloom.specs.retail import DIMENSIONS, FACTS, KEYS, ORDERS, RETAIL, SHIPMENTS
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.frames import create_dataframe

MODEL_DATASETS = ("sf0.01", "awkward", "empty")


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def create_star_schema(facts_df, **dimensions):
    """Build a star schema, setting any key column missing from the facts to 1.

    Unless overridden, the orders dimension has one row and the other dimensions are empty.
    """
    spark = facts_df.sparkSession
    tables = {
        table.name: empty_dataframe(spark, f"{table.key_column} int")
        for table in DIMENSIONS
    }
    tables[ORDERS.name] = create_dataframe(
        spark, "ord_id int, order_date date", [(1, date(2024, 1, 1))]
    )
    tables[FACTS.name] = facts_df.withColumns(
        {k: lit(1) for k in KEYS if k not in facts_df.columns}
    )
    return Star(RETAIL, tables | dimensions)


@parametrize_queries("ship_delay_model", datasets=MODEL_DATASETS)
def test_delay_model_mae_is_comparable_to_group_mean_baseline(answer):
    order_shipments = answer.sql(
        """SELECT DISTINCT ord_id, ship_id, ship_mode, depot, order_priority,
                  if(ship_date - order_date BETWEEN 0 AND 60, ship_date - order_date, NULL)
                      AS delay,
                  if(delay IS NULL, 'fill', if(ord_id % 5 = 0, 'test', 'train')) AS split
           FROM star_lines"""
    )
    model_inputs = answer.table.drop_columns("predicted_days")
    assert row_multiset(model_inputs) == row_multiset(
        order_shipments.select(["ord_id", "ship_id", "split", "delay"])
    )

    predictions = {
        (row["ord_id"], row["ship_id"]): row["predicted_days"] for row in answer.rows
    }
    estimates, train, test = {}, defaultdict(list), []
    for order, shipment, *features, delay, split in row_multiset(order_shipments):
        estimate = estimates.setdefault(tuple(features), predictions[order, shipment])
        assert 0 <= predictions[order, shipment] == estimate <= 60
        if split == "train":
            train[tuple(features)].append(delay)
        elif split == "test":
            test.append((tuple(features), delay))
    if len(test) >= 100:
        train_delays = sum(train.values(), [])
        baseline_mae = fmean(
            abs(delay - fmean(train.get(features, train_delays)))
            for features, delay in test
        )
        assert (
            fmean(abs(delay - estimates[features]) for features, delay in test)
            <= 1.05 * baseline_mae
        )


def test_delay_model_handles_high_cardinality_depot_feature(spark):
    order_shipments_df = spark.range(120_000).selectExpr(
        "int(id) AS ord_id",
        "int(id) AS ship_id",
        "string(pmod(hash(id, 1), 2000)) AS depot",
        "string(pmod(hash(id, 2), 3)) AS ship_mode",
        "string(pmod(hash(id, 3), 3)) AS order_priority",
        "DATE '2024-01-01' AS order_date",
        "order_date + pmod(hash(depot), 40) + pmod(hash(id, 4), 3) AS ship_date",
    )
    dimensions = {
        ORDERS.name: order_shipments_df.select(
            "ord_id", "order_date", "order_priority"
        ),
        SHIPMENTS.name: order_shipments_df.select(SHIPMENTS.column_names),
    }
    predictions_df = predict_delays(
        create_star_schema(order_shipments_df.select("ord_id", "ship_id"), **dimensions)
    )
    results = (
        predictions_df.join(order_shipments_df, ["ord_id", "ship_id"])
        .toArrow()
        .to_pandas()
    )
    train, test = (results[results["split"] == split] for split in ("train", "test"))
    depot_means = test.depot.map(train.groupby("depot").actual_days.mean())
    baseline_mae = (test.actual_days - depot_means).abs().mean()
    assert (test.actual_days - test.predicted_days).abs().mean() <= 1.05 * baseline_mae


@parametrize_queries("repeat_purchase_model", datasets=MODEL_DATASETS)
def test_repeat_purchase_auc_is_no_worse_than_recency_baseline(answer):
    expected = answer.sql("""SELECT cust_id, if(cust_id % 5 = 0, 'test', 'train'),
                  count(DISTINCT ord_id) FILTER (order_date < '2024-07-01') AS prior_orders,
                  DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01'),
                  bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
           FROM star_lines GROUP BY cust_id HAVING prior_orders > 0""")
    assert row_multiset(answer.table.drop_columns("probability")) == row_multiset(
        expected
    )
    customers = answer.table.to_pandas()
    train, test = (
        customers[customers["split"] == split] for split in ("train", "test")
    )
    assert customers.probability.between(0, 1).all()
    assert (
        train.empty or abs(train.probability.mean() - train.ordered_again.mean()) < 0.01
    )
    if len(test) >= 100:
        baseline_auc = area_under_curve(-test.days_since_last, test.ordered_again)
        assert (
            area_under_curve(test.probability, test.ordered_again)
            >= baseline_auc - 0.01
        )


def assert_segments_are_valid(table):
    customers = table.to_pandas().sort_values(["revenue", "cust_id"])
    if customers.empty:
        return
    log_features = np.log1p(
        customers[list(FEATURES)].astype(float).clip(lower=0).to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / np.maximum(
        log_features.std(axis=0), 1e-9
    )
    labels = customers.cluster_no.to_numpy()
    num_distinct = len(np.unique(log_features, axis=0))
    assert set(labels) == set(range(min(5, num_distinct)))
    assert len(np.unique(np.c_[log_features, labels], axis=0)) == num_distinct

    def compute_squared_distances(clusters):
        centroids = np.array(
            [scaled_features[clusters == cluster].mean(axis=0) for cluster in clusters]
        )
        all_distances = (
            (scaled_features[:, None] - np.unique(centroids, axis=0)) ** 2
        ).sum(axis=2)
        return ((scaled_features - centroids) ** 2).sum(axis=1), all_distances.min(
            axis=1
        )

    assigned_dist, nearest_dist = compute_squared_distances(labels)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.98
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(np.arange(len(labels)) * 5 // len(labels))[0].sum()
        + 1e-9
    )


@parametrize_queries("customer_clusters", datasets=MODEL_DATASETS)
def test_segments_are_no_worse_than_revenue_quintile_baseline(answer):
    expected = answer.sql(
        """SELECT cust_id, count(DISTINCT ord_id), count(DISTINCT prod_id),
                  coalesce(sum(sales_amount), 0)
           FROM star_lines GROUP BY cust_id"""
    )
    assert row_multiset(answer.table.drop_columns("cluster_no")) == row_multiset(
        expected
    )
    assert_segments_are_valid(answer.table)


def test_all_segments_are_used_when_most_customers_have_identical_features(spark):
    amounts = [5] * 40 + [1, 20, 300, 4000]
    facts_df = create_dataframe(
        spark, "cust_id int, sales_amount int", enumerate(amounts)
    )
    assert_segments_are_valid(segment_customers(create_star_schema(facts_df)).toArrow())


@parametrize_queries("product_recommendations", datasets=MODEL_DATASETS)
def test_recommendations_fill_top_k_with_unpurchased_products_and_beat_best_sellers(
    answer,
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommended = defaultdict(list)
    purchases_sql = "SELECT cust_id, prod_id, order_date FROM star_lines WHERE order_date IS NOT NULL"
    for customer, product, order_date in row_multiset(answer.sql(purchases_sql)):
        (train_purchases if order_date < date(2024, 7, 1) else test_purchases)[
            customer
        ].add(product)
    for customer, *entry in sorted(row_multiset(answer.table).elements()):
        recommended[customer].append(entry)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(recommended) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [product for product in best_sellers if product not in purchased]
        ranks, products, scores = (
            [entry[n] for entry in recommended[customer]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True)
        hits += len(test_purchases[customer].intersection(products))
        baseline_hits += len(test_purchases[customer].intersection(candidates[:10]))
    if len(train_purchases) >= 500:
        assert hits >= 1.5 * baseline_hits


def test_recommendations_use_all_purchases_and_rank_products_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "TILE_SIDE", 16)
    # All customers share the same top three products, so only their other purchases distinguish
    # the two preference groups.
    purchases, held_out = [], {}
    for customer in range(200):
        preferred_products = range(100 + customer % 2, 180, 2)
        held_out[customer] = preferred_products[customer // 2 % len(preferred_products)]
        purchases += [
            (customer, p)
            for p in [1, 2, 3] * 5 + [*preferred_products]
            if p != held_out[customer]
        ]
    star = create_star_schema(
        create_dataframe(spark, "cust_id int, prod_id int", purchases)
    )
    recommended_df = recommendations.recommend_products(
        star, date(2025, 1, 1), count=100
    )
    assert row_multiset(
        recommended_df.where("place = 1").select("cust_id", "prod_id")
    ) == row_multiset(held_out.items())
    assert recommended_df.count() == 200 * 41


@parametrize_queries("constraint_suggestions", datasets=MODEL_DATASETS)
def test_suggested_constraints_hold_for_nearly_all_rows(answer):
    rules = {(row["column_name"], row["kind"]): row["rule"] for row in answer.rows}
    for row in answer.rows:
        assert (
            row["kind"] == "default" or row["affected_rows"] <= 0.05 * row["row_count"]
        )
    if answer.folder.name == "sf0.01":
        assert rules["ship_mode", "value_list"].endswith(
            "IN ('air', 'courier', 'freight', 'road')"
        )
        assert rules["ship_mode", "default"] == "'road'"
        assert {
            ("discount", "range"),
            ("order_date", "range"),
            ("email", "pattern"),
        } <= set(rules)


def test_suggested_constraints_flag_injected_errors_when_used_as_checks(spark):
    labels = ("it's", "b\\")
    valid_rows = [
        (labels[n % 2], f"w{n}.x@y", n % 50, date(2024, 1, 1 + n % 28))
        for n in range(400)
    ]
    invalid_rows = [
        ("c", "no address", 10_000, date(1700, 1, 1)),
        (None, None, None, None),
    ]
    df = create_dataframe(
        spark,
        "label string, address string, n int, day date",
        valid_rows + invalid_rows,
    )
    suggestions = suggest_constraints({"t": df}).where("kind != 'default'").collect()
    kind_counts = Counter(row.kind for row in suggestions)
    assert kind_counts == {"not_null": 4, "range": 2, "value_list": 1, "pattern": 1}
    assert {row.affected_rows for row in suggestions} == {1}
    checks = [Check(row.rule, (row.column_name,), row.rule) for row in suggestions]
    assert row_multiset(
        find_check_violations(df, checks).drop("constraint_name")
    ) == row_multiset(invalid_rows * 4)


def test_constraints_are_suggested_for_long_lists_long_values_and_small_tables(spark):
    values = [(f"l{n % 21}", "n" * 101) for n in range(420)]
    df = create_dataframe(spark, "label string, note string", values)
    suggestions = suggest_constraints({"large": df, "small": df.limit(2)}).collect()
    rules = {(row.table_name, row.column_name, row.kind): row for row in suggestions}
    assert rules["large", "label", "value_list"].rule.count(",") == 20
    for table, expected_support in (("large", 420), ("small", 2)):
        assert rules[table, "note", "value_list"].supporting_rows == expected_support
        assert rules[table, "note", "default"].rule == repr("n" * 101)
    high_support_df = suggest_constraints(
        {"t": df.select("label")}, support=SupportThresholds(member=0.1)
    )
    assert row_multiset(high_support_df.select("kind")) == row_multiset(
        [["not_null"], ["pattern"]]
    )
