"""Test ML models for holdout accuracy, data leakage and determinism."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.comparison import (
    as_dicts,
    assert_same_rows,
    run_duckdb_query,
    values,
)
from tests.support.runs import run_jobs_concurrently
from tests.support.shops import line, money, make_order
from tillhouse.anomalies.scores import order_anomaly_scores
from tillhouse.definitions import with_shared_ctes
from tillhouse.facts import customer_sales
from tillhouse.forecasting.products import product_demand_forecast
from tillhouse.functions.dates import midnight
from tillhouse.learning import recommendations as advice
from tillhouse.learning.cancellations import cancellation_risk, score_cancellations
from tillhouse.learning.clusters import (
    RFM_FEATURES,
    cluster_customers,
    customer_clusters,
)
from tillhouse.learning.customers import (
    churn_probability,
    customer_value_prediction,
    predict_churn,
    predict_spend,
)
from tillhouse.sources.shop import Shop

MODEL_JOBS = (
    advice.product_recommendations,
    product_demand_forecast,
    churn_probability,
    customer_value_prediction,
    customer_clusters,
    cancellation_risk,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = run_jobs_concurrently(
        spark, {job.__name__: job for job in MODEL_JOBS}, folder
    )
    return lambda job: futures[job.__name__].result().to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    mean_rank = scores.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_churn_model_meets_auc_and_calibration_thresholds(result, folder):
    churn = result(churn_probability)
    reference_sql = """
        SELECT customer_id, CASE WHEN min(order_day) < '2025-10-03'
            THEN max(order_day) < '2025-10-03' END AS holdout_churned
        FROM customer_sales WHERE order_day < '2026-01-01' GROUP BY 1"""
    actual_rows = churn[["customer_id", "holdout_churned"]].to_dict("records")
    assert_same_rows(
        actual_rows, run_duckdb_query(with_shared_ctes(reference_sql), folder)
    )
    assert churn.churn_probability.between(0, 1).all()

    holdout = churn.dropna()
    assert roc_auc(holdout.holdout_probability, holdout.holdout_churned) >= 0.8
    assert (
        abs(holdout.holdout_probability.mean() - holdout.holdout_churned.mean()) <= 0.1
    )


def test_spend_prediction_outperforms_mean_baseline(result, folder):
    spend = result(customer_value_prediction)
    reference_sql = """
        SELECT customer_id, sum(net) FILTER (order_day < '2025-10-03') AS past_spend,
            coalesce(sum(net) FILTER (order_day >= '2025-10-03'), 0) AS actual_spend
        FROM customer_sales WHERE order_day < '2026-01-01'
        GROUP BY 1 HAVING past_spend IS NOT NULL"""
    actual_rows = spend.drop(columns="predicted_spend").to_dict("records")
    assert_same_rows(
        actual_rows, run_duckdb_query(with_shared_ctes(reference_sql), folder)
    )

    predicted = spend.predicted_spend
    actual = spend.actual_spend.astype(float)
    assert predicted.min() >= 0
    assert predicted.rank().corr(actual.rank()) >= 0.5
    assert (predicted - actual).abs().mean() <= 0.8 * (
        actual.mean() - actual
    ).abs().mean()


def test_product_demand_forecast_outperforms_daily_rate_baseline(result, folder):
    forecast = result(product_demand_forecast)
    reference_sql = """
        SELECT product_id,
            coalesce(sum(quantity) FILTER (order_day >= '2025-12-02'), 0) AS actual_quantity,
            30 * (sum(quantity) - actual_quantity) / (DATE '2025-12-02' - min(order_day))
                AS baseline_quantity
        FROM current_lines WHERE order_day < '2026-01-01'
        GROUP BY 1 HAVING min(order_day) < '2025-12-02'"""
    actual_rows = forecast.drop(columns="predicted_quantity").to_dict("records")
    assert_same_rows(
        actual_rows, run_duckdb_query(with_shared_ctes(reference_sql), folder)
    )

    predictions = forecast[["predicted_quantity", "baseline_quantity"]]
    errors = predictions.sub(forecast.actual_quantity, axis=0).abs().sum()
    assert forecast.predicted_quantity.min() >= 0
    assert errors.predicted_quantity <= 0.95 * errors.baseline_quantity


def test_cancellation_model_meets_auc_and_calibration_thresholds(result, folder):
    risk = result(cancellation_risk)
    reference_sql = """
        SELECT order_id, CASE n.status WHEN 'cancelled' THEN true WHEN 'completed' THEN false END
            AS was_cancelled
        FROM first_orders f JOIN newest_orders n USING (order_id)
        WHERE f.order_day >= '2025-10-01'"""
    actual_rows = risk.drop(columns="cancel_probability").to_dict("records")
    assert_same_rows(
        actual_rows, run_duckdb_query(with_shared_ctes(reference_sql), folder)
    )
    assert risk.cancel_probability.between(0, 1).all()

    labelled = risk.dropna()
    assert roc_auc(labelled.cancel_probability, labelled.was_cancelled) >= 0.63
    assert (
        abs(labelled.cancel_probability.mean() - labelled.was_cancelled.mean()) <= 0.04
    )


def test_clusters_converge_with_low_inertia(result):
    customers = result(customer_clusters)
    log_features = np.log1p(customers[list(RFM_FEATURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spent.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.98
    assert (
        squared_distances[customers.index, customers.cluster_id].sum()
        <= 0.3 * scaled_features.size
    )


def test_recommendation_hit_rate_is_competitive_with_popularity_baseline(
    result, folder
):
    query = """
        SELECT customer_id, product_id, min(order_day) < '2025-10-01' AS is_early
        FROM current_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2"""
    purchases = (
        run_duckdb_query(with_shared_ctes(query), folder)
        .to_pandas()
        .sort_values("product_id")
    )
    train = purchases[purchases.is_early].groupby("customer_id").product_id.agg(set)
    holdout = purchases[~purchases.is_early].groupby("customer_id").product_id.agg(set)
    best_sellers = (
        purchases[purchases.is_early].product_id.value_counts().index.tolist()
    )
    recommended = (
        result(advice.product_recommendations)
        .groupby("customer_id")
        .product_id.agg(set)
    )
    assert all(
        len(recommended[customer] - seen) == 10 for customer, seen in train.items()
    )

    def count_hits(recs: pd.Series) -> int:
        return sum(
            bool(holdout.get(customer, set()) & set(top_k))
            for customer, top_k in recs.items()
        )

    baseline = train.map(
        lambda seen: [p for p in best_sellers[: len(seen) + 10] if p not in seen][:10]
    )
    assert count_hits(recommended) > count_hits(baseline) * (
        1 if len(recommended) > 5_000 else 0.7
    )


@pytest.mark.parametrize("bulk_sizes", [(), (6, 20, 45, 68)])
def test_recommendations_match_brute_force_top_k(spark, bulk_sizes):
    rng, catalog = Random(6), [f"p{i}" for i in range(70)]
    baskets = [
        (f"c{rng.randrange(25)}", rng.sample(catalog[:40], 3)) for _ in range(120)
    ]
    # Two customers bought most or all of the catalog, so low-ranked candidates must be searched.
    baskets += [("reseller", catalog[start : start + 5]) for start in range(0, 65, 5)]
    baskets += [("collector", catalog[start : start + 4]) for start in range(0, 70, 4)]
    if bulk_sizes:
        kit = [f"kit{i}" for i in range(14)]
        baskets += [(f"bulk{size}", rng.sample(catalog, size)) for size in bulk_sizes]
        baskets += [("fitter", [*kit, "p69"])] * 8 + [("new", ["p69"])]
        catalog += kit
    pair_counts = Counter(
        pair for _, items in baskets for pair in permutations(items, 2)
    )
    co_purchases = defaultdict(Counter)
    purchases_by_customer = defaultdict(Counter)
    for (product, related_product), count in pair_counts.items():
        co_purchases[product][related_product] = count
    for customer, items in baskets:
        purchases_by_customer[customer].update(items)
    buyer_counts = Counter(
        product for purchases in purchases_by_customer.values() for product in purchases
    )

    def score_candidate(purchases: Counter, candidate: str) -> float:
        scores = [
            advice.POPULARITY_WEIGHT * buyer_counts[candidate] / buyer_counts.total()
        ]
        for product, purchase_count in purchases.items():
            related_counts = co_purchases[product]
            strength = related_counts[candidate] / (
                related_counts.total() + advice.CO_PURCHASE_PRIOR
            )
            scores.append(strength * purchase_count / purchases.total())
        return max(scores)

    rows = [
        (n, customer, p) for n, (customer, items) in enumerate(baskets) for p in items
    ]
    items_df = spark.createDataFrame(
        rows, "order_id int, customer_id string, product_id string"
    )
    recs = advice.recommend(items_df).toArrow().to_pandas().sort_values("place")
    for customer, purchases in purchases_by_customer.items():
        customer_recs = recs[recs.customer_id == customer]
        expected = sorted(
            (score_candidate(purchases, p) for p in catalog if p not in purchases),
            reverse=True,
        )[:10]
        assert list(customer_recs.score) == pytest.approx(expected, abs=1e-5)
        assert [
            score_candidate(purchases, p) for p in customer_recs.product_id
        ] == pytest.approx(expected, abs=1e-5)


def test_full_catalog_orders_avoid_quadratic_association_rule_count(spark):
    num_products = 25_000
    items_df = spark.range(2 * num_products).select(
        (F.col("id") % 2).alias("order_id"),
        (F.col("id") % 2).cast("string").alias("customer_id"),
        F.expr("cast(id div 2 AS string)").alias("product_id"),
    )
    items_df = items_df.union(spark.createDataFrame([(2, "new", "7")], items_df.schema))
    bundles_df = advice.find_product_bundles(items_df)
    assert Counter(values(bundles_df, "bundle")) == {"0": num_products - 1, "7": 1}
    strength = 2 / (2 * (num_products - 1) + advice.CO_PURCHASE_PRIOR)
    rules = values(
        advice.build_association_rules(items_df, bundles_df),
        "product_id",
        "companion",
        "strength",
    )
    assert rules == [("0", "7", strength), ("7", "0", strength)]

    recs = values(advice.recommend(items_df), "customer_id", "product_id", "score")
    assert recs == [
        ("new", p, strength) for p in sorted(map(str, range(num_products)))[:10]
    ]


def test_weak_association_rules_are_pruned_before_ranking(spark, monkeypatch):
    # Synthetic orders: each repeat customer bought 30 products from a large assortment, whose rules
    # are weak but outscore popularity, and one product from a kit, whose rules fill the top 10.
    assortment = [f"p{n:03d}" for n in range(120)]
    kit = [f"kit{n:02d}" for n in range(24)]
    rng = Random(8)
    repeat_customers = ["regular0", "regular1"]
    baskets = [("wholesaler", assortment)] * 2 + [("fitter", kit)] * 3
    baskets += [("wholesaler", [product]) for product in [*assortment, *kit]]
    baskets += [
        (c, [p])
        for c in repeat_customers
        for p in [kit[0], *rng.sample(assortment, 30)]
    ]
    baskets += [("collector", [f"rare{n}"]) for n in range(8_000)]
    rows = [
        (n, customer, p) for n, (customer, items) in enumerate(baskets) for p in items
    ]
    items_df = spark.createDataFrame(
        rows, "order_id int, customer_id string, product_id string"
    )
    is_repeat_customer = F.col("customer_id").isin(repeat_customers)
    ranking_inputs = []
    original_fn = advice.top_per_group

    def spy_top_per_group(candidates_df, *args):
        ranking_inputs.append(candidates_df)
        return original_fn(candidates_df, *args)

    monkeypatch.setattr(advice, "top_per_group", spy_top_per_group)
    recs = advice.recommend(items_df).where(is_repeat_customer).toArrow()
    assert set(values(recs, "product_id")) < set(kit)
    expected_score = 3 / (3 * 23 + advice.CO_PURCHASE_PRIOR) / 31
    assert values(recs, "score") == pytest.approx([expected_score] * 20)
    assert ranking_inputs[-1].where(is_repeat_customer).count() <= len(
        repeat_customers
    ) * len(kit)


def test_rare_high_risk_payment_method_increases_cancellation_probability(spark, shop):
    def make_labelled_order(index, method, is_cancelled):
        status = "cancelled" if is_cancelled else "completed"
        return make_order(
            f"{method}{index}", "2025-01-01", status=status, payment_method=method
        )

    card_orders = [make_labelled_order(i, "card", i % 10 == 0) for i in range(8_000)]
    voucher_orders = [make_labelled_order(i, "voucher", i % 10 > 0) for i in range(20)]
    orders_to_score = [
        make_order(method, payment_method=method)
        for method in ("card", "unseen", "voucher")
    ]
    shop.land("raw_orders", card_orders + voucher_orders + orders_to_score)
    risk = dict(
        values(cancellation_risk(spark, shop.path), "order_id", "cancel_probability")
    )
    assert risk["card"] == pytest.approx(0.1, abs=0.01)
    assert risk["card"] < risk["unseen"] < 0.7 < risk["voucher"]


@pytest.mark.parametrize("points", [1, 5, 6])
def test_identical_customers_share_a_cluster_and_no_cluster_is_empty(
    spark, shop, points
):
    totals = [10, 10.01, 10.02, 10.03, 5_000, 90_000][:points] * 3
    rows = [
        make_order(str(n), total=total, customer_id=str(n))
        for n, total in enumerate(totals)
    ]
    shop.land("raw_orders", rows)
    assignments = set(
        values(customer_clusters(spark, shop.path), "total_spent", "cluster_id")
    )
    assert len(assignments) == points
    assert {cluster for _, cluster in assignments} == set(range(min(points, 5)))


def test_predictions_are_independent_of_future_orders_and_partitioning(spark, data_dir):
    sales_df = customer_sales(Shop(spark, str(data_dir / "sf0.01")).orders())
    as_of = date(2025, 10, 3)
    run_date = date(2026, 1, 1)
    pre_cutoff_df = sales_df.where(F.col("order_day") < as_of).repartition(5)

    def collect_predictions(df):
        churn_df = predict_churn(df, run_date).dropna()
        spend_df = predict_spend(df, as_of)
        return values(churn_df, "holdout_probability"), values(
            spend_df, "predicted_spend"
        )

    assert collect_predictions(pre_cutoff_df) == collect_predictions(sales_df)
    cluster_dfs = [
        cluster_customers(df, run_date) for df in (sales_df, sales_df.repartition(7))
    ]
    assert_same_rows(*cluster_dfs)


def test_cancellation_risk_does_not_leak_labels_of_scored_orders(spark, data_dir):
    orders_df = Shop(spark, str(data_dir / "sf0.01")).orders()
    cutoff_date = date(2025, 10, 1)
    is_recent = F.col("order_date") >= midnight(date(2025, 11, 15))
    overridden_status = F.when(is_recent, "cancelled").otherwise(F.col("status"))
    scores = [
        values(score_cancellations(df, cutoff_date), "order_id", "cancel_probability")
        for df in (orders_df, orders_df.withColumn("status", overridden_status))
    ]
    assert scores[0] == scores[1]


def test_detects_anomalous_orders_with_normal_amounts(spark, shop):
    rng = Random(7)
    baskets = {
        str(n): [rng.randint(15, 25) for _ in range(n % 4 + 1)] for n in range(600)
    }
    anomalous_orders = {
        "discount": make_order("discount", total=40, discount_amount=money(38)),
        "hour": make_order("hour", "2025-12-31 03:00", total=40),
        "channel": make_order("channel", total=40, payment_method="shells"),
        "total_mismatch": make_order("total_mismatch", total=80),
    }
    normal_orders = [
        make_order(order_id, total=sum(prices)) for order_id, prices in baskets.items()
    ]
    baskets |= dict.fromkeys(anomalous_orders, [20, 20])
    shop.land("raw_orders", [*normal_orders, *anomalous_orders.values()])
    shop.land(
        "raw_order_items",
        [line(o, price=price) for o in baskets for price in baskets[o]],
    )

    scores_df = order_anomaly_scores(spark, shop.path)
    top_rows = as_dicts(
        scores_df.orderBy(F.desc("anomaly_score")).limit(len(anomalous_orders))
    )
    assert {row["order_id"]: row["main_reason"] for row in top_rows} == {
        name: name for name in anomalous_orders
    }
