"""Multivariate anomaly scoring for orders.

The score is the order's surprisal, in nats, under a model fitted to all orders: a multivariate
normal distribution of the numeric features, plus hour and channel frequencies. Numeric features
are scored jointly, so a high amount is normal for a large basket but anomalous for a single item.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import aggregate_latest_loads
from tillhouse.functions.dates import utc_hour
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import discount_share
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

NUMERIC_FEATURES = (
    "amount",
    "discount",
    "basket_size",
    "units_per_line",
    "total_mismatch",
)
CATEGORICAL_FEATURES = {
    "hour": ["hour"],
    "channel": ["payment_method", "device_type", "traffic_source"],
}

# Added to every variance so that a near-constant feature doesn't dominate the score.
VARIANCE_FLOOR = 1e-3

# Floating-point summation order is nondeterministic. Rounding keeps the scores reproducible.
ROUNDING_DIGITS = 9


def order_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an anomaly score for each order from its amount, discount, basket, hour and channel."""
    shop = Shop(spark, source_dir)
    return score_orders(shop.orders(), shop.items())


def score_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the score and its components for each order's latest version, regardless of status.

    `main_reason` names the feature that contributes most to the score.
    """
    features = checkpointed(_build_order_features(orders, items))
    scored = features.withColumns(_score_numeric_features(features))
    for feature, columns in CATEGORICAL_FEATURES.items():
        scored = lookup_join(
            scored, _score_categorical_feature(features, feature, columns), columns
        )

    components = {
        name: F.col(f"{name}_score")
        for name in [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    }
    reasons = (
        F.struct(components[name].alias("part"), F.lit(name).alias("name"))
        for name in components
    )
    return scored.select(
        "order_id",
        "order_date",
        "status",
        "total_amount",
        sum(components.values()).alias("anomaly_score"),
        sum(components[name] for name in NUMERIC_FEATURES).alias("figures_score"),
        *(components[name] for name in CATEGORICAL_FEATURES),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def _build_order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    baskets = aggregate_latest_loads(
        items,
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("line_total"),
    )
    # asinh behaves like a log transform but also handles zero and negative values.
    amount = F.asinh("total_amount")
    return (
        get_latest_records(orders, "order_id")
        .join(baskets, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "status",
            "total_amount",
            amount.alias("amount"),
            discount_share().alias("discount"),
            F.log1p(F.zeroifnull("lines")).alias("basket_size"),
            F.asinh(F.zeroifnull(F.col("units") / F.col("lines"))).alias(
                "units_per_line"
            ),
            (amount - F.asinh(F.zeroifnull("line_total"))).alias("total_mismatch"),
            utc_hour("order_date").alias("hour"),
            *map(or_unknown, CATEGORICAL_FEATURES["channel"]),
        )
    )


def _score_numeric_features(orders: DataFrame) -> dict[str, Column]:
    """Return each feature's contribution to half the squared Mahalanobis distance from the mean."""
    pairs = combinations_with_replacement(sorted(NUMERIC_FEATURES), 2)
    moments = orders.agg(
        *(F.avg(name).alias(name) for name in NUMERIC_FEATURES),
        *(F.covar_pop(*pair).alias(" ".join(pair)) for pair in pairs),
    ).first()

    def get_moment(*names: str) -> float:
        return round(moments[" ".join(sorted(names))] or 0.0, ROUNDING_DIGITS)

    covariance = np.array(
        [[get_moment(a, b) for b in NUMERIC_FEATURES] for a in NUMERIC_FEATURES]
    )
    precision = np.linalg.inv(
        covariance + VARIANCE_FLOOR * np.eye(len(NUMERIC_FEATURES))
    )
    deviations = [F.col(name) - get_moment(name) for name in NUMERIC_FEATURES]
    return {
        f"{name}_score": deviation
        * sum(w * other for w, other in zip(weights, deviations, strict=True))
        / 2
        for name, deviation, weights in zip(
            NUMERIC_FEATURES, deviations, precision.tolist(), strict=True
        )
    }


def _score_categorical_feature(
    orders: DataFrame, feature: str, columns: Sequence[str]
) -> DataFrame:
    """Score each value as the log ratio of the most common value's count to its own."""
    counts = checkpointed(orders.groupBy(*columns).count())
    max_count = counts.agg(F.max("count")).first()[0]
    return counts.select(
        *columns, F.log(F.lit(max_count) / F.col("count")).alias(f"{feature}_score")
    )
