"""Predicts an entity's future purchases from its purchase frequency and recency.

The entity may be a customer or a product. Its purchases have an `order_day` and a `size`, such
as an amount or a quantity. A snapshot holds point-in-time features computed only from purchases
before its `as_of` date, along with the outcomes that followed. Past snapshots are the training data.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import YOY_WEEKDAY_LAG_DAYS
from tillhouse.functions.money import ratio
from tillhouse.functions.numbers import deterministic_sum
from tillhouse.learning.regression import fit_poisson_regression
from tillhouse.sources.scratch import checkpointed

# Short- and long-term decay time constants: the days over which a purchase's weight falls to 1/e.
SHORT_MEMORY, LONG_MEMORY = 45, 180

# Pseudo-count that shrinks an entity's mean purchase size towards the global mean.
PRIOR_PURCHASES = 5


def get_training_dates(as_of: date, horizon: int) -> list[date]:
    """Return the latest snapshot date with known outcomes on `as_of`, and the same date last year."""
    lags = {horizon, max(horizon, YOY_WEEKDAY_LAG_DAYS)}
    return sorted(as_of - timedelta(days=days) for days in lags)


def build_snapshots(
    purchases: DataFrame, entity_key: str, dates: Iterable[date], horizon: int
) -> DataFrame:
    """Build one row per date and entity with an earlier purchase, in one pass over the purchases."""
    age_days = F.datediff("as_of", "order_day")
    is_past = age_days > 0
    in_horizon = age_days.between(1 - horizon, 0)

    def decayed_count(decay_days: int) -> Column:
        return deterministic_sum(F.when(is_past, F.exp(-age_days / decay_days)))

    snapshots = (
        purchases.withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
        .filter(is_past | in_horizon)
        .groupBy(entity_key, "as_of")
        .agg(
            F.min(F.when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            decayed_count(SHORT_MEMORY).alias("short_count"),
            decayed_count(LONG_MEMORY).alias("long_count"),
            F.count_if(is_past).alias("past_count"),
            F.sum(F.when(is_past, F.col("size"))).alias("past_total"),
            F.count_if(in_horizon).alias("next_count"),
            F.zeroifnull(F.sum(F.when(in_horizon, F.col("size")))).alias("next_total"),
        )
    )
    return checkpointed(snapshots.filter(F.col("past_count") > 0))


def build_purchase_features(as_of: date) -> list[Column]:
    """Build the snapshot features for a model that predicts from `as_of`.

    All features saturate as purchase counts grow, to avoid extrapolating for very active entities.
    """
    recency = F.col("recency")
    tenure = F.col("tenure")
    long_count = F.col("long_count")
    return [
        F.log(recency),
        F.log(tenure),
        recency / tenure,
        F.col("past_count") ** -0.5,
        1 / (1 + long_count),
        (F.col("short_count") + 0.1) / (long_count + 0.4),
        F.datediff(F.lit(as_of), "as_of") % YOY_WEEKDAY_LAG_DAYS == 0,
    ]


def predict_totals(
    purchases: DataFrame, entity_key: str, as_of: date, horizon: int
) -> DataFrame:
    """Return the `as_of` snapshots with `predicted_total`: expected count times smoothed mean size.

    Data from `as_of` onwards never leaks into the prediction; it only appears in `next_count` and
    `next_total`.
    """
    training_dates = get_training_dates(as_of, horizon)
    snapshots = build_snapshots(
        purchases, entity_key, [*training_dates, as_of], horizon
    )
    current = snapshots.filter(F.col("as_of") == as_of)

    # Smooth the recent purchase rate by adding one month of observation with no purchases.
    effective_days = LONG_MEMORY * (1 - F.exp(-(F.col("tenure") + 30) / LONG_MEMORY))
    exposure = horizon * (F.col("long_count") + 0.1) / effective_days
    train_df = snapshots.filter(F.col("as_of").isin(training_dates))
    expected_count = fit_poisson_regression(
        train_df, build_purchase_features(as_of), F.col("next_count"), exposure
    )

    global_mean_size = (
        current.agg(ratio(F.sum("past_total"), F.sum("past_count"))).first()[0] or 0.0
    )
    smoothed_size = (F.col("past_total") + PRIOR_PURCHASES * global_mean_size) / (
        F.col("past_count") + PRIOR_PURCHASES
    )
    return current.withColumn(
        "predicted_total", expected_count * F.greatest(smoothed_size, F.lit(0.0))
    )
