"""Forecast horizon and prediction interval helpers shared by all revenue forecasts."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 30
PREDICTION_INTERVAL_COVERAGE = 0.8


def with_future_dates(models: DataFrame, horizon: int) -> DataFrame:
    """Explode each model to one row per `forecast_date` in the `horizon` days after `last_date`."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    dates = F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))
    return models.withColumn("forecast_date", F.explode(dates))


def prediction_interval_columns(predicted: Column, variance: Column) -> list[Column]:
    """Return the prediction and its 80% interval bounds, assuming normal errors with `variance`."""
    margin = NormalDist().inv_cdf((1 + PREDICTION_INTERVAL_COVERAGE) / 2) * F.sqrt(
        variance
    )
    return [
        predicted.alias("predicted_revenue"),
        (predicted - margin).alias("predicted_revenue_lower"),
        (predicted + margin).alias("predicted_revenue_upper"),
    ]
