"""Seasonal revenue forecasting, decomposition and backtesting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import completed
from tillhouse.forecasting.horizon import (
    HORIZON_DAYS,
    prediction_interval_columns,
    with_future_dates,
)
from tillhouse.forecasting.seasonal import (
    expected_variance,
    fit_piecewise_trend,
    fit_linear_trend,
    with_components,
)
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import ratio
from tillhouse.operators.calendar import fill_date_gaps
from tillhouse.sales.daily import DAILY_SALES, daily_revenue, daily_sales
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

MIN_COUNTRY_DATES = 28

DEMAND_FORECAST = TableSpec(
    "dwh_demand_forecast",
    """forecast_date date, predicted_revenue double, predicted_revenue_lower double,
    predicted_revenue_upper double""",
    sort_by=("forecast_date",),
    stamp="created_at",
)


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Rebuild daily sales, then dwh_demand_forecast (revenue with an 80% prediction interval)."""
    warehouse = warehouse or scratch_warehouse(spark)
    daily_sales(spark, source_dir, warehouse)
    return refresh_forecast(warehouse, horizon)


def refresh_forecast(warehouse: Warehouse, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Rebuild the forecast from the daily sales table; keep the existing one if that is empty."""
    table = warehouse.table(DEMAND_FORECAST)
    daily_sales_df = warehouse.table(DAILY_SALES).read()
    if daily_sales_df.isEmpty():
        log.warning("%s is empty; keeping the previous forecast", DAILY_SALES.name)
    else:
        history = daily_sales_df.withColumnRenamed("total_revenue", "revenue")
        table.replace(seasonal_forecast(history, horizon))
        log.info("saved %d rows to %s", table.read().count(), table.spec.name)
    return table.read()


def seasonal_forecast(history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast a single (`date`, `revenue`) series for `horizon` days after its last date."""
    future = with_future_dates(fit_piecewise_trend(history, []), horizon)
    prediction_cols = prediction_interval_columns(
        F.col("fitted"), expected_variance("forecast_date")
    )
    return with_components(future, "forecast_date").select(
        "forecast_date", *prediction_cols
    )


def demand_forecast_fourier(
    spark: SparkSession, source_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast revenue per shipping country with a linear trend and weekly/yearly seasonality."""
    country_col = "shipping_address_country"
    series = (
        completed(Shop(spark, source_dir).orders())
        .groupBy(or_unknown(country_col), F.col("order_day").alias("date"))
        .agg(F.sum("net").alias("revenue"))
    )
    future = with_future_dates(
        fit_linear_trend(series, [country_col], MIN_COUNTRY_DATES), horizon
    )
    prediction_cols = prediction_interval_columns(
        F.col("fitted"), F.col("noise_variance")
    )
    return with_components(future, "forecast_date").select(
        country_col, "forecast_date", *prediction_cols
    )


def forecast_components(
    spark: SparkSession, source_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Decompose actual and forecast daily revenue into trend, weekly, yearly and residual terms."""
    shop = Shop(spark, source_dir)
    return decompose(daily_revenue(shop.orders(), shop.items()), horizon)


def decompose(history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the components for each historical and forecast date.

    The four components sum to actual revenue on dates that have it. `trend_slope` is the trend's
    daily growth from that date onward; it changes at change points.
    """
    history = checkpointed(history.withColumn("series", F.lit("shop")))
    model = checkpointed(fit_piecewise_trend(history, ["series"]))
    future = with_future_dates(model, horizon).select("series", "forecast_date")
    past = fill_date_gaps(history, "date", "day").withColumn("series", F.lit("shop"))
    dates = past.unionByName(future.toDF("series", "date"), allowMissingColumns=True)

    day_offset = F.datediff("date", "last_date").cast("double")
    slope_deltas = F.zip_with(
        "bend_days",
        "bends",
        lambda t, delta: F.when(t <= day_offset, delta).otherwise(0),
    )
    return with_components(dates.join(model, "series"), "date").select(
        "date",
        (day_offset > 0).alias("is_forecast"),
        F.col("revenue").alias("actual_revenue"),
        F.col("fitted").alias("predicted_revenue"),
        "trend",
        "weekly",
        "yearly",
        (F.col("revenue") - F.col("fitted")).alias("remainder"),
        F.sqrt(expected_variance("date")).alias("expected_deviation"),
        F.aggregate(slope_deltas, F.col("slope"), lambda acc, delta: acc + delta).alias(
            "trend_slope"
        ),
        F.array_contains("bend_days", day_offset).alias("is_change_point"),
    )


def forecast_backtest(
    spark: SparkSession, source_dir: str, horizon: int = HORIZON_DAYS, origins: int = 3
) -> DataFrame:
    """Backtest the forecast on holdout periods against actual revenue and a naive mean baseline."""
    shop = Shop(spark, source_dir)
    results = checkpointed(
        backtest(daily_revenue(shop.orders(), shop.items()), horizon, origins)
    )
    for summary in sorted(summarise_backtest(results).collect()):
        log.info(
            "from %s: mean error %.2f, the baseline's %.2f, band coverage %.2f",
            *summary,
        )
    return results


def backtest(history: DataFrame, horizon: int, origins: int) -> DataFrame:
    """Run a rolling-origin backtest, stepping back from the last date one horizon at a time.

    Each model is trained only on data up to and including its origin date.
    """
    history = checkpointed(history)
    last_date = F.lit(history.agg(F.max("date")).first()[0]).cast("date")
    origin_dates = F.array(
        *(F.date_sub(last_date, horizon * n) for n in range(1, origins + 1))
    )
    folds = history.withColumn("origin_date", F.explode(origin_dates))
    days_ahead = F.datediff("date", "origin_date")

    train_df = folds.filter(days_ahead <= 0)
    baseline = ratio(F.sum("revenue"), F.count("*")).alias("baseline_revenue")
    models = fit_piecewise_trend(train_df, ["origin_date"])
    test_df = (
        folds.filter(days_ahead.between(1, horizon))
        .join(models, "origin_date")
        .join(train_df.groupBy("origin_date").agg(baseline), "origin_date")
    )
    return with_components(test_df, "date").select(
        "origin_date",
        F.col("date").alias("forecast_date"),
        F.col("revenue").alias("actual_revenue"),
        "baseline_revenue",
        *prediction_interval_columns(F.col("fitted"), expected_variance("date")),
    )


def summarise_backtest(results: DataFrame) -> DataFrame:
    """Compute model MAE, baseline MAE and prediction interval coverage per origin."""
    actual = F.col("actual_revenue")
    in_interval = actual.between(
        F.col("predicted_revenue_lower"), F.col("predicted_revenue_upper")
    )
    return results.groupBy("origin_date").agg(
        F.avg(F.abs(actual - F.col("predicted_revenue"))).alias("mean_error"),
        F.avg(F.abs(actual - F.col("baseline_revenue"))).alias("baseline_error"),
        F.avg(in_interval.cast("int")).alias("band_coverage"),
    )
