"""Forecasts with a linear trend and day-of-week effects, simple enough to verify by hand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import get_raw_sales_lines
from tillhouse.forecasting.horizon import (
    HORIZON_DAYS,
    prediction_interval_columns,
    with_future_dates,
)
from tillhouse.functions.labels import or_unknown
from tillhouse.sales.daily import daily_revenue
from tillhouse.sources.shop import Shop

MIN_CATEGORY_DATES = 14


def demand_forecast_linear(
    spark: SparkSession, source_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue with a linear trend, weekday effects and an 80% prediction interval."""
    shop = Shop(spark, source_dir)
    return linear_forecast(daily_revenue(shop.orders(), shop.items()), [], horizon)


def demand_forecast_by_category(
    spark: SparkSession, source_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue per product category, each with its own trend and weekday effects."""
    shop = Shop(spark, source_dir)
    # Pre-aggregate to limit fan-out: lines join to every date among their order's versions.
    agg_exprs = (F.sum(name).alias(name) for name in ("quantity", "total_price"))
    subtotals = shop.items().groupBy("order_id", "category").agg(*agg_exprs)
    series = (
        get_raw_sales_lines(shop.orders(), subtotals, F.col("order_day").alias("date"))
        .groupBy(or_unknown("category"), "date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return linear_forecast(series, ["category"], horizon, MIN_CATEGORY_DATES)


def linear_forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON_DAYS,
    min_dates: int = 1,
) -> DataFrame:
    """Forecast each (`date`, `revenue`) series. Absent dates are treated as missing, not zero.

    Shifting the trend by a weekday's mean residual gives a parallel line through that weekday's
    centroid. The model thus needs only a few sums per weekday, so one aggregation fits all series.
    """
    epoch_day = F.unix_date("date")
    revenue = F.col("revenue").cast("double")
    weekday_revenues = (
        F.when(F.weekday("date") == weekday, revenue) for weekday in range(7)
    )
    models = (
        series.groupBy(*keys)
        .agg(
            F.count("*").alias("dates"),
            F.max("date").alias("last_date"),
            F.zeroifnull(F.regr_slope(revenue, epoch_day)).alias("slope"),
            _regression_stats(revenue, epoch_day).alias("overall"),
            F.array(*(_regression_stats(y, epoch_day) for y in weekday_revenues)).alias(
                "weekdays"
            ),
        )
        .filter(F.col("dates") >= min_dates)
    )

    slope = F.col("slope")
    residual_sum_of_squares = F.aggregate(
        F.array_compact("weekdays"),
        F.lit(0.0),
        lambda acc, stats: acc
        + stats["syy"]
        - 2 * slope * stats["sxy"]
        + slope**2 * stats["sxx"],
    )
    variance = F.greatest(residual_sum_of_squares, F.lit(0.0)) / F.col("dates")
    centroid = F.coalesce(F.col("weekdays")[F.weekday("forecast_date")], "overall")
    predicted = centroid["y"] + slope * (F.unix_date("forecast_date") - centroid["x"])
    return with_future_dates(models, horizon).select(
        *keys, "forecast_date", *prediction_interval_columns(predicted, variance)
    )


def _regression_stats(y: Column, x: Column) -> Column:
    """Return means and centred sums of squares and products over non-null `y`, or null if none."""
    stats = F.struct(
        F.regr_avgx(y, x).alias("x"),
        F.regr_avgy(y, x).alias("y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )
    return F.when(F.count(y) > 0, stats)
