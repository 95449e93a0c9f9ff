"""Detect daily revenue unexplained by trend and seasonality, such as outages or duplicate loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.anomalies.zscores import Z_THRESHOLD
from tillhouse.forecasting.revenue import decompose
from tillhouse.functions.moments import z_score
from tillhouse.sales.daily import daily_revenue
from tillhouse.sources.shop import Shop

# Prevents rounding errors from producing large z-scores when the model fits exactly.
MIN_STDDEV = 0.01


def revenue_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Find days whose revenue is anomalous for their weekday and season."""
    shop = Shop(spark, source_dir)
    return detect_anomalous_days(daily_revenue(shop.orders(), shop.items()), threshold)


def detect_anomalous_days(
    history: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return dates with revenue more than `threshold` standard deviations from the seasonal fit.

    Missing dates within the history had no sales. They are excluded from model fitting but scored
    with a revenue of 0. Each day's standard deviation is scaled by the residuals of all other days
    (leave-one-out), so an outlier can't mask itself by inflating it.
    """
    actual = F.zeroifnull("actual_revenue")
    expected = F.col("predicted_revenue")
    squared_residual = F.try_divide("remainder", "expected_deviation") ** 2
    global_window = Window.partitionBy()
    leave_one_out_sum = F.greatest(
        F.sum(squared_residual).over(global_window) - F.zeroifnull(squared_residual),
        F.lit(0),
    )
    scale = F.sqrt(
        leave_one_out_sum
        / F.greatest(F.count(squared_residual).over(global_window) - 1, F.lit(1))
    )
    stddev = F.greatest(F.col("expected_deviation") * scale, F.lit(MIN_STDDEV))
    return (
        decompose(history)
        .filter(~F.col("is_forecast"))
        .select("date", actual, expected, z_score(actual, expected, stddev))
        .toDF("date", "actual_revenue", "expected_revenue", "z_score")
        .filter(F.abs("z_score") > threshold)
    )
