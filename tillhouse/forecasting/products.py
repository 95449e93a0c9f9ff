"""Unit demand forecasts per product."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.forecasting.horizon import HORIZON_DAYS
from tillhouse.learning.habits import predict_totals
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop


def product_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_RUN_DATE - timedelta(days=HORIZON_DAYS),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast unit demand per product over `horizon` days from `as_of`, for inventory planning."""
    shop = Shop(spark, source_dir)
    return predict_units(
        current_lines(get_current_sales(shop.orders()), shop.items()), as_of, horizon
    )


def predict_units(lines: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Predict units with one global model, as most products' sales are too sparse to fit alone.

    The output also includes actual units sold, as far as they are known, and a baseline that
    extrapolates the product's mean daily sales.
    """
    purchases = lines.select("product_id", "order_day", F.col("quantity").alias("size"))
    return predict_totals(purchases, "product_id", as_of, horizon).select(
        "product_id",
        F.col("predicted_total").alias("predicted_quantity"),
        F.col("next_total").alias("actual_quantity"),
        (horizon * F.col("past_total") / F.col("tenure")).alias("baseline_quantity"),
    )
