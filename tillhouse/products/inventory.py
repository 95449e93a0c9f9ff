"""Inventory planning metrics based on each product's current daily demand."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.moments import Moments, moment_sums
from tillhouse.operators.versions import get_latest_records
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop


def daily_demand(lines: DataFrame) -> DataFrame:
    """Return total `units` by product and `order_day`, so at most one row per product per day."""
    return lines.groupBy("product_id", "order_day").agg(
        F.sum("quantity").alias("units")
    )


def idle_products(
    spark: SparkSession,
    source_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    max_idle_days: int = 90,
) -> DataFrame:
    """Return active products with no recent sales, or none at all; the product mart omits them."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return find_idle_products(lines, shop.products(), run_date, max_idle_days)


def find_idle_products(
    lines: DataFrame, products: DataFrame, run_date: date, max_idle_days: int
) -> DataFrame:
    """Return active products that have not sold for more than `max_idle_days`.

    A product that never sold is idle from its launch date, and is included if that date is null.
    """
    sales_summary = (
        lines.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.max("order_day").alias("last_sale_date"), F.sum("quantity").alias("units")
        )
    )
    idle_days = F.datediff(F.lit(run_date), F.coalesce("last_sale_date", "launch_date"))
    return (
        get_latest_records(products, "product_id")
        .filter("is_active")
        .join(sales_summary, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days > max_idle_days))
        .select(
            "product_id",
            "category",
            "launch_date",
            "last_sale_date",
            idle_days.alias("idle_days"),
            F.zeroifnull("units").alias("units_sold"),
        )
    )


def safety_stock(
    spark: SparkSession,
    source_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lead_days: int = 14,
    service_factor: float = 1.645,
) -> DataFrame:
    """Compute each product's safety stock and reorder point.

    The default `service_factor` corresponds to a 95% cycle service level.
    """
    shop = Shop(spark, source_dir)
    demand = daily_demand(current_lines(get_current_sales(shop.orders()), shop.items()))
    return compute_safety_stock(demand, run_date, lead_days, service_factor)


def compute_safety_stock(
    demand: DataFrame, run_date: date, lead_days: int, service_factor: float
) -> DataFrame:
    """Compute safety stock using demand from a product's first order to the day before the run.

    Days without orders add to the day count but not to the sums, so no gap filling is needed.
    """
    demand_stats = (
        demand.filter(F.col("order_day") < run_date)
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("units") > 0).alias("demand_days"),
            F.datediff(F.lit(run_date), F.min("order_day")).alias("all_days"),
            *moment_sums(F.col("units")),
        )
    )
    moments = Moments(F.col("all_days"), F.col("value_sum"), F.col("square_sum"))
    buffer_stock = service_factor * moments.stddev() * math.sqrt(lead_days)
    return demand_stats.select(
        "product_id",
        "demand_days",
        moments.mean().alias("mean_daily"),
        moments.stddev().alias("stddev_daily"),
        buffer_stock.alias("safety_stock"),
        (lead_days * moments.mean() + buffer_stock).alias("reorder_point"),
    )


def product_demand_smoothing(
    spark: SparkSession, source_dir: str, smoothing: float = 0.1
) -> DataFrame:
    """Estimate the daily demand rate of intermittently sold products using Croston's method."""
    shop = Shop(spark, source_dir)
    demand = daily_demand(current_lines(get_current_sales(shop.orders()), shop.items()))
    return smooth_intermittent_demand(demand, smoothing)


def smooth_intermittent_demand(demand: DataFrame, smoothing: float) -> DataFrame:
    """Exponentially smooth demand sizes and intervals, initialising each with its first value.

    The recurrence is expanded into a weighted sum so that Spark can compute it as an aggregate.
    """
    product_window = Window.partitionBy("product_id").orderBy("order_day")
    step = F.row_number().over(product_window)
    remaining_steps = F.count("*").over(Window.partitionBy("product_id")) - step
    observations = demand.filter(F.col("units") > 0).withColumns(
        {
            "step": step,
            "gap": F.datediff("order_day", F.lag("order_day").over(product_window)),
            "decay": F.pow(F.lit(1 - smoothing), remaining_steps),
        }
    )

    def smooth_column(col_name: str, first_step: int) -> Column:
        weight = F.when(F.col("step") == first_step, 1.0).otherwise(smoothing)
        return F.sum(F.col(col_name) * weight * F.col("decay"))

    return (
        observations.groupBy("product_id")
        .agg(
            F.count("*").alias("demand_days"),
            smooth_column("units", 1).alias("smoothed_size"),
            smooth_column("gap", 2).alias("smoothed_gap"),
        )
        .filter(F.col("demand_days") >= 2)
        .withColumn("daily_rate", F.col("smoothed_size") / F.col("smoothed_gap"))
    )
