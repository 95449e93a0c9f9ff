"""Backtesting of reorder points against historical demand, measuring stock and lost sales."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.money import ratio
from tillhouse.products.inventory import daily_demand, compute_safety_stock
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

REPLAY_DAYS = 90


def replenishment_backtest(
    spark: SparkSession,
    source_dir: str,
    start: date = DEFAULT_RUN_DATE - timedelta(days=REPLAY_DAYS),
    lead_days: int = 14,
    service_factor: float = 1.645,
) -> DataFrame:
    """Backtest each product's reorder point over 90 days, reporting lost units and mean stock."""
    shop = Shop(spark, source_dir)
    demand = checkpointed(
        daily_demand(current_lines(get_current_sales(shop.orders()), shop.items()))
    )
    target = F.greatest(F.ceil("reorder_point"), F.lit(0)).alias("target_stock")
    targets = compute_safety_stock(demand, start, lead_days, service_factor).select(
        "product_id", target
    )
    return simulate_inventory(targets, demand, start, lead_days)


def simulate_inventory(
    targets: DataFrame, demand: DataFrame, start: date, lead_days: int
) -> DataFrame:
    """Simulate a base-stock policy with lost sales, starting from `target_stock`.

    Sold units are reordered immediately, so stock on hand always equals the target minus the
    sales of the last `lead_days`. Only days with demand therefore need a simulation step.
    """
    day = F.datediff("order_day", F.lit(start)).alias("day")
    target = F.col("target_stock")
    demand_series = (
        demand.filter(day.between(0, REPLAY_DAYS - 1) & (F.col("units") > 0))
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct(day, "units"))).alias("days"))
    )

    def sum_by(days: Column, value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            days, F.lit(0).cast("bigint"), lambda acc, d: acc + value_fn(d)
        )

    def simulate_day(acc: Column, today: Column) -> Column:
        on_order = sum_by(
            F.filter(acc, lambda d: d.day > today.day - lead_days), lambda d: d.sold
        )
        sold_units = F.least(today.units, target - on_order)
        return F.array_append(acc, today.withField("sold", sold_units))

    empty_history = F.array().cast(
        "array<struct<day: int, units: bigint, sold: bigint>>"
    )
    sales_history = F.coalesce(
        F.aggregate("days", empty_history, simulate_day), empty_history
    )
    days = F.col("served")
    demand_units = sum_by(days, lambda d: d.units)
    sold_units = sum_by(days, lambda d: d.sold)
    on_order_unit_days = sum_by(
        days, lambda d: d.sold * F.least(F.lit(lead_days), REPLAY_DAYS - d.day)
    )
    return (
        targets.join(demand_series, "product_id", "left")
        .withColumn("served", sales_history)
        .select(
            "product_id",
            "target_stock",
            demand_units.alias("demand_units"),
            (demand_units - sold_units).alias("lost_units"),
            F.size(F.filter(days, lambda d: d.sold < d.units)).alias("stockout_days"),
            (target - on_order_unit_days / REPLAY_DAYS).alias("avg_stock"),
            ratio(sold_units, demand_units).alias("fill_rate"),
        )
    )
