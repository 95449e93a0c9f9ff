"""The daily sales table that feeds the dashboards and the forecast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import completed
from tillhouse.functions.money import divide_money, money_sum
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

DAILY_SALES = TableSpec(
    "stg_daily_sales",
    """date date, total_orders bigint, total_revenue decimal(18,2), total_customers bigint,
    avg_order_value decimal(18,2), total_items_sold bigint""",
    sort_by=("date",),
    stamp="updated_at",
)


def daily_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild stg_daily_sales from raw rows: orders, customers, net revenue and units per day."""
    shop = Shop(spark, source_dir)
    daily_totals = summarise_days(shop.orders(), shop.items())
    return (warehouse or scratch_warehouse(spark)).rebuild(DAILY_SALES, daily_totals)


def summarise_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales metrics for each UTC date that has a completed order with line items."""
    sales = orders_with_units(orders, items)
    return sales.groupBy(F.col("order_day").alias("date")).agg(*sales_figures())


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the (`date`, `revenue`) time series used to train forecasts."""
    return summarise_days(orders, items).select(
        "date", F.col("total_revenue").alias("revenue")
    )


def orders_with_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return completed order rows that have items, with `units` summed over all their item rows."""
    units = items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return completed(orders).join(units, "order_id")


def sales_figures() -> list[Column]:
    """Return aggregates for `orders_with_units`. The mean is per row, not per distinct order."""
    return [
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("net").alias("total_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
        divide_money(F.sum("net"), F.count("*")).alias("avg_order_value"),
        F.sum("units").alias("total_items_sold"),
    ]
