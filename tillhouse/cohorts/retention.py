"""Cohorts group customers by the month of their first completed order.

Every job here first reduces orders to one row per customer and month, so each customer's window
partition holds only a few dozen rows regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts import completed, customer_sales, exclude_guests
from tillhouse.functions.dates import months_apart
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import MONEY_TYPE, divide_money, money_sum
from tillhouse.operators.versions import top_per_group
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

RETENTION_MONTHS = 12

COHORT_RETENTION = TableSpec(
    "cohort_retention",
    """cohort_month date, month_number int, customers_count bigint, retention_rate double,
    avg_revenue_per_user decimal(18,2)""",
    sort_by=("cohort_month", "month_number"),
    stamp="updated_at",
)


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild cohort_retention: each cohort's monthly retention over the next twelve months.

    The table leaves revenue per user at 0; `cohort_revenue` computes it.
    """
    retention = compute_cohort_retention(Shop(spark, source_dir).orders())
    result = retention.withColumn("avg_revenue_per_user", F.lit(0).cast(MONEY_TYPE))
    return (warehouse or scratch_warehouse(spark)).rebuild(COHORT_RETENTION, result)


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the retention matrix: one row per cohort, one column per month since first purchase."""
    return pivot_retention(compute_cohort_retention(Shop(spark, source_dir).orders()))


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cohort revenue per active customer and cumulative revenue per acquired customer."""
    return compute_cohort_revenue(Shop(spark, source_dir).orders())


def retention_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cohort retention by the traffic source of each customer's first order."""
    return compute_retention_by_source(customer_sales(Shop(spark, source_dir).orders()))


def compute_cohort_retention(
    orders: DataFrame, followed: int = RETENTION_MONTHS
) -> DataFrame:
    """Count active customers per cohort and month number, without deduplicating orders.

    Months with no active customers are omitted.
    """
    return _aggregate_cohorts(_aggregate_customer_months(orders), [], followed=followed)


def pivot_retention(retention: DataFrame) -> DataFrame:
    """Pivot retention rates into columns m0 to m12, with null for months without activity."""
    rates = (
        F.max(F.when(F.col("month_number") == month, F.col("retention_rate"))).alias(
            f"m{month}"
        )
        for month in range(RETENTION_MONTHS + 1)
    )
    return retention.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"), *rates
    )


def compute_cohort_revenue(orders: DataFrame) -> DataFrame:
    """Compute net revenue per cohort and month number, without deduplicating orders."""
    cohort_stats = _aggregate_cohorts(
        _aggregate_customer_months(orders), [], money_sum("net").alias("total_revenue")
    )
    cumulative_revenue = F.sum("total_revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_number")
    )
    return cohort_stats.select(
        "cohort_month",
        "month_number",
        "customers_count",
        "total_revenue",
        divide_money(F.col("total_revenue"), F.col("customers_count")).alias(
            "avg_revenue_per_user"
        ),
        divide_money(cumulative_revenue, F.col("cohort_size")).alias(
            "cumulative_revenue_per_customer"
        ),
    )


def compute_retention_by_source(sales: DataFrame) -> DataFrame:
    """Compute retention by first traffic source, breaking timestamp ties by lowest order ID."""
    sales_with_month = sales.withColumn("month", F.trunc("order_day", "month"))
    customer_months = top_per_group(
        sales_with_month, ["customer_id", "month"], ["order_date", "order_id"], 1
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    first_source = F.first(or_unknown("traffic_source")).over(customer_window)
    retention = _aggregate_cohorts(
        customer_months.withColumn("first_source", first_source), ["first_source"]
    )
    return retention.drop("cohort_size")


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    return (
        exclude_guests(completed(orders))
        .groupBy("customer_id", F.trunc("order_day", "month").alias("month"))
        .agg(F.sum("net").alias("net"))
    )


def _aggregate_cohorts(
    customer_months: DataFrame,
    dimensions: Sequence[str],
    *aggregates: Column,
    followed: int = RETENTION_MONTHS,
) -> DataFrame:
    """Aggregate customer-month rows to one row per cohort and month number."""
    cohort_keys = [*dimensions, "cohort_month"]
    cohort_stats = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("month_number", months_apart("cohort_month", "month"))
        .filter(F.col("month_number") <= followed)
        .groupBy(*cohort_keys, "month_number")
        .agg(F.count("*").alias("customers_count"), *aggregates)
    )
    # Every customer is active in month 0, so the maximum monthly count is the cohort size.
    cohort_size = F.max("customers_count").over(Window.partitionBy(*cohort_keys))
    retention_percent = (F.col("customers_count") * 100).cast("decimal(18,0)") / F.col(
        "cohort_size"
    )
    return cohort_stats.withColumn("cohort_size", cohort_size).withColumn(
        "retention_rate", F.round(retention_percent, 2).cast("double")
    )
