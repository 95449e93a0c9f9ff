"""Order load quality: revenue inflation from duplicate loads, and late-arriving orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import completed, get_current_sales
from tillhouse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_date,
)
from tillhouse.functions.money import MONEY_TYPE, money_sum, ratio
from tillhouse.operators.running import running_totals
from tillhouse.operators.versions import get_earliest_records
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def reload_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much raw revenue exceeds deduplicated revenue per month."""
    return compare_loaded_with_current(Shop(spark, source_dir).orders())


def compare_loaded_with_current(orders: DataFrame) -> DataFrame:
    """Compare monthly order counts and revenue before and after deduplication.

    Each row is assigned to the month of its own order date, which an amendment may change.
    """

    def aggregate_by_month(df: DataFrame, count_col: str, sum_col: str) -> DataFrame:
        month = F.trunc("order_day", "month").alias("order_month")
        return df.groupBy(month).agg(
            F.count("*").alias(count_col), money_sum("net").alias(sum_col)
        )

    raw_totals = aggregate_by_month(completed(orders), "stored_rows", "stored_revenue")
    current_totals = aggregate_by_month(
        get_current_sales(orders), "current_orders", "current_revenue"
    )
    excess = (F.col("stored_revenue") - F.col("current_revenue")).cast(MONEY_TYPE)
    share = ratio(excess, F.col("current_revenue"))
    return (
        raw_totals.join(current_totals, "order_month", "left")
        .fillna(0)
        .withColumns({"excess_revenue": excess, "excess_share": share})
    )


def load_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report first-load latency per order date and how many orders miss the next daily run."""
    return measure_delays(Shop(spark, source_dir).orders())


def measure_delays(orders: DataFrame) -> DataFrame:
    """Compute daily load delay statistics.

    Delays are rounded down to whole seconds. Percentiles are exact, using the nearest-rank method.
    """
    day = utc_date("order_date")
    delay = F.col("delay")
    order_count = F.col("orders")
    delay_seconds = F.floor(
        micros_between("order_date", "created_at") / MICROS_PER_SECOND
    )
    delay_histogram = (
        get_earliest_records(orders, "order_id")
        .groupBy(day.alias("date"), delay_seconds.alias("delay"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(utc_date("created_at") > day).alias("missed"),
        )
    )

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, order_count).otherwise(0))

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("before_orders") + order_count) * 100 >= F.col(
            "all_orders"
        ) * percent
        return F.min(F.when(reaches_rank, delay))

    return (
        running_totals(checkpointed(delay_histogram), ["date"], delay, ["orders"])
        .groupBy("date")
        .agg(
            F.sum(order_count).alias("order_count"),
            count_orders_if(delay < 0).alias("early_orders"),
            count_orders_if(delay > LATE_AFTER_SECONDS).alias("late_orders"),
            F.sum("missed").alias("missed_run_orders"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
