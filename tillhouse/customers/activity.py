"""Customer activity metrics: first purchases, purchase intervals and active customers over time.

Orders are first aggregated to one row per customer and day or month. This bounds each customer's
window partition by the date range, even for a reseller with millions of orders. Unpartitioned
windows run last, once the data is down to one row per day or month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.customers.segments import days_since
from tillhouse.facts import customer_sales
from tillhouse.functions.dates import months_apart
from tillhouse.functions.money import ratio
from tillhouse.operators.calendar import fill_date_gaps
from tillhouse.operators.versions import get_latest_records
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

TRAILING_DAYS = (1, 7, 30, 90)
QUICK_CONVERSION_DAYS = 30


def customer_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return compute_growth_accounting(customer_sales(Shop(spark, source_dir).orders()))


def compute_growth_accounting(sales: DataFrame) -> DataFrame:
    """Return customer counts per month from the first sale to the last, including empty months."""
    month_col = "activity_month"
    prev_month = F.lag(month_col).over(
        Window.partitionBy("customer_id").orderBy(month_col)
    )
    inactive_months = F.col("absence")
    monthly_counts = (
        sales.select("customer_id", F.trunc("order_day", "month").alias(month_col))
        .distinct()
        .withColumn("absence", months_apart(prev_month, month_col) - 1)
        .groupBy(month_col)
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(inactive_months.isNull()).alias("new_customers"),
            F.count_if(inactive_months == 0).alias("retained_customers"),
            F.count_if(inactive_months > 0).alias("reactivated_customers"),
        )
    )
    prev_active = F.lag("active_customers", 1, 0).over(Window.orderBy(month_col))
    series = fill_date_gaps(checkpointed(monthly_counts), month_col, "month").fillna(0)
    return series.withColumn(
        "lapsed_customers", prev_active - F.col("retained_customers")
    )


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact distinct buyer counts per date over trailing 1, 7, 30 and 90-day windows."""
    return count_trailing_buyers(customer_sales(Shop(spark, source_dir).orders()))


def count_trailing_buyers(
    sales: DataFrame, window_sizes: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute rolling distinct buyer counts without exploding orders into one row per window.

    Each purchase starts an active interval that ends when the window expires or the customer buys
    again. A customer's intervals never overlap, so the count is a running sum of starts minus ends.
    """
    next_order_day = F.lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    intervals = (
        sales.select("customer_id", "order_day")
        .distinct()
        .withColumn(
            "gap",
            F.least(F.datediff(next_order_day, "order_day"), F.lit(max(window_sizes))),
        )
        .groupBy("order_day", "gap")
        .count()
    )
    intervals = checkpointed(intervals)
    starts = intervals.groupBy(F.col("order_day").alias("date")).agg(
        F.sum("count").alias("started")
    )
    ends = (
        intervals.withColumn("length", F.explode(F.lit(list(window_sizes))))
        .groupBy(F.date_add("order_day", F.least("gap", "length")).alias("date"))
        .pivot("length", list(window_sizes))
        .sum("count")
    )
    series = fill_date_gaps(starts, "date", "day").join(ends, "date", "left").fillna(0)

    def count_active(window_size: int) -> Column:
        net_change = F.col("started") - F.col(str(window_size))
        return (
            F.sum(net_change)
            .over(Window.orderBy("date"))
            .alias(f"active_{window_size}d")
        )

    return series.select("date", *map(count_active, window_sizes))


def repeat_purchase_intervals(
    spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarise each repeat customer's purchase intervals and flag overdue customers."""
    return compute_purchase_gaps(
        customer_sales(Shop(spark, source_dir).orders()), run_date
    )


def compute_purchase_gaps(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute order gap statistics. A customer is overdue if recency exceeds their longest gap."""
    prev_order_day = F.lag("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    daily_orders = (
        sales.groupBy("customer_id", "order_day")
        .count()
        .withColumn("since_previous", F.datediff("order_day", prev_order_day))
    )
    # A day's first order gets the gap since the previous order day; the rest get a gap of 0.
    gaps = F.array(
        F.struct(
            F.col("since_previous").alias("gap"), F.lit(1).cast("bigint").alias("times")
        ),
        F.struct(F.lit(0).alias("gap"), (F.col("count") - 1).alias("times")),
    )
    recency = days_since(F.max("order_day"), run_date)
    return (
        daily_orders.select("customer_id", "order_day", F.inline(gaps))
        .filter(F.isnotnull("gap") & (F.col("times") > 0))
        .groupBy("customer_id")
        .agg(
            (F.sum("times") + 1).alias("total_orders"),
            ratio(F.sum("gap"), F.sum("times")).alias("mean_gap_days"),
            F.percentile("gap", 0.5, F.col("times")).alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            recency.alias("days_since_last_order"),
            (recency > F.max("gap")).alias("is_overdue"),
        )
    )


def signup_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the conversion rate and time to first purchase per registration month."""
    shop = Shop(spark, source_dir)
    return compute_conversion(shop.customers(), customer_sales(shop.orders()))


def compute_conversion(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute conversion metrics per signup cohort. Orders before registration count as 0 days.

    The exact median stores one counter per distinct number of days, not one per customer.
    """
    first_orders = sales.groupBy("customer_id").agg(
        F.min("order_day").alias("first_day")
    )
    days_since_signup = F.datediff("first_day", "registration_date")
    days_to_convert = F.when(days_since_signup < 0, 0).otherwise(days_since_signup)
    return (
        get_latest_records(customers, "customer_id")
        .filter(F.isnotnull("registration_date"))
        .join(first_orders, "customer_id", "left")
        .groupBy(F.trunc("registration_date", "month").alias("registration_month"))
        .agg(
            F.count("*").alias("registered"),
            F.count(days_to_convert).alias("converted"),
            F.count_if(days_to_convert <= QUICK_CONVERSION_DAYS).alias("converted_30d"),
            ratio(F.count(days_to_convert), F.count("*")).alias("conversion_rate"),
            F.median(days_to_convert).alias("median_wait_days"),
        )
    )
