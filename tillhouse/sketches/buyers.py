"""Approximate distinct buyer counts from stored, mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cohorts.retention import RETENTION_MONTHS
from tillhouse.facts import completed, exclude_guests
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

# With k = 2^14, both HyperLogLog and theta sketches have a standard error of about 0.8%.
SKETCH_LG_K = 14

DAILY_BUYER_SKETCHES = TableSpec(
    "sketch_daily_buyers",
    "date date, buyers binary",
    sort_by=("date",),
    stamp="updated_at",
)
MONTHLY_BUYER_SKETCHES = TableSpec(
    "sketch_monthly_buyers",
    "month date, buyers binary",
    sort_by=("month",),
    stamp="updated_at",
)


def approx_active_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily buyer sketches and estimate distinct buyers per day, week, month and year."""
    sketches = build_daily_sketches(Shop(spark, source_dir).orders())
    stored = (warehouse or scratch_warehouse(spark)).rebuild(
        DAILY_BUYER_SKETCHES, sketches
    )
    return estimate_buyers_by_period(stored)


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the customers with a completed order row on each date."""
    by_day = exclude_guests(completed(orders)).groupBy(F.col("order_day").alias("date"))
    return by_day.agg(F.hll_sketch_agg(_buyer_hash(), SKETCH_LG_K).alias("buyers"))


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per period, counting repeat buyers once."""
    starts = {"day": F.col("date")} | {
        g: F.trunc("date", g) for g in ("week", "month", "year")
    }
    periods = F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "period_start"), "buyers"
        )
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"))
    )


def approx_retention_overlap(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly buyer sketches and estimate returning buyers in each of the next 12 months."""
    sketches = build_monthly_sketches(Shop(spark, source_dir).orders())
    stored = (warehouse or scratch_warehouse(spark)).rebuild(
        MONTHLY_BUYER_SKETCHES, sketches
    )
    return estimate_overlaps(stored)


def build_monthly_sketches(orders: DataFrame) -> DataFrame:
    """Build a theta sketch of each month's buyers. Unlike HyperLogLog, it supports intersection."""
    by_month = exclude_guests(completed(orders)).groupBy(
        F.trunc("order_day", "month").alias("month")
    )
    return by_month.agg(F.theta_sketch_agg(_buyer_hash(), SKETCH_LG_K).alias("buyers"))


def estimate_overlaps(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate buyer overlap for each (base month, later month) pair where both have buyers."""
    month_pairs = (
        monthly_sketches.toDF("base_month", "base_buyers")
        .withColumn("offset", F.explode(F.sequence(F.lit(1), F.lit(RETENTION_MONTHS))))
        .withColumn("later_month", F.add_months("base_month", "offset"))
    )
    base_count = F.theta_sketch_estimate("base_buyers")
    overlap_count = F.theta_sketch_estimate(
        F.theta_intersection("base_buyers", "later_buyers")
    )
    return month_pairs.join(
        monthly_sketches.toDF("later_month", "later_buyers"), "later_month"
    ).select(
        "base_month",
        "later_month",
        base_count.alias("approx_base_customers"),
        F.least(overlap_count, base_count).alias("approx_shared_customers"),
    )


def _buyer_hash() -> Column:
    """Hash the customer ID, because sketches ignore empty strings, which are valid IDs here."""
    return F.xxhash64("customer_id")
