"""Z-score outlier detection within groups.

Statistics are aggregated first and joined back, so no group is ever sorted in one task.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import completed
from tillhouse.functions.dates import utc_date
from tillhouse.functions.moments import Moments, moment_sums, z_score
from tillhouse.functions.money import cents, divide_money
from tillhouse.functions.numbers import is_finite
from tillhouse.operators.calendar import broadcast_dates
from tillhouse.operators.joins import lookup_join
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

Z_THRESHOLD = 3.0

# Floating-point tolerance: a score this close to the threshold is treated as equal to it.
ROUNDING_MARGIN = 1e-9

ORDER_ANOMALIES = TableSpec(
    "dwh_order_anomalies",
    """order_id string, order_date timestamp, total_amount decimal(10,2),
    avg_amount_for_day decimal(18,2), stddev_amount_for_day double, z_score double""",
    sort_by=("order_date", "order_id"),
    stamp="detected_at",
)


def order_anomalies(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Rebuild dwh_order_anomalies: yesterday's completed orders with an outlier amount."""
    yesterday = run_date - timedelta(days=1)
    orders = Shop(spark, source_dir).orders_placed(yesterday, yesterday)
    outliers = detect_order_outliers(orders, threshold)
    return (warehouse or scratch_warehouse(spark)).rebuild(ORDER_ANOMALIES, outliers)


def order_anomalies_history(
    spark: SparkSession, source_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Backfill the daily anomaly check over the full order history."""
    return detect_order_outliers(Shop(spark, source_dir).orders(), threshold)


def detect_order_outliers(
    orders: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return completed orders whose total has an absolute z-score strictly above `threshold`.

    Scores are computed per UTC date, without deduplicating the input.
    """
    completed_orders = completed(orders)
    amount = cents("total_amount")
    moments = Moments.of_columns()
    daily_stats = (
        completed_orders.groupBy("order_day")
        .agg(*moment_sums(amount))
        .withColumns({"mean": moments.mean(), "stddev": moments.stddev()})
    )
    score = z_score(amount, F.col("mean"), F.col("stddev"))
    return (
        completed_orders.join(broadcast_dates(daily_stats), "order_day")
        .filter(moments.is_outlier(amount, score, threshold))
        .select(
            "order_id",
            "order_date",
            "total_amount",
            divide_money(moments.total / 100, moments.count).alias(
                "avg_amount_for_day"
            ),
            (F.col("stddev") / 100).alias("stddev_amount_for_day"),
            score.alias("z_score"),
        )
    )


def event_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Find events whose value is an outlier for their day and event type."""
    events = Shop(spark, source_dir).table("events").filter(F.isnotnull("ts"))
    dated_events = events.select(
        "event_id", utc_date("ts").alias("event_date"), "event_type", "value"
    )
    return detect_outliers(
        dated_events, ["event_date", "event_type"], "value", threshold
    )


def detect_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return per-group z-score outliers for any double column.

    Only finite values are considered. Null is treated as a valid group key.
    """
    finite_rows = df.filter(is_finite(value_col)).withColumn("_group", F.struct(*keys))
    has_variance = F.min(value_col) < F.max(value_col)
    group_stats = (
        finite_rows.groupBy(*keys)
        .agg(
            F.avg(value_col).alias("group_mean"),
            F.when(has_variance, F.stddev_pop(value_col))
            .otherwise(0.0)
            .alias("group_stddev"),
        )
        .select(F.struct(*keys).alias("_group"), "group_mean", "group_stddev")
    )
    score = z_score(F.col(value_col), F.col("group_mean"), F.col("group_stddev"))
    return (
        lookup_join(finite_rows, group_stats, ["_group"])
        .drop("_group")
        .withColumn("z_score", score)
        .filter(F.abs("z_score") > threshold + ROUNDING_MARGIN)
    )
