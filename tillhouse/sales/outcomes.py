"""Order outcome metrics derived from order version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import CANCELLED, COMPLETED, PROCESSING
from tillhouse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_month,
)
from tillhouse.functions.labels import or_unknown
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.shop import Shop

STATUSES = (COMPLETED, CANCELLED, PROCESSING)


def order_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise final statuses, cancellations and processing time by month and payment method."""
    return summarise_outcomes(Shop(spark, source_dir).orders())


def summarise_outcomes(orders: DataFrame) -> DataFrame:
    """Summarise each order's latest status. Orders cancelled after completion count as reversed."""
    status = F.col("status")
    return (
        get_latest_records(orders, "order_id")
        .join(_completion_times(orders), "order_id", "left")
        .groupBy(
            utc_month("order_date").alias("order_month"), or_unknown("payment_method")
        )
        .agg(
            F.count("*").alias("order_count"),
            *(F.count_if(status == name).alias(f"{name}_orders") for name in STATUSES),
            F.count_if(~status.isin(*STATUSES)).alias("other_orders"),
            (F.count_if(status == CANCELLED) / F.count("*")).alias("cancel_rate"),
            F.count_if((status == CANCELLED) & F.col("was_completed")).alias(
                "reversed_orders"
            ),
            F.avg("processing_hours").alias("avg_processing_hours"),
        )
    )


def _completion_times(orders: DataFrame) -> DataFrame:
    """Return hours from the first 'processing' row to completion for each order ever completed."""
    start_times = (
        orders.filter(F.col("status") == PROCESSING)
        .groupBy("order_id")
        .agg(F.min("created_at").alias("started_at"))
    )
    hours = micros_between("started_at", "created_at") / (
        MICROS_PER_SECOND * SECONDS_PER_HOUR
    )
    return (
        lookup_join(
            orders.filter(F.col("status") == COMPLETED),
            start_times,
            ["order_id"],
            "left",
        )
        .groupBy("order_id")
        .agg(F.min(F.when(hours > 0, hours)).alias("processing_hours"))
        .withColumn("was_completed", F.lit(True))
    )
