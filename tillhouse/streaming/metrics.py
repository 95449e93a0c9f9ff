"""Hourly metrics in long format: one row per window start, metric name and dimension."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start, utc_date
from tillhouse.functions.money import net_amount
from tillhouse.functions.numbers import is_finite
from tillhouse.operators.joins import matching
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import Partitioning, TableSpec, by_month
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    get_earliest_order_records,
    run_stream,
)

WATERMARK_DELAY = "1 hour"

EVENT_METRICS = TableSpec(
    "realtime_metrics",
    "timestamp timestamp, metric_name string, metric_value double, dimension string",
    sort_by=("timestamp", "metric_name"),
    partition=Partitioning(
        "date", "date", lambda: utc_date("timestamp"), many_small=True
    ),
    appended=True,
)
ORDER_METRICS = replace(EVENT_METRICS, name="realtime_order_metrics", appended=False)

PLACED_ORDERS = TableSpec(
    "stg_placed_orders",
    "timestamp timestamp, dimension string, order_id string, customer_id string, net decimal(11,2)",
    sort_by=("timestamp",),
    partition=by_month("order_month", "timestamp"),
    appended=True,
)


def realtime_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream the event count and value sum per hour and event type into realtime_metrics."""
    warehouse = warehouse or scratch_warehouse(spark)
    metrics_table = warehouse.table(EVENT_METRICS)
    hourly_metrics = aggregate_hourly_events(
        Shop(spark, source_dir).stream("events", pace.files_per_batch)
    )
    run_stream(
        hourly_metrics, metrics_table.spec.name, warehouse, pace, metrics_table.append
    )
    return metrics_table.read()


def aggregate_hourly_events(events: DataFrame) -> DataFrame:
    """Aggregate events into hourly windows, each emitted once when the one-hour watermark passes its end.

    Exact duplicates count once, and state is evicted as windows close. Deduplication uses an
    aggregation because, unlike `dropDuplicates`, it partially aggregates before the shuffle.
    """
    dedup_keys = ["event_id", F.unix_micros("ts"), "event_type", "value"]
    hourly_metrics = (
        events.withWatermark("ts", WATERMARK_DELAY)
        .groupBy(F.window("ts", "1 hour"), *dedup_keys)
        .count()
        .groupBy("window", _dimension_column("event_type"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.when(is_finite("value"), F.col("value")).otherwise(0)).alias(
                "event_value_sum"
            ),
        )
    )
    return _unpivot_metrics(
        hourly_metrics.withColumn("timestamp", F.col("window.start")).drop("window")
    )


def realtime_order_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream the order count, net amount and distinct customer count per hour and traffic source.

    Only the first version of each order is counted. There is no watermark: every batch recomputes
    and upserts the hours affected by its orders, however late they arrive.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    metrics_table = warehouse.table(ORDER_METRICS)
    staging_table = warehouse.table(PLACED_ORDERS)
    orders = Shop(spark, source_dir).stream("raw_orders", pace.files_per_batch)
    enriched_orders = orders.withColumns(
        {
            "timestamp": hour_start("order_date"),
            "dimension": _dimension_column("traffic_source"),
            "net": net_amount(),
        }
    )

    def upsert_hourly_metrics(batch_df: DataFrame, batch_name: str) -> None:
        staging_table.append(batch_df, batch_name)
        affected_hours = checkpointed(batch_df.select("timestamp").distinct())
        hourly_metrics = (
            matching(
                staging_table.read(staging_table.partitions_of(affected_hours)),
                affected_hours,
            )
            .groupBy("timestamp", "dimension")
            .agg(
                F.count("*").alias("order_count"),
                F.sum("net").alias("net_amount"),
                F.count_distinct("customer_id").alias("customer_count"),
            )
        )
        metrics_table.upsert(
            _unpivot_metrics(hourly_metrics), affected_hours, on=["timestamp"]
        )

    new_orders = get_earliest_order_records(
        enriched_orders, "timestamp", "dimension", "customer_id", "net"
    )
    run_stream(
        new_orders,
        metrics_table.spec.name,
        warehouse,
        pace,
        upsert_hourly_metrics,
        "update",
    )
    return metrics_table.read()


def _dimension_column(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")).alias("dimension")


def _unpivot_metrics(wide_df: DataFrame) -> DataFrame:
    id_columns = ["timestamp", "dimension"]
    value_columns = [
        F.col(name).cast("double").alias(name)
        for name in wide_df.drop(*id_columns).columns
    ]
    return wide_df.unpivot(id_columns, value_columns, "metric_name", "metric_value")
