"""Enriches order lines with order attributes, from two streams that each arrive in load order.

Spark's stream-stream join passes every row through the state store and can't split a skewed key.
Nearly all lines arrive in the same micro-batch as their order, so each micro-batch uses a batch
join, and only rows that the slower stream hasn't passed yet are buffered for the next one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import shift_timestamp, time_bucket
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import ORDER_MONTH, Partitioning, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

JOIN_TOLERANCE = timedelta(seconds=60)
JOIN_BUCKET_SECONDS = 1_800

ORDER_FIELDS = ("customer_id", "order_date", "status")
ITEM_FIELDS = ("product_id", "category", "quantity", "total_price")
SOURCES = {"raw_orders": ORDER_FIELDS, "raw_order_items": ITEM_FIELDS}

LINE_COLUMNS = """order_id string, customer_id string, order_date timestamp, status string,
    product_id string, category string, quantity bigint, total_price decimal(10,2)"""

ORDER_LINES = TableSpec(
    "live_order_lines",
    f"{LINE_COLUMNS}, loaded_at timestamp",
    sort_by=("order_id", "product_id"),
    partition=ORDER_MONTH,
    appended=True,
)
PENDING_ROWS = TableSpec(
    "stg_waiting_rows",
    f"{LINE_COLUMNS}, created_at timestamp",
    sort_by=("created_at",),
    partition=Partitioning("source", "string", lambda: F.col("source")),
)


def stream_order_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Join the order stream to the item stream and append the results to live_order_lines."""
    warehouse = warehouse or scratch_warehouse(spark)
    lines_table = warehouse.table(ORDER_LINES)
    pending_table = warehouse.table(PENDING_ROWS)

    def join_batch(batch_df: DataFrame, batch_id: str) -> None:
        if pending_table.has_applied(batch_id):
            return
        buffered_df = pending_table.stored().withColumn("is_new", F.lit(False))
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            buffered_df
        )
        lines_table.append(join_new_order_lines(combined_df), batch_id)
        pending_table.rewrite(
            get_pending_rows(combined_df.drop("is_new")), list(SOURCES), batch_id
        )

    shop = Shop(spark, source_dir)
    orders, items = (
        shop.stream(source, pace.files_per_batch).select(
            F.lit(source).alias("source"), "order_id", "created_at", *fields
        )
        for source, fields in SOURCES.items()
    )
    combined_stream = orders.unionByName(items, allowMissingColumns=True)
    run_stream(combined_stream, lines_table.spec.name, warehouse, pace, join_batch)
    return lines_table.read()


def join_new_order_lines(df: DataFrame) -> DataFrame:
    """Join each item row to the versions of its order loaded within `JOIN_TOLERANCE` of it.

    Pairs of buffered rows are skipped because an earlier batch already emitted them. A time bucket
    in the join key limits fan-out for orders that were loaded many times.
    """
    window_start = shift_timestamp("created_at", -JOIN_TOLERANCE)
    window_end = shift_timestamp("created_at", JOIN_TOLERANCE)
    buckets = F.sequence(
        time_bucket(window_start, JOIN_BUCKET_SECONDS),
        time_bucket(window_end, JOIN_BUCKET_SECONDS),
    )
    order_versions = (
        df.filter(F.col("source") == "raw_orders")
        .groupBy("order_id", "created_at", *ORDER_FIELDS)
        .agg(F.every("is_new").alias("is_new_version"))
        .withColumn("slot", F.explode(buckets))
    )
    items = df.filter(F.col("source") == "raw_order_items").select(
        "order_id",
        *ITEM_FIELDS,
        "is_new",
        F.col("created_at").alias("loaded_at"),
        time_bucket("created_at", JOIN_BUCKET_SECONDS).alias("slot"),
    )
    return (
        lookup_join(items, order_versions, ["order_id", "slot"])
        .filter(F.col("loaded_at").between(window_start, window_end))
        .filter(F.col("is_new") | F.col("is_new_version"))
        .select("order_id", *ORDER_FIELDS, *ITEM_FIELDS, "loaded_at")
    )


def get_pending_rows(df: DataFrame) -> DataFrame:
    """Return the rows that may still match in a later batch, with order rows deduplicated.

    The result includes each stream's latest row, so it also tracks both streams' high-water marks.
    """
    max_event_times = (
        df.groupBy("source").agg(F.max(F.unix_micros("created_at"))).collect()
    )
    if len(max_event_times) == len(SOURCES):
        watermark = F.timestamp_micros(
            F.lit(min(micros for _, micros in max_event_times))
        )
        df = df.filter(
            F.col("created_at") >= shift_timestamp(watermark, -JOIN_TOLERANCE)
        )
    is_order = F.col("source") == "raw_orders"
    return df.filter(is_order).distinct().union(df.filter(~is_order))
