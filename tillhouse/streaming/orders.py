"""Maintain the latest record for each order from the stream of order documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import midnight, utc_month
from tillhouse.ingest.raw_layer import build_quarantine_spec
from tillhouse.ingest.validation import REQUIRED_ORDER_FIELDS, check_orders
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import ORDER_MONTH, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

LIVE_ORDERS = TableSpec(
    "live_orders",
    """order_id string, feed_id bigint, received_at timestamp, customer_id string,
    order_date timestamp, status string, total_amount decimal(10,2),
    discount_amount decimal(10,2), deliveries bigint""",
    sort_by=("order_date", "order_id"),
    partition=ORDER_MONTH,
)
REJECTED_DOCUMENTS = build_quarantine_spec("live_orders")


def stream_order_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream order documents into live_orders, upserting the latest record for each order."""
    warehouse = warehouse or scratch_warehouse(spark)
    orders_table = warehouse.table(LIVE_ORDERS)
    quarantine_table = warehouse.table(REJECTED_DOCUMENTS)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        quarantine_table.append(
            batch_df.filter(F.isnotnull("reject_reason")), batch_name
        )
        changed_orders = batch_df.filter(F.isnull("reject_reason"))
        order_partitions = changed_orders.select(
            "order_id", F.explode("months").alias("order_date")
        )
        orders_table.upsert(changed_orders, order_partitions, on=["order_id"])

    feed = Shop(spark, source_dir).stream("order_feed", pace.files_per_batch)
    run_stream(
        get_changed_orders(feed),
        orders_table.spec.name,
        warehouse,
        pace,
        write_batch,
        "update",
    )
    return orders_table.read()


def get_changed_orders(feed: DataFrame) -> DataFrame:
    """Return the latest record for each order in a batch, along with the batch's rejected records.

    The latest record is chosen by `received_at`, regardless of file arrival order. The state also
    tracks every month of an order's `order_date` history in `months`, so the upsert can locate
    the existing row without a full table scan.
    """
    validated_records = check_orders(feed, only=[*REQUIRED_ORDER_FIELDS, "customer_id"])
    latest_orders = (
        validated_records.filter(F.isnull("reject_reason"))
        .groupBy(F.col("typed.order_id").alias("key"))
        .agg(
            F.max(F.struct("received_at", "feed_id", "typed")).alias("last"),
            F.count("*").alias("deliveries"),
            F.collect_set(midnight(utc_month("typed.order_date"))).alias("months"),
        )
        .select(
            "last.received_at", "last.feed_id", "last.typed.*", "deliveries", "months"
        )
    )
    rejected_records = validated_records.filter(F.isnotnull("reject_reason")).drop(
        "typed"
    )
    return latest_orders.unionByName(rejected_records, allowMissingColumns=True)
