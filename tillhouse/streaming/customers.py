"""Maintains each customer's totals and segment as orders arrive, change or are cancelled."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.segments import days_since, segment
from tillhouse.facts import completed, aggregate_customer_purchases, exclude_guests
from tillhouse.operators.versions import (
    detect_changes,
    get_latest_records,
    union_old_and_new,
)
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.revisions import RevisionTable, revision_table_spec
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

CUSTOMER_TOTALS = revision_table_spec(
    "live_customer_totals",
    "customer_id string, total_orders bigint, total_spent decimal(18,2), last_order_date date",
)

LATEST_ORDERS = revision_table_spec(
    "stg_newest_orders",
    """order_id string, customer_id string, order_date timestamp, status string,
    total_amount decimal(10,2), discount_amount decimal(10,2), created_at timestamp""",
)


def stream_customer_state(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Update live_customer_totals from the order stream and return it with customer segments.

    Order versions may arrive out of order. Segments depend on recency and can change without
    new orders, so they are computed at read time.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    totals = RevisionTable(warehouse, CUSTOMER_TOTALS)
    orders = RevisionTable(warehouse, LATEST_ORDERS, ["customer_id", "order_id"])
    stream = Shop(spark, source_dir).stream("raw_orders", pace.files_per_batch)

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        apply_order_versions(batch_df, batch_id, orders, totals)

    run_stream(stream.select(orders.columns), totals.name, warehouse, pace, apply_batch)
    recency = days_since("last_order_date", run_date)
    customer_segment = segment(recency, F.col("total_orders"))
    return totals.offer_view().withColumn("customer_segment", customer_segment)


def apply_order_versions(
    batch_df: DataFrame, batch_id: str, orders: RevisionTable, totals: RevisionTable
) -> None:
    """Recompute totals for affected customers, deleting those left with no completed orders.

    Orders are bucketed by customer. Finding an order's previous customer scans only the key and
    version columns; other columns are read only from the affected customers' buckets.
    """
    incoming_orders = checkpointed(get_latest_records(batch_df, "order_id"))
    stored_orders = orders.rows_of(incoming_orders.select("order_id"))
    changes = detect_changes(
        incoming_orders,
        stored_orders.select("order_id", "customer_id", "created_at"),
        "order_id",
    )
    affected_orders = union_old_and_new(changes)
    customer_ids = checkpointed(
        exclude_guests(affected_orders).select("customer_id").distinct()
    )
    customer_orders = (
        orders.rows_of(customer_ids)
        .join(changes, "order_id", "left_anti")
        .unionByName(changes.drop("stored"))
    )
    # Write the totals first: updating the orders loses their previous customer IDs, so a retry
    # after a failure between the two writes couldn't recompute those customers' totals.
    updated_totals = checkpointed(
        aggregate_customer_purchases(exclude_guests(completed(customer_orders)))
    )
    totals.revise(updated_totals, customer_ids, batch_id)
    orders.revise(changes, affected_orders, batch_id)
