"""Shared definitions of sales facts.

The raw layer is append-only: an order gets a new row whenever it is reloaded, amended or changes
status. There are two ways to read it, and every job documents which one it uses.

*As loaded*: every row with status 'completed' counts, including duplicates. The daily marts and
the reports that must reconcile with them read the raw layer this way.

*Current*: each order is deduplicated to its latest row, with the lines from its latest load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import MONEY_TYPE, money_sum, net_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import get_latest_records

COMPLETED = "completed"
PROCESSING = "processing"
CANCELLED = "cancelled"


def completed(orders: DataFrame) -> DataFrame:
    """Filter to rows with status exactly 'completed'; add the UTC `order_day` and `net` amount."""
    completed_orders = orders.filter(F.col("status") == COMPLETED)
    return completed_orders.withColumns(
        {"order_day": utc_date("order_date"), "net": net_amount()}
    )


def exclude_guests(orders: DataFrame) -> DataFrame:
    """Drop rows with a null `customer_id`."""
    return orders.filter(F.col("customer_id").isNotNull())


def get_current_sales(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest version, then keep the completed ones."""
    return completed(get_latest_records(orders, "order_id"))


def customer_sales(orders: DataFrame) -> DataFrame:
    """Return current sales, excluding guest orders."""
    return exclude_guests(get_current_sales(orders))


def aggregate_customer_purchases(sales: DataFrame) -> DataFrame:
    """Compute `last_order_date`, `total_orders` and `total_spent` per customer."""
    return sales.groupBy("customer_id").agg(
        F.max("order_day").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        money_sum("net").alias("total_spent"),
    )


def get_latest_loads(items: DataFrame) -> DataFrame:
    """Return the latest load timestamp (`created_at`) of each order's lines."""
    return items.groupBy("order_id").agg(F.max("created_at").alias("created_at"))


def aggregate_latest_loads(items: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Apply `agg_exprs` to each order's latest load; return one row per order with `loaded_at`."""
    loads = items.groupBy("order_id", F.col("created_at").alias("loaded_at")).agg(
        *agg_exprs
    )
    return get_latest_records(loads, "order_id", version="loaded_at")


def current_lines(
    sales: DataFrame, items: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Join the lines from each order's latest load to the order's single row in `sales`.

    Orders are joined to their latest load timestamps first, as both sides are already partitioned
    by order. The lines, which are the largest table, are then shuffled only once.

    If `num_partitions` is set, the output is partitioned by `order_id`, so downstream per-order
    steps need no shuffle. Otherwise, even a single skewed order can be split across partitions.
    """
    if num_partitions is not None:
        sales, items = (
            df.repartition(num_partitions, "order_id") for df in (sales, items)
        )
        latest_load_ts = F.max("created_at").over(Window.partitionBy("order_id"))
        lines = items.withColumn("_loaded_at", latest_load_ts).filter(
            "created_at = _loaded_at"
        )
        return lines.drop("_loaded_at").join(sales.drop("created_at"), "order_id")

    sales_with_load_ts = sales.drop("created_at").join(
        get_latest_loads(items), "order_id"
    )
    return lookup_join(items, sales_with_load_ts, ["order_id", "created_at"])


def get_raw_sales_lines(
    orders: DataFrame, items: DataFrame, *period_cols: Column
) -> DataFrame:
    """Return lines of completed orders as loaded, with `units`, `revenue` and any `period_cols`.

    Each line counts once per completed row of its order. Order rows are counted before the join
    and the count weights the measures, so duplicates on both sides never cause join fan-out.
    """
    row_counts = (
        completed(orders)
        .groupBy("order_id", *period_cols)
        .agg(F.count("*").alias("copies"))
    )
    return lookup_join(items, row_counts, ["order_id"]).withColumns(
        {
            "units": F.col("quantity") * F.col("copies"),
            "revenue": (F.col("total_price") * F.col("copies")).cast(MONEY_TYPE),
        }
    )


def with_catalog_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category` from each product's latest catalog record, defaulting to 'unknown'."""
    catalog = get_latest_records(products, "product_id").select(
        "product_id", "category"
    )
    enriched_df = lookup_join(df, catalog, ["product_id"], "left")
    return enriched_df.withColumn("category", or_unknown("category"))
