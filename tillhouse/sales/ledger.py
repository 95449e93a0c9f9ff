"""An append-only ledger of revenue changes for point-in-time reporting.

Each order version posts its own value and reverses that of the previous version. A batch appends
the delta between the expected and already posted entries for its orders. Replaying a batch is
therefore idempotent, and late-arriving versions produce correcting entries.
"""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import COMPLETED
from tillhouse.functions.dates import midnight, month_key, utc_date, utc_month
from tillhouse.functions.money import money_sum, net_amount
from tillhouse.operators.joins import matching
from tillhouse.operators.timeline import with_previous
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.arrivals import FileTracker
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec, by_month
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

LEDGER = TableSpec(
    "dwh_revenue_ledger",
    """order_id string, posted_at timestamp, sales_date date, order_change int,
    revenue_change decimal(18,2), is_restatement boolean""",
    sort_by=("posted_at", "order_id"),
    partition=by_month("posting_month", "posted_at"),
    appended=True,
)
ORDER_VALUES = TableSpec(
    "stg_order_worths",
    "order_id string, posted_at timestamp, sales_date date, orders int, revenue decimal(18,2)",
    sort_by=("order_id", "posted_at"),
    appended=True,
)


def revenue_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cut: date = months_before(DEFAULT_RUN_DATE, 1),
) -> DataFrame:
    """Post revenue changes from new order rows to the ledger and return its net entries.

    An empty warehouse is first backfilled from the rows loaded before `cut`.
    """
    shop = Shop(spark, source_dir)
    warehouse = warehouse or scratch_warehouse(spark)
    tracker = FileTracker(shop.path("raw_orders"), warehouse.progress(LEDGER.name))
    orders = shop.rows_in("raw_orders", tracker.paths)
    if not warehouse.table(LEDGER).changes_applied():
        is_backfill = F.col("created_at") < midnight(cut)
        post_ledger_entries(orders.filter(is_backfill), warehouse)
        orders = orders.filter(~is_backfill)
    post_ledger_entries(orders, warehouse)
    tracker.note()
    return _net_entries(warehouse.read(LEDGER))


def post_ledger_entries(orders: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch's ledger entries idempotently. Batches may arrive out of order."""
    ledger = warehouse.table(LEDGER)
    order_values = warehouse.table(ORDER_VALUES)
    completed_flag = (F.col("status") == COMPLETED).cast("int")
    value_cols = utc_date("order_date"), completed_flag, completed_flag * net_amount()
    batch = orders.select("order_id", "created_at", *value_cols).toDF(
        *order_values.columns
    )
    batch = checkpointed(batch.distinct())
    order_ids = batch.select("order_id").distinct()
    new_versions = batch.subtract(matching(order_values.read(), order_ids))
    order_values.append(new_versions, f"batch-{uuid4().hex}")

    expected = _build_entries(checkpointed(matching(order_values.read(), order_ids)))
    negated_cols = {name: -F.col(name) for name in ("order_change", "revenue_change")}
    reversals = (
        matching(ledger.read(), order_ids)
        .select(expected.columns)
        .withColumns(negated_cols)
    )
    ledger.append(_net_entries(expected.union(reversals)), f"batch-{uuid4().hex}")


def revenue_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return orders and revenue per `sales_date` as they would have been reported at `as_of`."""
    return (
        warehouse.read(LEDGER)
        .filter(F.col("posting_month") <= month_key(utc_date(F.lit(as_of))))
        .filter(F.col("posted_at") <= as_of)
        .groupBy("sales_date")
        .agg(
            F.sum("order_change").alias("orders"),
            money_sum("revenue_change").alias("revenue"),
        )
        .filter(F.col("orders") > 0)
    )


def _build_entries(versions: DataFrame) -> DataFrame:
    def build_entry(sign: int) -> Column:
        orders = sign * F.col("orders")
        revenue = sign * F.col("revenue")
        return F.struct(
            "sales_date", orders.alias("order_change"), revenue.alias("revenue_change")
        )

    with_reversals = with_previous(
        versions, "order_id", "posted_at", build_entry(-1), "taken_back"
    )
    entries = F.array_compact(F.array(build_entry(1), "taken_back"))
    return with_reversals.select("order_id", "posted_at", F.inline(entries))


def _net_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("order_id", "posted_at", "sales_date")
        .agg(
            F.sum("order_change").cast("int").alias("order_change"),
            money_sum("revenue_change").alias("revenue_change"),
        )
        .filter("order_change != 0 OR revenue_change != 0")
        .withColumn(
            "is_restatement", utc_month("posted_at") > F.trunc("sales_date", "month")
        )
    )
