"""Update daily sales incrementally from newly loaded rows, avoiding a full rebuild."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import COMPLETED, aggregate_latest_loads
from tillhouse.functions.dates import midnight, month_key, utc_date
from tillhouse.functions.money import divide_money, money_sum, net_amount
from tillhouse.operators.calendar import broadcast_dates
from tillhouse.operators.joins import broadcast_if_small, matching
from tillhouse.operators.versions import get_latest_records
from tillhouse.sales.daily import DAILY_SALES
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.arrivals import FileTracker
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import Partitioning, TableSpec, by_month_of_date
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

CURRENT_DAILY_SALES = replace(
    DAILY_SALES,
    name="stg_daily_sales_current",
    partition=by_month_of_date("sales_month", "date"),
)

# Latest version and line item load per order. Items with no order yet are held in partition 0.
ORDER_STATES = TableSpec(
    "stg_order_states",
    """order_id string, created_at timestamp, date date, is_completed boolean, customer_id string,
    net decimal(11,2), loaded_at timestamp, units bigint""",
    sort_by=("date", "order_id"),
    partition=Partitioning(
        "order_month", "int", lambda: F.zeroifnull(month_key("date"))
    ),
)
# Order and line item state are versioned separately. Maps each version column to its fields.
COLUMNS_BY_VERSION = {
    "created_at": ("date", "is_completed", "customer_id", "net"),
    "loaded_at": ("units",),
}


def daily_sales_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cut: date = months_before(DEFAULT_RUN_DATE, 1),
) -> DataFrame:
    """Update current daily sales, recomputing only the dates affected by new rows.

    An empty warehouse is first backfilled from the rows loaded before `cut`.
    """
    sales = IncrementalDailySales(warehouse or scratch_warehouse(spark))
    sales.advance(Shop(spark, source_dir), cut)
    return sales.days.read()


class IncrementalDailySales:
    """Applies batches of raw rows to the daily sales table and tracks processed files."""

    def __init__(self, warehouse: Warehouse):
        self.days = warehouse.table(CURRENT_DAILY_SALES)
        self._states = warehouse.table(ORDER_STATES)
        self._progress = warehouse.progress(CURRENT_DAILY_SALES.name)

    def advance(self, shop: Shop, cut: date) -> None:
        """Process the raw order and line item files that have arrived since the last call."""
        tables = "raw_orders", "raw_order_items"
        trackers = [
            FileTracker(shop.path(name), self._progress / name) for name in tables
        ]
        orders, items = (
            shop.rows_in(name, tracker.paths) for name, tracker in zip(tables, trackers)
        )
        if (self._progress / "raw_order_items").notes():
            items = _expand_to_full_loads(items, shop.items())
        if not self._progress.notes():
            is_backfill = F.col("created_at") < midnight(cut)
            self.apply(orders.filter(is_backfill), items.filter(is_backfill))
            self._progress.write_note("started", {"cut": cut.isoformat()})
            orders = orders.filter(~is_backfill)
            items = items.filter(~is_backfill)
        self.apply(orders, items)
        for name, tracker in zip(tables, trackers):
            tracker.note()
            log.info(
                "daily sales now include %d more files of %s", len(tracker.paths), name
            )

    def apply(self, orders: DataFrame, items: DataFrame) -> None:
        """Apply a batch idempotently. Batches may arrive out of order but must not split a load."""
        changes = self._changes(orders, items)
        old_dates = changes.filter("was_known").select(F.col("old_date").alias("date"))
        dates = checkpointed(changes.select("date").union(old_dates).distinct())
        partitions = self._states.partitions_of(dates)
        changed_orders = broadcast_if_small(changes.select("order_id"))
        unchanged = self._states.read(partitions).join(
            changed_orders, "order_id", "left_anti"
        )
        states = unchanged.unionByName(changes.select(unchanged.columns))

        # Upsert daily sales first. Rewriting the states discards each order's previous date, so in
        # the reverse order a retry after a failure between the writes couldn't correct those dates.
        affected_states = states.join(broadcast_dates(dates), "date", "left_semi")
        self.days.upsert(
            _aggregate_daily_sales(affected_states), dates.dropna(), on=["date"]
        )
        self._states.rewrite(states, partitions)

    def _changes(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Return the new state and previous date of each order changed by the batch."""
        latest_orders = get_latest_records(orders, "order_id").select(
            "order_id",
            "created_at",
            utc_date("order_date").alias("date"),
            (F.col("status") == COMPLETED).alias("is_completed"),
            "customer_id",
            net_amount().alias("net"),
        )
        latest_loads = aggregate_latest_loads(items, F.sum("quantity").alias("units"))
        batch = checkpointed(latest_orders.join(latest_loads, "order_id", "full"))

        state = F.struct(*self._states.columns)
        old_state = F.col("old")
        # Scan two columns to find the orders' partitions, then read full rows from only those.
        order_ids = batch.select("order_id")
        partitions = self._states.partitions_of(
            matching(self._states.read(), order_ids)
        )
        existing = matching(self._states.read(partitions), order_ids)

        def get_latest_value(version_col: str, name: str) -> Column:
            is_current = old_state[version_col].isNull() | (
                F.col(version_col) >= old_state[version_col]
            )
            return F.when(is_current, F.col(name)).otherwise(old_state[name])

        merged = {
            name: get_latest_value(version_col, name)
            for version_col, value_cols in COLUMNS_BY_VERSION.items()
            for name in (version_col, *value_cols)
        }
        return checkpointed(
            batch.join(
                existing.select("order_id", state.alias("old")), "order_id", "left"
            )
            .withColumns(
                merged
                | {"old_date": old_state["date"], "was_known": old_state.isNotNull()}
            )
            .filter(~state.eqNullSafe(old_state))
            .drop("old")
        )


def _expand_to_full_loads(new_items: DataFrame, items: DataFrame) -> DataFrame:
    """Return all rows of every load in `new_items`, since a load may span several files."""
    created_micros = F.unix_micros("created_at")
    bounds = new_items.agg(F.min(created_micros), F.max(created_micros)).first()
    start, end = (F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    load_keys = new_items.select("order_id", "created_at").distinct()
    return matching(items.filter(F.col("created_at").between(start, end)), load_keys)


def _aggregate_daily_sales(states: DataFrame) -> DataFrame:
    sales = states.filter(F.col("is_completed") & F.col("units").isNotNull())
    return sales.groupBy("date").agg(
        F.count("*").alias("total_orders"),
        money_sum("net").alias("total_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
        divide_money(F.sum("net"), F.count("*")).alias("avg_order_value"),
        F.sum("units").alias("total_items_sold"),
    )
