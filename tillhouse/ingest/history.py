"""Initial warehouse backfill: the past year of orders and their items."""

import logging
from datetime import date, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, utc_date
from tillhouse.functions.money import money_sum
from tillhouse.ingest.raw_layer import RAW_ORDER_ITEMS, RAW_ORDERS, as_raw_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)


def load_order_history(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days_back: int = 365,
) -> DataFrame:
    """Backfill the past year's orders and items into the raw layer; return row counts per date.

    Dates not claimed by a previous run are loaded as contiguous periods, not day by day. Each
    period is appended to each table exactly once, so a rerun, whether after a failure at any point
    or with a later run date, writes only the missing data.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    shop = Shop(spark, source_dir)
    start_date = run_date - timedelta(days=days_back)
    order_table = warehouse.table(RAW_ORDERS)
    item_table = warehouse.table(RAW_ORDER_ITEMS)

    seen_ids: list[DataFrame] = []
    for start, end in _claim_periods(
        warehouse.progress("order-history"), start_date, run_date
    ):
        load_id = f"history-{start}-{end}"
        orders = shop.orders_placed(start, end)
        order_table.append(as_raw_rows(orders), load_id)
        # An order with an amended date can appear in two periods. Load its items with the first.
        new_ids = reduce(
            DataFrame.subtract, seen_ids, orders.select("order_id").distinct()
        )
        item_table.append(
            as_raw_rows(lookup_join(shop.items(), new_ids, ["order_id"])), load_id
        )
        seen_ids.append(orders.select("order_id"))

    orders = Shop(spark, warehouse.root.path).orders_placed(start_date, run_date)
    counts = checkpointed(
        count_rows_per_date(orders, item_table.read(), start_date, run_date)
    )
    totals = counts.agg(F.sum("order_rows"), F.sum("item_rows")).first()
    log.info(
        "%d order rows and %d item rows are loaded from %s on", *totals, start_date
    )
    return counts


def _claim_periods(
    claims: Folder, start_date: date, end_date: date
) -> list[tuple[date, date]]:
    """Record unclaimed periods in the inclusive date range; return all periods in claim order."""
    periods = [tuple(claims.read_note(name)["days"]) for name in claims.notes()]
    days = range(start_date.toordinal(), end_date.toordinal() + 1)
    claimed_days = {day for start, end in periods for day in range(start, end + 1)}
    for is_claimed, consecutive_days in groupby(days, claimed_days.__contains__):
        if not is_claimed:
            start, *rest = consecutive_days
            periods.append((start, start + len(rest)))
            claims.write_note(f"{len(periods):06d}", {"days": periods[-1]})
    return [(date.fromordinal(start), date.fromordinal(end)) for start, end in periods]


def count_rows_per_date(
    orders: DataFrame, items: DataFrame, start: date, end: date
) -> DataFrame:
    """Return counts for every date in the range, assigning items to their order's earliest date."""
    dated_orders = orders.withColumn("date", utc_date("order_date"))
    daily_orders = dated_orders.groupBy("date").agg(
        F.count("*").alias("order_rows"),
        money_sum("total_amount").alias("total_amount"),
    )
    daily_items = (
        dated_orders.groupBy("order_id")
        .agg(F.min("date").alias("date"))
        .join(items.groupBy("order_id").count(), "order_id")
        .groupBy("date")
        .agg(F.sum("count").alias("item_rows"))
    )
    date_spine = orders.sparkSession.range(0, (end - start).days + 1, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return (
        date_spine.withColumn("order_month", month_key("date"))
        .join(daily_orders, "date", "left")
        .join(daily_items, "date", "left")
        .fillna(0)
        .select("date", "order_month", "order_rows", "item_rows", "total_amount")
    )
