"""Compacts the small files created by daily appends to the raw orders table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import midnight
from tillhouse.functions.money import money_sum
from tillhouse.ingest.raw_layer import RAW_ORDERS, as_raw_rows
from tillhouse.ingest.register import IngestRegistry
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import LOAD_ID, ORDER_MONTH, Table
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

COMPACTED = "compacted"


def compact_order_partitions(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compact raw_orders into a few sorted files per month, dropping duplicate rows.

    A warehouse with no orders is first bootstrapped from `source_dir`.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    table = warehouse.table(RAW_ORDERS)
    bootstrap_state = warehouse.progress("takeover")
    if bootstrap_state.notes() or table.read().isEmpty():
        bootstrap_state.write_note("started", {"run_date": run_date.isoformat()})
        bootstrap_date = date.fromisoformat(
            bootstrap_state.read_note("started")["run_date"]
        )
        append_in_age_batches(table, Shop(spark, source_dir).orders(), bootstrap_date)
    return compact_orders(
        table, spared=IngestRegistry(warehouse, RAW_ORDERS).unsettled()
    )


def append_in_age_batches(table: Table, orders: DataFrame, run_date: date) -> None:
    """Append orders in three batches by load age: over a year, 1 to 12 months, and the rest."""
    cutoffs = [months_before(run_date, 12), months_before(run_date, 1)]
    age_bucket = sum(
        (F.col("created_at") >= midnight(cutoff)).cast("int") for cutoff in cutoffs
    )
    for bucket in range(len(cutoffs) + 1):
        table.append(
            as_raw_rows(orders.filter(age_bucket == bucket)), f"takeover-{bucket}"
        )


def compact_orders(table: Table, spared: Sequence[str] = ()) -> DataFrame:
    """Rewrite partitions with loads since their last compaction; return stats for every month.

    Only rows that match on all order columns are deduplicated. Distinct versions are preserved,
    as are rows from the `spared` loads, which were interrupted and have yet to complete.
    """
    month = ORDER_MONTH.name
    before = checkpointed(
        table.stored().groupBy(month).agg(F.count("*").alias("rows_before"))
    )
    partitions = table.partitions_of(table.stored().filter(F.col(LOAD_ID) != COMPACTED))
    orders = table.stored(partitions)
    is_excluded = F.col(LOAD_ID).isin(list(spared))
    deduplicated = (
        orders.filter(~is_excluded)
        .groupBy(*(name for name in table.columns if name != "feed_id"))
        .agg(F.min("feed_id").alias("feed_id"), F.lit(COMPACTED).alias(LOAD_ID))
        .unionByName(orders.filter(is_excluded).drop(month))
    )
    table.rewrite(deduplicated, partitions)

    after = (
        table.stored()
        .groupBy(month)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("total_amount").alias("total_amount"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    return before.join(after, month)
