"""Upserts batches into current-state tables, which hold only the latest version of each key.

An incoming version replaces the stored one only if it is newer. Replaying a batch or merging stale
versions is therefore a no-op, and an interrupted merge is safe to retry.

On an empty warehouse, each job writes a baseline from the rows loaded before the cutoff date `cut`
and then merges the rest. Subsequent runs merge all input rows.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import get_latest_loads
from tillhouse.functions.dates import midnight
from tillhouse.operators.joins import lookup_join, matching
from tillhouse.operators.versions import (
    detect_changes,
    get_latest_records,
    union_old_and_new,
)
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources import schemas
from tillhouse.sources.revisions import RevisionTable, revision_table_spec
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import ORDER_MONTH, Table, TableSpec, by_month
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

START = "start"

# `change` is 'kept' for a key with versions only before the cutoff, 'inserted' for one with
# versions only on or after the cutoff, and 'updated' for one with both.
CURRENT_CUSTOMERS = revision_table_spec(
    "current_customers", f"{schemas.RAW_CUSTOMERS}, change string"
)
CURRENT_ORDERS = TableSpec(
    "current_orders",
    f"{schemas.RAW_ORDERS}, change string",
    sort_by=("order_date", "order_id"),
    partition=ORDER_MONTH,
)
CURRENT_ORDER_ITEMS = TableSpec(
    "current_order_items",
    schemas.RAW_ORDER_ITEMS,
    sort_by=("order_id", "product_id"),
    partition=by_month("load_month", "created_at"),
)


def merge_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cut: date = months_before(DEFAULT_RUN_DATE, 6),
) -> DataFrame:
    """Upsert customer versions into current_customers, which has one row per customer."""
    table = RevisionTable(warehouse or scratch_warehouse(spark), CURRENT_CUSTOMERS)
    batch = Shop(spark, source_dir).customers()
    if not table.has_applied(START):
        table.revise(
            _get_baseline_records(batch.filter(_is_before_cutoff(cut)), "customer_id"),
            change_id=START,
        )
        batch = batch.filter(~_is_before_cutoff(cut))
    changes = _changes(batch, table.rows_of, "customer_id", cut)
    if not changes.isEmpty():
        table.revise(changes)
    return table.offer_view()


def merge_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cut: date = months_before(DEFAULT_RUN_DATE, 1),
) -> DataFrame:
    """Upsert reloaded, amended and late-arriving orders into current_orders, one row per order."""
    table = (warehouse or scratch_warehouse(spark)).table(CURRENT_ORDERS)
    batch = Shop(spark, source_dir).orders()
    if not table.has_applied(START):
        table.replace(
            _get_baseline_records(batch.filter(_is_before_cutoff(cut)), "order_id"),
            START,
        )
        batch = batch.filter(~_is_before_cutoff(cut))
    changes = _changes(
        batch, partial(matching, table.read()), "order_id", cut, "order_date"
    )
    table.upsert(changes, union_old_and_new(changes), on=["order_id"])
    return table.stored().select(*batch.columns, ORDER_MONTH.name, "change")


def merge_order_items(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cut: date = months_before(DEFAULT_RUN_DATE, 1),
) -> DataFrame:
    """Replace all line items of each reloaded order in current_order_items."""
    table = (warehouse or scratch_warehouse(spark)).table(CURRENT_ORDER_ITEMS)
    batch = Shop(spark, source_dir).items()
    if not table.has_applied(START):
        baseline = batch.filter(_is_before_cutoff(cut))
        table.replace(_get_lines_for_loads(baseline, get_latest_loads(baseline)), START)
        batch = batch.filter(~_is_before_cutoff(cut))
    upsert_item_loads(table, batch)
    return table.read()


def upsert_item_loads(table: Table, batch: DataFrame) -> None:
    """Upsert the items from each order's latest load as a unit, since items have no unique key."""
    loads = checkpointed(get_latest_loads(batch))
    stored = get_latest_loads(matching(table.read(), loads.select("order_id")))
    changes = detect_changes(loads, stored, "order_id")
    table.upsert(
        _get_lines_for_loads(batch, changes),
        union_old_and_new(changes),
        on=["order_id"],
    )


def _changes(
    batch: DataFrame,
    lookup_stored: Callable[[DataFrame], DataFrame],
    key: str,
    cut: date,
    *partition_source_cols: str,
) -> DataFrame:
    """Return rows to upsert, each with the replaced row's key, version and `partition_source_cols`.

    Only those columns are read to compare the batch with the table. Full stored rows are needed
    only when a late-arriving version from before the cutoff affects just the `change` label.
    """
    pre_cutoff_flags = batch.groupBy(key).agg(
        F.max(_is_before_cutoff(cut)).alias("has_early")
    )
    incoming = checkpointed(get_latest_records(batch, key).join(pre_cutoff_flags, key))
    stored_struct = F.struct(key, "created_at", "change", *partition_source_cols).alias(
        "stored"
    )
    stored = lookup_stored(incoming.select(key)).select(key, stored_struct)

    old_label = F.col("stored.change")
    before = F.col("has_early") | (old_label != "inserted")
    after = ~_is_before_cutoff(cut) | (old_label != "kept")
    label = F.when(before & after, "updated").when(before, "kept").otherwise("inserted")
    is_newer = F.isnull("stored") | (F.col("created_at") > F.col("stored.created_at"))
    joined = (
        incoming.join(stored, key, "left").withColumn("change", label).drop("has_early")
    )
    changed = checkpointed(joined.filter(is_newer | (F.col("change") != old_label)))

    label_updates = changed.filter(~is_newer).select(key, "change", "stored")
    if label_updates.isEmpty():
        return changed
    relabelled = (
        lookup_stored(label_updates.select(key)).drop("change").join(label_updates, key)
    )
    return changed.filter(is_newer).unionByName(checkpointed(relabelled))


def _is_before_cutoff(cut: date) -> Column:
    return F.col("created_at") < midnight(cut)


def _get_baseline_records(df: DataFrame, key: str) -> DataFrame:
    return get_latest_records(df, key).withColumn("change", F.lit("kept"))


def _get_lines_for_loads(items: DataFrame, loads: DataFrame) -> DataFrame:
    return lookup_join(items, loads, ["order_id", "created_at"])
