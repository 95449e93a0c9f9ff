"""Loads a batch of feed records into the raw layer and quarantines invalid records.

Each load reads its feed table from `source_dir`, or the text files in `files` if provided.
Previously loaded records are skipped before parsing, and unchanged files are not read. Loads are
therefore idempotent: retrying after a failure, resubmitting a batch or rerunning on a feed that has
grown never appends a record twice. Each load returns a report, read lazily from the warehouse, with
the stored row or reject reason for every input record.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest import raw_layer, validation
from tillhouse.ingest.register import IngestRegistry
from tillhouse.sources import schemas
from tillhouse.sources.arrivals import FileTracker
from tillhouse.sources.feeds import read_text_records, with_customer_fields
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import LOAD_ID, Table, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.sources.writes import run_concurrently

log = logging.getLogger(__name__)

# Deduplication keys. A file's timestamp doesn't identify its lines, so the file key omits it.
SAME_IN_TABLE = ("feed_id", "received_at")
SAME_IN_FILE = ("file_name", "feed_id")


@dataclass(frozen=True)
class FeedRoute:
    """A feed, its validation function, and the target tables for accepted and rejected records."""

    feed: str
    check: Callable[[DataFrame], DataFrame]
    accepted: TableSpec
    rejected: TableSpec


PRODUCTS_ROUTE = FeedRoute(
    "product_feed",
    validation.check_products,
    raw_layer.RAW_PRODUCTS,
    raw_layer.build_quarantine_spec("products"),
)
CUSTOMERS_ROUTE = FeedRoute(
    "customer_feed",
    lambda records: validation.validate_customers(with_customer_fields(records)),
    raw_layer.RAW_CUSTOMERS,
    raw_layer.build_quarantine_spec(
        "customers", f"{schemas.CUSTOMER_FEED}, body string"
    ),
)
ORDERS_ROUTE = FeedRoute(
    "order_feed",
    validation.check_orders,
    raw_layer.RAW_ORDERS,
    raw_layer.build_quarantine_spec("orders"),
)
ORDER_ITEMS_ROUTE = FeedRoute(
    "order_feed",
    validation.check_order_lines,
    raw_layer.RAW_ORDER_ITEMS,
    raw_layer.build_quarantine_spec(
        "order_items", f"{schemas.TEXT_FEED}, order_id string, line_number int"
    ),
)


def load_products(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append product CSV records to raw_products and quarantine invalid ones."""
    return _load(
        PRODUCTS_ROUTE, source_dir, files, warehouse or scratch_warehouse(spark)
    )


def load_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append customer text records to raw_customers and quarantine invalid ones."""
    return _load(
        CUSTOMERS_ROUTE, source_dir, files, warehouse or scratch_warehouse(spark)
    )


def load_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append JSON orders to raw_orders, partitioned by month, and quarantine invalid ones."""
    return _load(ORDERS_ROUTE, source_dir, files, warehouse or scratch_warehouse(spark))


def load_order_items(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append line items from JSON orders to raw_order_items and quarantine invalid ones."""
    return _load(
        ORDER_ITEMS_ROUTE, source_dir, files, warehouse or scratch_warehouse(spark)
    )


def load_feed_batch(
    feed: DataFrame, route: FeedRoute, warehouse: Warehouse
) -> DataFrame:
    """Load records with feed-assigned IDs and return the load report."""
    _store_new_records(feed, SAME_IN_TABLE, route, warehouse)
    return _build_load_report(feed.select(*SAME_IN_TABLE), route, warehouse)


def load_files(folder: str, route: FeedRoute, warehouse: Warehouse) -> DataFrame:
    """Load lines from a folder's new and modified files; return the load report for all files."""
    tracker = FileTracker(folder, warehouse.progress(f"files_of_{route.accepted.name}"))
    if tracker.paths:
        lines = read_text_records(warehouse.spark, folder, tracker.paths)
        with create_scratch_folder(warehouse.spark, "lines") as scratch:
            _store_new_records(
                materialize_to_parquet(lines, scratch), SAME_IN_FILE, route, warehouse
            )
        tracker.note()
    return _build_load_report(
        read_text_records(warehouse.spark, folder).select("feed_id"), route, warehouse
    )


def _load(
    route: FeedRoute, source_dir: str, files: str | None, warehouse: Warehouse
) -> DataFrame:
    if files:
        return load_files(files, route, warehouse)
    return load_feed_batch(
        Shop(warehouse.spark, source_dir).table(route.feed), route, warehouse
    )


def _store_new_records(
    feed: DataFrame, dedup_keys: Sequence[str], route: FeedRoute, warehouse: Warehouse
) -> None:
    """Validate new records once, write them to the raw or quarantine table, and register them."""
    raw = warehouse.table(route.accepted)
    quarantine = warehouse.table(route.rejected)
    registry = IngestRegistry(warehouse, route.accepted)
    new = registry.unknown(feed, dedup_keys)
    pending_loads = registry.unsettled()
    load_id = registry.start()
    lineage_cols = _get_lineage_columns(raw)
    is_valid = F.isnull("reject_reason")

    def append(table: Table, df: DataFrame) -> None:
        if pending_loads:
            written = table.stored().filter(F.col(LOAD_ID).isin(pending_loads))
            time_cols = (
                {"created_at", "received_at"} if "received_at" in dedup_keys else set()
            )
            df = df.join(
                written,
                [*lineage_cols, *time_cols.intersection(df.columns)],
                "left_anti",
            )
        table.append(df, load_id)

    accepted = F.struct(
        *lineage_cols, "typed.*", F.col("received_at").alias("created_at")
    )
    results = route.check(new).select(
        is_valid.alias("is_good"),
        F.when(is_valid, accepted).alias("accepted"),
        F.when(~is_valid, F.struct(quarantine.columns)).alias("rejected"),
    )
    with create_scratch_folder(warehouse.spark, "delivery") as folder:
        results = materialize_to_parquet(results, folder)
        n_valid, n_invalid = results.agg(
            F.count_if("is_good"), F.count_if(~F.col("is_good"))
        ).first()
        outputs = [
            (n_valid, raw, results.filter("is_good").select("accepted.*")),
            (n_invalid, quarantine, results.filter("NOT is_good").select("rejected.*")),
        ]
        append_tasks = (
            partial(append, table, df) for count, table, df in outputs if count
        )
        run_concurrently(warehouse.spark, append_tasks)
    registry.finish(
        load_id,
        new if n_valid + n_invalid or not new.isEmpty() else None,
        [raw, quarantine],
    )
    n_loaded = raw.read_load(load_id).count() if pending_loads else n_valid
    log.info(
        "%s: checked %d, loaded %d, rejected %d",
        raw.spec.name,
        n_valid + n_invalid,
        n_loaded,
        n_invalid,
    )


def _build_load_report(
    input_keys: DataFrame, route: FeedRoute, warehouse: Warehouse
) -> DataFrame:
    raw = warehouse.table(route.accepted)
    quarantine = warehouse.table(route.rejected)
    raw_keys = input_keys.withColumnRenamed("received_at", "created_at")
    stored = (
        raw.read().join(raw_keys, raw_keys.columns, "left_semi").select(raw.columns)
    )
    rejected = quarantine.read().join(input_keys, input_keys.columns, "left_semi")
    reasons = rejected.select(*_get_lineage_columns(raw), "reject_reason")
    return stored.unionByName(reasons, allowMissingColumns=True)


def _get_lineage_columns(raw: Table) -> list[str]:
    return [name for name in raw_layer.LINEAGE_COLUMNS if name in raw.columns]
