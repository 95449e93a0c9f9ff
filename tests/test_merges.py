"""Test that incrementally maintained tables reach the same state regardless of batching."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_same_rows, run_duckdb_query, values
from tests.support.runs import list_data_files, stopped
from tests.support.shops import SourceFolder, at, line, make_order
from tests.support.tangle import write_fuzz_tables, generate_fuzz_tables
from tillhouse.definitions import get_reference_sql
from tillhouse.ingest.merges import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    merge_customers,
    merge_order_items,
    merge_orders,
)
from tillhouse.sales.incremental import (
    CURRENT_DAILY_SALES,
    ORDER_STATES,
    IncrementalDailySales,
    daily_sales_incremental,
)
from tillhouse.sources.shop import Shop
from tillhouse.streaming.alerts import AMOUNT_HISTORIES, stream_order_alerts
from tillhouse.streaming.customers import (
    CUSTOMER_TOTALS,
    LATEST_ORDERS,
    stream_customer_state,
)


def test_merge_moves_updated_order_to_new_partition_after_failure(
    spark, shop, warehouse
):
    shop.land(
        "raw_orders",
        [make_order("moved", "2025-01-10"), make_order("still", "2025-02-10")],
    )
    merge_orders(spark, shop.path, warehouse)
    february_files = list_data_files(warehouse, CURRENT_ORDERS, "order_month=202502")

    shop.land(
        "raw_orders",
        [make_order("moved", "2025-03-10", loaded="2025-12-05"), make_order("new")],
    )
    with stopped(CURRENT_ORDERS):
        merge_orders(spark, shop.path, warehouse)
    merged_df = merge_orders(spark, shop.path, warehouse)
    assert values(merged_df, "order_id", "order_month", "change") == [
        ("moved", 202503, "updated"),
        ("new", 202512, "inserted"),
        ("still", 202502, "kept"),
    ]
    assert (
        list_data_files(warehouse, CURRENT_ORDERS, "order_month=202502")
        == february_files
    )


def test_merge_ignores_replayed_and_stale_batches(spark, shop, warehouse, tmp_path):
    stale_batch = SourceFolder(tmp_path / "older")
    stale_batch.land(
        "raw_customers",
        [{"customer_id": "c", "age": 1, "created_at": at("2025-01-01")}],
    )
    stale_batch.land("raw_order_items", [line("o", "dropped", loaded="2025-01-01")])
    shop.land("raw_customers", [{"customer_id": "c", "created_at": at("2025-12-31")}])
    shop.land("raw_order_items", [line("o", "listed twice")] * 2)

    for batch in (stale_batch, shop, shop, stale_batch):
        customers_df = merge_customers(spark, batch.path, warehouse)
        items_df = merge_order_items(spark, batch.path, warehouse)
    assert values(customers_df, "age", "change") == [(None, "updated")]
    assert values(items_df, "product_id") == ["listed twice"] * 2


@pytest.mark.parametrize(
    ("merge", "table"),
    [(merge_customers, "raw_customers"), (merge_orders, "raw_orders")],
)
def test_merging_out_of_order_batches_matches_single_batch(
    spark, shop, warehouse, merge, table
):
    rows = sorted(
        generate_fuzz_tables(seed=1)[table], key=lambda row: row["created_at"]
    )
    shop.land(table, rows)
    for batch_id in range(3):
        batch = SourceFolder(Path(shop.path, str(batch_id)))
        batch.land(table, rows[batch_id::3])
        merged_df = merge(spark, batch.path, warehouse)
    assert_same_rows(merged_df, run_duckdb_query(get_reference_sql(merge), shop.path))


@pytest.mark.parametrize(
    ("job", "specs"),
    [
        (merge_customers, [CURRENT_CUSTOMERS]),
        (stream_customer_state, [CUSTOMER_TOTALS, LATEST_ORDERS]),
        (stream_order_alerts, [AMOUNT_HISTORIES]),
    ],
)
def test_small_batch_appends_rows_without_rewriting_existing_files(
    spark, shop, warehouse, job, specs
):
    def run_batch(num_customers: int, day: str) -> tuple[set, int]:
        customer_ids = [str(i) for i in range(num_customers)]
        shop.land(
            "raw_customers",
            [{"customer_id": c, "created_at": at(day)} for c in customer_ids],
        )
        shop.land(
            "raw_orders",
            [make_order(day + c, day, customer_id=c) for c in customer_ids],
        )
        job(spark, shop.path, warehouse)
        files = {file for spec in specs for file in list_data_files(warehouse, spec)}
        return files, sum(warehouse.read(spec).count() for spec in specs)

    initial_files, initial_row_count = run_batch(2_000, "2025-01-01")
    files, row_count = run_batch(100, "2025-12-01")
    assert initial_files < files and 100 <= row_count - initial_row_count <= 200


@pytest.mark.parametrize(
    "dying", [CURRENT_DAILY_SALES, ORDER_STATES], ids=lambda spec: spec.name
)
def test_daily_sales_applies_late_updates_after_failure(spark, shop, warehouse, dying):
    order_dates = {
        "cancelled": "2025-01-10",
        "moved": "2025-02-10",
        "still": "2025-04-10",
    }
    shop.land(
        "raw_orders",
        [make_order(order_id, day) for order_id, day in order_dates.items()],
    )
    shop.land(
        "raw_order_items",
        [line(order_id, loaded=day) for order_id, day in order_dates.items()],
    )
    daily_sales_incremental(spark, shop.path, warehouse)
    april_files = list_data_files(warehouse, CURRENT_DAILY_SALES, "sales_month=202504")

    cancelled_order = make_order(
        "cancelled", "2025-01-10", loaded="2025-12-10", status="cancelled"
    )
    shop.land(
        "raw_orders",
        [cancelled_order, make_order("moved", "2025-03-10", loaded="2025-12-10")],
    )
    with stopped(dying):
        daily_sales_incremental(spark, shop.path, warehouse)
    daily_sales_df = daily_sales_incremental(spark, shop.path, warehouse)
    assert values(daily_sales_df, "date", "total_orders") == [
        (date(2025, 3, 10), 1),
        (date(2025, 4, 10), 1),
    ]
    assert (
        list_data_files(warehouse, CURRENT_DAILY_SALES, "sales_month=202504")
        == april_files
    )


def test_daily_sales_counts_line_items_from_lagging_or_partial_loads(
    spark, shop, warehouse
):
    shop.land(
        "raw_orders",
        [make_order("early", "2025-12-10"), make_order("late", "2025-12-20")],
    )
    for quantity in (1, 2):
        shop.land(
            "raw_order_items", [line("early", quantity=quantity, loaded="2025-12-10")]
        )
        daily_sales_df = daily_sales_incremental(spark, shop.path, warehouse)
    assert values(daily_sales_df, "total_items_sold") == [3]


def test_daily_sales_includes_late_arriving_files(spark, shop, warehouse):
    for day in ("2025-12-20", "2025-12-19"):
        shop.land("raw_orders", [make_order(day, day)])
        shop.land("raw_order_items", [line(day, loaded=day)])
        daily_sales_df = daily_sales_incremental(spark, shop.path, warehouse)
    assert values(daily_sales_df, "date") == [date(2025, 12, 19), date(2025, 12, 20)]


def test_daily_sales_from_out_of_order_batches_matches_full_recompute(
    spark, shop, warehouse
):
    sales = IncrementalDailySales(warehouse)
    source = Shop(spark, write_fuzz_tables(shop, seed=1).path)
    batch_id = F.pmod(F.xxhash64("created_at"), 2)
    for order_batch_id, item_batch_id in ((0, 1), (1, 0), (0, 1)):
        orders_df = source.orders()
        items_df = source.items()
        sales.apply(
            orders_df.filter(batch_id == order_batch_id),
            items_df.filter(batch_id == item_batch_id),
        )
    expected = run_duckdb_query(get_reference_sql(daily_sales_incremental), shop.path)
    assert_same_rows(sales.days.read(), expected)
