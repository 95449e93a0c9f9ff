"""Tests for rerunning the revenue ledger, mart reconciliation and personal data erasure jobs."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.support.comparison import assert_same_rows, run_duckdb_query, values
from tests.support.runs import list_data_files, stopped
from tests.support.shops import at, line, make_order
from tillhouse.definitions import get_reference_sql
from tillhouse.ingest.erasure import ERASURE_AUDIT, erase_lapsed_customers
from tillhouse.ingest.raw_layer import RAW_CUSTOMERS, RAW_ORDERS
from tillhouse.quality.reconciliation import MART_DIFFERENCES, mart_reconciliation
from tillhouse.sales.daily import daily_sales
from tillhouse.sales.ledger import LEDGER, revenue_as_of, revenue_ledger


def test_ledger_stays_append_only_after_failure_and_late_arriving_update(
    spark, shop, warehouse
):
    placed_at = "2025-10-05"
    cancelled_order = make_order(
        "o", placed_at, loaded="2025-12-05", status="cancelled"
    )
    shop.land("raw_orders", [make_order("o", placed_at), cancelled_order])
    revenue_ledger(spark, shop.path, warehouse)
    files_before = set(list_data_files(warehouse, LEDGER))

    shop.land(
        "raw_orders",
        [make_order("o", placed_at, 25, loaded="2025-11-05"), cancelled_order],
    )
    with stopped(LEDGER, "_record"):
        revenue_ledger(spark, shop.path, warehouse)
    ledger_df = revenue_ledger(spark, shop.path, warehouse)
    assert_same_rows(
        ledger_df, run_duckdb_query(get_reference_sql(revenue_ledger), shop.path)
    )
    assert files_before < set(list_data_files(warehouse, LEDGER))
    for as_of, expected_revenue in {
        "2025-11-04": [10],
        "2025-11-05": [25],
        "2025-12-05": [],
    }.items():
        assert (
            values(revenue_as_of(warehouse, at(as_of)), "revenue") == expected_revenue
        )


def test_reconciliation_reports_unexplained_difference_for_stale_marts(
    spark, shop, warehouse
):
    shop.land("raw_orders", [make_order("first")])
    shop.land("raw_order_items", [line("first"), line("second", price=7)])
    mart_reconciliation(spark, shop.path, warehouse)
    assert values(warehouse.read(MART_DIFFERENCES), "unexplained") == [0, 0, 0]

    shop.land("raw_orders", [make_order("second", total=5)])
    daily_sales(spark, shop.path, warehouse)
    mart_reconciliation(spark, shop.path, warehouse)
    assert values(warehouse.read(MART_DIFFERENCES), "mart", "unexplained") == [
        ("dwh_customer_360", -5),
        ("dwh_product_performance", -7),
        ("stg_daily_sales", 0),
    ]


def test_erasure_rerun_after_failure_preserves_rows_and_removes_pii(
    spark, shop, warehouse
):
    last_order_dates = {"lapsed": "2024-12-31 23:59:59", "active": "2025-01-01"}
    for customer_id, placed_at in last_order_dates.items():
        city = f"{customer_id} town"
        shop.land(
            "raw_orders",
            [
                make_order(
                    customer_id,
                    placed_at,
                    customer_id=customer_id,
                    shipping_address_city=city,
                )
            ],
        )
        versions = (
            {"created_at": at(loaded_at)} for loaded_at in ("2024-01-01", "2025-12-01")
        )
        shop.land(
            "raw_customers",
            [row | {"customer_id": customer_id, "city": city} for row in versions],
        )
    with stopped(RAW_ORDERS, "_publish"):
        erase_lapsed_customers(spark, shop.path, warehouse)

    result_df = erase_lapsed_customers(spark, shop.path, warehouse)
    counts = values(result_df, "is_erased", "stored_rows", "values_after")
    assert counts == [(False, 3, 3), (True, 3, 0)]
    all_files = Path(urlparse(warehouse.root.path).path).rglob("part-*.parquet")
    assert not any(
        "lapsed town" in str(pq.ParquetFile(f).read().to_pylist()) for f in all_files
    )

    files_before = [
        list_data_files(warehouse, spec) for spec in (RAW_CUSTOMERS, RAW_ORDERS)
    ]
    erase_lapsed_customers(spark, shop.path, warehouse)
    assert [
        list_data_files(warehouse, spec) for spec in (RAW_CUSTOMERS, RAW_ORDERS)
    ] == files_before
    audit_rows = values(warehouse.read(ERASURE_AUDIT), "customer_id", "run_date")
    assert audit_rows == [("lapsed", date(2026, 1, 1))]
