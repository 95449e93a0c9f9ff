"""Tests for the daily pipeline and for mart tables persisted across runs."""

import logging
from collections import Counter
from datetime import date

import pytest

from tests.support.comparison import assert_same_rows, run_duckdb_query, values
from tests.support.runs import stopped
from tests.support.shops import (
    DEFAULT_TIMESTAMP,
    at,
    make_order_document,
    line,
    make_order,
    records,
)
from tests.support.tangle import write_fuzz_tables
from tillhouse.anomalies.zscores import ORDER_ANOMALIES, order_anomalies
from tillhouse.cohorts.retention import COHORT_RETENTION, cohort_retention
from tillhouse.customers.mart import CUSTOMER_MART, customer_rfm, customer_snapshots
from tillhouse.definitions import get_reference_sql
from tillhouse.forecasting.revenue import (
    DEMAND_FORECAST,
    demand_forecast,
    refresh_forecast,
)
from tillhouse.ingest.raw_layer import RAW_ORDERS
from tillhouse.plans.daily import daily_feed_run, daily_warehouse_run
from tillhouse.plans.scorecards import customer_scorecard, product_scorecard
from tillhouse.plans.stages import StageFailed, run_stages
from tillhouse.products.mart import PRODUCT_MART, product_performance
from tillhouse.sales.daily import DAILY_SALES, daily_sales
from tillhouse.sources.warehouse import Warehouse

NEW_YEAR = date(2026, 1, 1)


def test_failed_steps_retry_twice_and_block_only_downstream_stages(warehouse):
    calls = Counter()

    def make_failing_step(name, num_failures):
        def step():
            calls[name] += 1
            if calls[name] <= num_failures:
                raise OSError(name)

        return step

    stages = [
        {
            "flaky": make_failing_step("flaky", 2),
            "broken": make_failing_step("broken", 3),
        },
        {"dependent": make_failing_step("dependent", 0)},
    ]
    with pytest.raises(StageFailed, match="broken"):
        run_stages(stages, warehouse.progress("run"), retries=2, retry_seconds=0)
    assert calls == {"flaky": 3, "broken": 3}
    run_stages(stages, warehouse.progress("run"), retries=2, retry_seconds=0)
    assert calls == {"flaky": 3, "broken": 4, "dependent": 1}


def test_daily_run_recovers_from_repeated_failures(spark, shop, tmp_path):
    write_fuzz_tables(shop, seed=2)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "restarted")
    for spec, method in ((RAW_ORDERS, "_record"), (DAILY_SALES, "replace")):
        with stopped(spec, method):
            daily_warehouse_run(spark, shop.path, warehouse, NEW_YEAR, retries=0)
        assert spark.table(f"restarted.{PRODUCT_MART.name}").isEmpty()
    with stopped(PRODUCT_MART):
        daily_warehouse_run(spark, shop.path, warehouse, NEW_YEAR, retries=0)

    counts_df = daily_warehouse_run(spark, shop.path, warehouse, NEW_YEAR)
    assert_same_rows(
        counts_df, run_duckdb_query(get_reference_sql(daily_warehouse_run), shop.path)
    )
    mart_jobs = {
        DAILY_SALES: daily_sales,
        CUSTOMER_MART: customer_rfm,
        PRODUCT_MART: product_performance,
        COHORT_RETENTION: cohort_retention,
        ORDER_ANOMALIES: order_anomalies,
    }
    for spec, job in mart_jobs.items():
        expected = run_duckdb_query(get_reference_sql(job), shop.path)
        mart_df = spark.table(f"restarted.{spec.name}").dropna(subset=spec.stamp)
        assert_same_rows(mart_df.select(expected.column_names), expected)


def test_daily_runs_accumulate_loaded_data(spark, shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "two_days")
    shop.land("raw_orders", [make_order("o")])
    shop.land("raw_order_items", [line("o")])
    for day in (1, 2):
        daily_warehouse_run(spark, shop.path, warehouse, date(2026, 1, day))
    columns = ("days_since_last_order", "total_spent")
    assert values(spark.table("two_days.dwh_customer_360"), *columns) == [
        (1, 10),
        (2, 20),
    ]
    assert values(spark.table("two_days.dwh_customer_360_current"), *columns) == [
        (2, 20)
    ]


def test_incremental_feed_run_loads_each_record_exactly_once(spark, shop, warehouse):
    items = [{"product_id": "p", "quantity": 3, "unit_price": 2, "total_price": 6}]
    for run_number in (1, 2):
        payloads = [
            make_order_document(order_id=str(run_number), items=items),
            "made-up junk",
        ]
        shop.land("order_feed", records(payloads, first_id=10 * run_number))
        daily_feed_run(spark, shop.path, warehouse, NEW_YEAR)
    columns = ("total_orders", "total_revenue", "total_items_sold")
    assert values(warehouse.read(DAILY_SALES), *columns) == [(2, 20, 6)]


@pytest.mark.parametrize("run", [daily_warehouse_run, daily_feed_run])
def test_run_with_warehouse_requires_run_date(spark, shop, warehouse, run):
    with pytest.raises(ValueError, match="run_date"):
        run(spark, shop.path, warehouse)


def test_run_without_warehouse_leaves_no_database(spark, shop):
    shop.land("raw_orders", [make_order("o")])
    databases_before = spark.catalog.listDatabases()
    counts_df = daily_warehouse_run(spark, shop.path)
    assert spark.catalog.listDatabases() == databases_before
    assert ("raw_orders", 1) in values(counts_df, "table_name", "row_count")


def test_snapshots_are_idempotent_and_late_data_does_not_rewrite_history(
    spark, shop, warehouse
):
    shop.land("raw_orders", [make_order("first", "2025-11-15")])
    customer_snapshots(spark, shop.path, warehouse)
    shop.land(
        "raw_orders", [make_order("loaded late", "2025-11-20", loaded="2025-12-01")]
    )
    snapshots_df = customer_snapshots(spark, shop.path, warehouse)
    assert values(snapshots_df, "run_date", "total_orders", "is_current") == [
        (date(2025, 12, 1), 1, False),
        (date(2026, 1, 1), 2, True),
    ]


def test_run_without_anomalies_clears_anomaly_table(spark, shop, warehouse):
    shop.land(
        "raw_orders", [make_order(str(n), total=10 if n else 500) for n in range(11)]
    )
    assert values(order_anomalies(spark, shop.path, warehouse), "order_id") == ["0"]
    assert order_anomalies(spark, shop.path, warehouse, date(2026, 1, 2)).isEmpty()


def test_empty_history_keeps_previous_forecast(spark, shop, warehouse, caplog):
    caplog.set_level(logging.INFO, "tillhouse")
    shop.land("raw_orders", [make_order("o")])
    shop.land("raw_order_items", [line("o")])
    demand_forecast(spark, shop.path, warehouse)
    previous_forecast = warehouse.read(DEMAND_FORECAST).toArrow()
    assert "saved 30 rows" in caplog.text

    warehouse.rebuild(DAILY_SALES, spark.createDataFrame([], DAILY_SALES.columns))
    refresh_forecast(warehouse)
    assert "keeping the previous forecast" in caplog.text
    assert_same_rows(warehouse.read(DEMAND_FORECAST), previous_forecast)


def test_scorecards_populate_placeholder_columns(spark, shop):
    shop.land("raw_orders", [make_order("o")])
    shop.land(
        "raw_order_items", [line("o", "liked", 4, category="tea"), line("o", "unrated")]
    )
    order_return = {
        "return_id": 1,
        "order_id": "o",
        "product_id": "liked",
        "quantity": 1,
    }
    review = {
        "review_id": 1,
        "product_id": "liked",
        "rating": 5,
        "created_at": at(DEFAULT_TIMESTAMP),
    }
    shop.land("order_returns", [order_return])
    shop.land("product_reviews", [review])

    products_df = product_scorecard(spark, shop.path)
    assert values(
        products_df, "product_id", "avg_rating", "return_rate", "abc_category"
    ) == [
        ("liked", 5.0, 0.25, "A"),
        ("unrated", None, 0.0, "C"),
    ]
    (customer,) = customer_scorecard(spark, shop.path).collect()
    assert (customer.favorite_category, customer.customer_segment) == (
        "tea",
        "New Customers",
    )
    assert 0 < customer.churn_probability < 1
