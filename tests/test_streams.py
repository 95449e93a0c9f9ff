"""Test that streams match their reference SQL regardless of batching, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparison import assert_same_rows, run_duckdb_query, values
from tests.support.runs import assert_files_sorted, list_data_files
from tests.support.shops import SourceFolder, at, line, make_order
from tests.support.tangle import generate_fuzz_tables
from tillhouse.definitions import get_reference_sql
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, customers, lines, metrics, orders, trending
from tillhouse.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Job -> ({source table: arrival-order column, or None for any order}, table whose write fails once)
STREAMS = {
    orders.stream_order_ingest: ({"order_feed": None}, orders.LIVE_ORDERS),
    lines.stream_order_lines: (
        {"raw_orders": "created_at", "raw_order_items": "created_at"},
        lines.PENDING_ROWS,
    ),
    metrics.realtime_metrics: ({"events": "ts"}, metrics.EVENT_METRICS),
    metrics.realtime_order_metrics: (
        {"raw_orders": "created_at"},
        metrics.ORDER_METRICS,
    ),
    customers.stream_customer_state: ({"raw_orders": None}, customers.CUSTOMER_TOTALS),
    alerts.stream_order_alerts: ({"raw_orders": "created_at"}, alerts.AMOUNT_HISTORIES),
    alerts.stream_stuck_orders: ({"raw_orders": "created_at"}, alerts.STUCK_ORDERS),
    trending.stream_trending_products: (
        {"raw_order_items": "created_at"},
        trending.PRODUCT_ORDER_OCCURRENCES,
    ),
}


def split_into_three_batches(
    rows: list[dict], sort_by: str | None, rng: Random
) -> list[list[dict]]:
    """Split rows into three uneven batches. Rows with the same timestamp may span batches."""
    if sort_by:
        rows = sorted(rows, key=lambda row: row[sort_by] or at("2000-01-01"))
    first_end, second_end = (
        int(len(rows) * rng.uniform(low, low + 0.25)) for low in (0.25, 0.6)
    )
    return [rows[:first_end], rows[first_end:second_end], rows[second_end:]]


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Fail each stream right after a write in its second batch, then restart with a third pending."""
    tables = generate_fuzz_tables(seed=3)
    original_overwrite = Table._overwrite
    writes_until_failure = {spec.name: 2 for _, spec in STREAMS.values()}

    def overwrite_then_fail(table, *args):
        original_overwrite(table, *args)
        if table.spec.name in writes_until_failure:
            writes_until_failure[table.spec.name] -= 1
            if writes_until_failure[table.spec.name] == 0:
                raise RuntimeError("simulated stop")

    def run(job, folder):
        shop = SourceFolder(folder / "shop")
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        rng, sources = Random(4), STREAMS[job][0]
        batches = {
            name: split_into_three_batches(tables[name], sort_by, rng)
            for name, sort_by in sources.items()
        }
        for name, (first, second, _) in batches.items():
            shop.land(name, first)
            shop.land(name, second)
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            job(spark, shop.path, warehouse, ONE_FILE_PER_BATCH)
        for name, (*_, third) in batches.items():
            shop.land(name, third)
        return job(spark, shop.path, warehouse, ONE_FILE_PER_BATCH).toArrow(), shop.path

    with patch.object(Table, "_overwrite", overwrite_then_fail), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp("stream"))
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_reference_sql_after_restart(job, interrupted_runs):
    result, folder = interrupted_runs[job].result()
    assert result.num_rows
    assert_same_rows(result, run_duckdb_query(get_reference_sql(job), folder))


def test_hourly_window_is_emitted_exactly_once_after_closing(spark, shop, warehouse):
    def ingest_and_get_counts(*times):
        events = [
            {"event_id": 1, "ts": at(f"2025-01-01 {time}"), "value": 1.0}
            for time in times
        ]
        shop.land("events", events)
        metrics_df = metrics.realtime_metrics(spark, shop.path, warehouse)
        return values(
            metrics_df.filter("metric_name = 'event_count'"),
            "timestamp",
            "metric_value",
        )

    assert ingest_and_get_counts("10:30", "11:59") == []
    assert ingest_and_get_counts("10:30", "10:59:30", "12:00") == [
        (at("2025-01-01 10:00"), 2.0)
    ]
    assert ingest_and_get_counts("10:45") == [(at("2025-01-01 10:00"), 2.0)]
    assert list_data_files(warehouse, metrics.EVENT_METRICS, "date=2025-01-01")
    assert_files_sorted(warehouse, metrics.EVENT_METRICS, "timestamp", "metric_name")


def test_stuck_order_timer_can_be_cancelled_at_deadline_and_never_restarts(spark, shop):
    def land_orders(day, **statuses):
        rows = [
            make_order(key, f"2025-01-{day:02d}", status=statuses[key])
            for key in statuses
        ]
        shop.land("raw_orders", rows)

    land_orders(1, stuck="processing", just_in_time="processing")
    land_orders(4, stuck="processing")
    land_orders(4, just_in_time="completed")
    land_orders(5, stuck="completed", just_in_time="processing")
    land_orders(20, other="completed")
    alerts_df = alerts.stream_stuck_orders(spark, shop.path, pace=ONE_FILE_PER_BATCH)
    assert values(alerts_df, "order_id", "deadline") == [("stuck", at("2025-01-04"))]


def test_stream_join_tolerates_lag_on_either_side_and_evicts_expired_state(
    spark, shop, warehouse
):
    def ingest_and_join(table, *rows):
        shop.land(table, rows)
        return values(lines.stream_order_lines(spark, shop.path, warehouse), "order_id")

    order_a = make_order("a", "2025-01-01")
    order_b = make_order("b", "2025-06-01")
    assert (
        ingest_and_join("raw_order_items", line("a", loaded="2025-01-01 00:01")) == []
    )
    assert ingest_and_join("raw_orders", order_a, order_b) == ["a"]
    on_time_line = line("b", loaded="2025-05-31 23:59")
    late_line = line("b", loaded="2025-06-02")
    assert ingest_and_join("raw_order_items", on_time_line, late_line) == ["a", "b"]
    assert ingest_and_join("raw_orders", order_b) == ["a", "b"]
    assert values(warehouse.read(lines.PENDING_ROWS), "order_id") == ["b"] * 3


def test_running_stream_processes_new_files(spark, shop, warehouse):
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(every="200 milliseconds")
        future = pool.submit(
            customers.stream_customer_state, spark, shop.path, warehouse, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            shop.land("raw_orders", [make_order("o")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "customer_id", "total_orders") == [("c", 1)]
