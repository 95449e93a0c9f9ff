"""The daily pipeline: ingest the day's batch into the raw layer and rebuild the marts from it.

Missing tables are created first. Runs are idempotent: rerunning the same date resumes an
interrupted run and loads nothing twice. A run on a real warehouse requires an explicit date, since
a default would make every day look like a rerun of the first.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.anomalies.zscores import ORDER_ANOMALIES, order_anomalies
from tillhouse.cohorts.retention import COHORT_RETENTION, cohort_retention
from tillhouse.customers.mart import CUSTOMER_MART, customer_rfm
from tillhouse.forecasting.revenue import DEMAND_FORECAST, refresh_forecast
from tillhouse.ingest import loads, raw_layer
from tillhouse.plans.stages import Step, run_stages
from tillhouse.products.mart import PRODUCT_MART, product_performance
from tillhouse.sales.daily import DAILY_SALES, daily_sales
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

Stages = list[dict[TableSpec, Step]]

FEED_LOADS = {
    raw_layer.RAW_PRODUCTS: loads.load_products,
    raw_layer.RAW_CUSTOMERS: loads.load_customers,
    raw_layer.RAW_ORDERS: loads.load_orders,
    raw_layer.RAW_ORDER_ITEMS: loads.load_order_items,
}


def daily_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date | None = None,
    retries: int = 2,
    retry_seconds: float = 5.0,
) -> DataFrame:
    """Load the raw layer, then build daily sales and the five other marts; return row counts.

    `source_dir` contains the batch for `run_date` as four typed tables.
    """
    with _warehouse_context(spark, warehouse, run_date) as (warehouse, run_date):

        def load_table(spec: TableSpec) -> None:
            raw_rows = raw_layer.as_raw_rows(Shop(spark, source_dir).table(spec.name))
            warehouse.table(spec).append(raw_rows, f"delivery-{run_date}")

        stages = daily_stages(load_table, warehouse, run_date)
        return _run_pipeline(
            stages, warehouse, f"daily-run-{run_date}", retries, retry_seconds
        )


def daily_feed_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date | None = None,
    retries: int = 2,
    retry_seconds: float = 5.0,
) -> DataFrame:
    """Run the daily pipeline on untyped feeds: validate and load new records, then build the marts.

    Feeds keep growing and are loaded incrementally, so every call runs all steps.
    """
    with _warehouse_context(spark, warehouse, run_date) as (warehouse, run_date):

        def load_table(spec: TableSpec) -> None:
            FEED_LOADS[spec](spark, source_dir, warehouse)

        stages = daily_stages(load_table, warehouse, run_date)
        run_id = f"{run_date}-{uuid4().hex}"
        return _run_pipeline(
            stages, warehouse, f"daily-feed-run-{run_id}", retries, retry_seconds
        )


def daily_stages(
    load_table: Callable[[TableSpec], None], warehouse: Warehouse, run_date: date
) -> Stages:
    """Return stages mapping tables to the steps that write them. Each depends on all earlier stages."""
    master_data = (raw_layer.RAW_PRODUCTS, raw_layer.RAW_CUSTOMERS)
    order_data = (raw_layer.RAW_ORDERS, raw_layer.RAW_ORDER_ITEMS)
    # The marts read the warehouse's raw layer, which also contains the earlier batches.
    mart_args = (warehouse.spark, warehouse.root.path, warehouse)
    return [
        {spec: partial(load_table, spec) for spec in master_data},
        {spec: partial(load_table, spec) for spec in order_data},
        {DAILY_SALES: partial(daily_sales, *mart_args)},
        {
            CUSTOMER_MART: partial(customer_rfm, *mart_args, run_date),
            PRODUCT_MART: partial(product_performance, *mart_args),
            COHORT_RETENTION: partial(cohort_retention, *mart_args),
            ORDER_ANOMALIES: partial(order_anomalies, *mart_args, run_date),
            DEMAND_FORECAST: partial(refresh_forecast, warehouse),
        },
    ]


def _run_pipeline(
    stages: Stages,
    warehouse: Warehouse,
    run_name: str,
    retries: int,
    retry_seconds: float,
) -> DataFrame:
    tables = [warehouse.table(spec) for stage in stages for spec in stage]
    named_stages = [
        {spec.name: step for spec, step in stage.items()} for stage in stages
    ]
    run_stages(named_stages, warehouse.progress(run_name), retries, retry_seconds)

    counts = (
        table.read().agg(F.lit(table.spec.name), F.count("*")) for table in tables
    )
    return checkpointed(reduce(DataFrame.union, counts).toDF("table_name", "row_count"))


@contextmanager
def _warehouse_context(
    spark: SparkSession, warehouse: Warehouse | None, run_date: date | None
) -> Iterator[tuple[Warehouse, date]]:
    """Yield the warehouse and run date, defaulting to a temporary database that is dropped on exit."""
    if warehouse:
        if run_date is None:
            raise ValueError("a run on a warehouse needs its run_date")
        yield warehouse, run_date
        return
    temp_warehouse = scratch_warehouse(spark, database=f"trial_{uuid4().hex}")
    try:
        yield temp_warehouse, run_date or DEFAULT_RUN_DATE
    finally:
        spark.sql(f"DROP DATABASE {temp_warehouse.database} CASCADE")
