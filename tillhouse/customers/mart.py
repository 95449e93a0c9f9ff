"""Customer mart: a snapshot of each buyer's RFM metrics per run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.customers.segments import (
    RFM_THRESHOLDS,
    RfmThresholds,
    days_since,
    rfm_score,
    segment,
)
from tillhouse.facts import completed, exclude_guests
from tillhouse.functions.dates import midnight
from tillhouse.functions.money import divide_money, money_sum, ratio
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import Partitioning, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

CUSTOMER_MART = TableSpec(
    "dwh_customer_360",
    """customer_id string, first_order_date date, last_order_date date,
    days_since_last_order bigint, total_orders bigint, total_spent decimal(18,2),
    avg_order_value decimal(18,2), favorite_category string, customer_segment string,
    rfm_score string, churn_probability double""",
    sort_by=("customer_id",),
    partition=Partitioning("run_date", "date", lambda: F.col("run_date")),
    stamp="updated_at",
)

LATEST_VERSIONS_VIEW = "dwh_customer_360_current"
LATEST_VERSIONS_SQL = """
    SELECT * EXCEPT (age)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC) AS age
        FROM {table}
    )
    WHERE age = 1
"""


def customer_rfm(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write RFM metrics and segments to dwh_customer_360; return each customer's latest version."""
    warehouse = warehouse or scratch_warehouse(spark)
    scored = score_customers(Shop(spark, source_dir).orders(), run_date)
    write_mart_version(warehouse, scored, run_date)
    return publish_latest_versions(warehouse).select(scored.columns)


def customer_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    earlier_runs: int = 3,
) -> DataFrame:
    """Backfill monthly snapshots of the customer mart and flag the current versions.

    Each run reads only rows loaded before its run date, so later loads never alter a snapshot.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    orders = Shop(spark, source_dir).orders()
    for snapshot_date in [
        *(months_before(run_date, n) for n in range(earlier_runs, 0, -1)),
        run_date,
    ]:
        snapshot_orders = orders.filter(F.col("created_at") < midnight(snapshot_date))
        write_mart_version(
            warehouse, score_customers(snapshot_orders, snapshot_date), snapshot_date
        )
    publish_latest_versions(warehouse)
    latest_run_date = F.max("run_date").over(Window.partitionBy("customer_id"))
    return warehouse.read(CUSTOMER_MART).select(
        "customer_id",
        "run_date",
        "days_since_last_order",
        "total_orders",
        "total_spent",
        "customer_segment",
        (F.col("run_date") == latest_run_date).alias("is_current"),
    )


def rfm_segment_summary(
    spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarise size, spend, frequency and recency for each customer mart segment."""
    return summarise_segments(
        score_customers(Shop(spark, source_dir).orders(), run_date)
    )


def score_customers(
    orders: DataFrame, run_date: date, thresholds: RfmThresholds = RFM_THRESHOLDS
) -> DataFrame:
    """Build customer mart rows from completed orders as loaded (not deduplicated).

    Favorite category and churn probability are placeholders; separate jobs compute them.
    """
    totals = (
        exclude_guests(completed(orders))
        .groupBy("customer_id")
        .agg(
            F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("last_order_date"),
            days_since(F.max("order_day"), run_date)
            .cast("bigint")
            .alias("days_since_last_order"),
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("net").alias("total_spent"),
            divide_money(F.sum("net"), F.count("*")).alias("avg_order_value"),
        )
    )
    recency = F.col("days_since_last_order")
    frequency = F.col("total_orders")
    return totals.withColumns(
        {
            "favorite_category": F.lit(""),
            "customer_segment": segment(recency, frequency),
            "rfm_score": rfm_score(
                recency, frequency, F.col("total_spent"), thresholds
            ),
            "churn_probability": F.lit(0.0),
        }
    )


def write_mart_version(warehouse: Warehouse, scored: DataFrame, run_date: date) -> None:
    """Write the `run_date` partition. A rerun overwrites only that partition."""
    snapshot = scored.withColumn("run_date", F.lit(run_date))
    warehouse.table(CUSTOMER_MART).replace_partitions(snapshot)


def publish_latest_versions(warehouse: Warehouse) -> DataFrame:
    """Publish the view of each customer's latest version and return its rows."""
    return warehouse.offer_view(
        LATEST_VERSIONS_VIEW, CUSTOMER_MART, LATEST_VERSIONS_SQL
    )


def summarise_segments(scored: DataFrame) -> DataFrame:
    """Aggregate scored customers to one row per non-empty segment."""
    customer_count = F.count("*")
    return scored.groupBy("customer_segment").agg(
        customer_count.alias("customer_count"),
        ratio(customer_count, F.sum(customer_count).over(Window.partitionBy())).alias(
            "customer_share"
        ),
        money_sum("total_spent").alias("total_spent"),
        ratio(F.sum("total_spent"), customer_count).alias("avg_spent"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("days_since_last_order").alias("avg_recency_days"),
    )
