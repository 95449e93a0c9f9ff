"""Alerts raised from the order stream, which must arrive in `created_at` order.

Each micro-batch first appends its alerts and then updates the state for the next one. Both
writes are committed under the batch ID, so replaying a batch doesn't duplicate alerts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.anomalies.zscores import Z_THRESHOLD
from tillhouse.facts import PROCESSING, exclude_guests
from tillhouse.functions.dates import SECONDS_PER_HOUR, shift_timestamp, time_bucket
from tillhouse.functions.moments import MOMENT_COLUMNS, Moments, moment_sums, z_score
from tillhouse.functions.money import cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import running_totals
from tillhouse.sources.revisions import RevisionTable, revision_table_spec
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec, by_month
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    get_earliest_order_records,
    run_stream,
)

MIN_PRIOR_ORDERS = 10
STUCK_ORDER_TIMEOUT = timedelta(hours=72)

AMOUNT_ALERTS = TableSpec(
    "alert_order_amounts",
    """order_id string, customer_id string, created_at timestamp, total_amount decimal(10,2),
    prior_orders bigint, prior_mean double, prior_stddev double, z_score double""",
    sort_by=("created_at", "order_id"),
    appended=True,
)

# At most two rows per customer: one for their latest timestamp and one for all earlier orders.
# The next batch may have orders at that same timestamp, whose baseline must exclude it.
AMOUNT_HISTORIES = revision_table_spec(
    "stg_amount_histories",
    """customer_id string, created_at timestamp, value_count bigint, value_sum decimal(38,0),
    square_sum decimal(38,0)""",
)

TIMER_COLUMNS = """order_id string, customer_id string, total_amount decimal(10,2),
    processing_since timestamp, deadline timestamp"""
STUCK_ORDERS = TableSpec(
    "alert_stuck_orders", TIMER_COLUMNS, sort_by=("deadline", "order_id"), appended=True
)
RUNNING_TIMERS = TableSpec(
    "stg_running_timers",
    TIMER_COLUMNS,
    sort_by=("order_id",),
    partition=by_month("deadline_month", "deadline"),
)


def stream_order_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Alert when an incoming order's amount is an outlier against the customer's prior orders."""
    warehouse = warehouse or scratch_warehouse(spark)
    alerts = warehouse.table(AMOUNT_ALERTS)
    histories = RevisionTable(warehouse, AMOUNT_HISTORIES)

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        if histories.has_applied(batch_id):
            return
        customer_ids = checkpointed(batch_df.select("customer_id").distinct())
        running_moments = checkpointed(
            running_amount_moments(batch_df, histories.rows_of(customer_ids))
        )
        alerts.append(
            detect_amount_outliers(batch_df, running_moments, threshold), batch_id
        )
        histories.revise(compact_histories(running_moments), change_id=batch_id)

    orders = Shop(spark, source_dir).stream("raw_orders", pace.files_per_batch)
    new_orders = exclude_guests(
        get_earliest_order_records(orders, "customer_id", "total_amount")
    )
    run_stream(new_orders, alerts.spec.name, warehouse, pace, score_batch, "update")
    return alerts.read()


def running_amount_moments(orders: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute each customer's order amount moments at and before each timestamp."""
    group_keys = ["customer_id", "created_at"]
    moments = (
        orders.groupBy(*group_keys)
        .agg(*moment_sums(cents("total_amount")))
        .unionByName(histories)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS))
    )
    hour_bucket = time_bucket("created_at", SECONDS_PER_HOUR)
    return running_totals(
        moments, ["customer_id"], F.col("created_at"), MOMENT_COLUMNS, chunk=hour_bucket
    )


def detect_amount_outliers(
    orders: DataFrame, running_moments: DataFrame, threshold: float
) -> DataFrame:
    """Return z-score outliers whose baseline has enough prior orders and non-zero variance."""
    prior = Moments.of_columns("before_")
    amount = cents("total_amount")
    baselines = (
        running_moments.filter(prior.count >= MIN_PRIOR_ORDERS)
        .withColumns({"mean": prior.mean(), "stddev": prior.stddev()})
        .filter(F.col("stddev") > 0)
    )
    score = z_score(amount, F.col("mean"), F.col("stddev"))
    return (
        lookup_join(orders, baselines, ["customer_id", "created_at"])
        .filter(prior.is_outlier(amount, score, threshold))
        .select(
            *orders.columns,
            prior.count.alias("prior_orders"),
            (F.col("mean") / 100).alias("prior_mean"),
            (F.col("stddev") / 100).alias("prior_stddev"),
            score.alias("z_score"),
        )
    )


def compact_histories(running_moments: DataFrame) -> DataFrame:
    """Keep each customer's latest row and merge the rest into one row a microsecond earlier."""
    prior_count = F.col("before_value_count")
    latest_df = running_moments.filter(
        prior_count + F.col("value_count") == F.col("all_value_count")
    )
    prior_df = latest_df.filter(prior_count > 0).select(
        "customer_id",
        shift_timestamp("created_at", -timedelta(microseconds=1)).alias("created_at"),
        *(F.col(f"before_{name}").alias(name) for name in MOMENT_COLUMNS),
    )
    return prior_df.unionByName(latest_df.select(prior_df.columns))


def stream_stuck_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert when an order stays in processing for 72 hours without a status change.

    Each order has one timer, started by its first 'processing' row. Timers use event time (the
    maximum `created_at` seen), not the wall clock, so a backfill raises the same alerts as a
    live run.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    alerts = warehouse.table(STUCK_ORDERS)
    timer_table = warehouse.table(RUNNING_TIMERS)

    def process_timers(batch_df: DataFrame, batch_id: str) -> None:
        if timer_table.has_applied(batch_id):
            return
        max_event_micros = batch_df.agg(F.unix_micros(F.max("created_at"))).first()[0]
        timers = timer_table.read().unionByName(
            start_timers(batch_df.filter("starts_timer"))
        )
        active_timers = checkpointed(drop_stopped_timers(timers, batch_df))
        has_expired = F.unix_micros("deadline") < max_event_micros
        alerts.append(active_timers.filter(has_expired), batch_id)
        timer_table.rewrite(
            active_timers.filter(~has_expired),
            timer_table.partitions_of(timers),
            batch_id,
        )

    orders = Shop(spark, source_dir).stream("raw_orders", pace.files_per_batch)
    processing_orders = orders.filter(F.col("status") == PROCESSING)
    events = (
        get_earliest_order_records(processing_orders, "customer_id", "total_amount")
        .withColumn("starts_timer", F.lit(True))
        .unionByName(
            orders.select("order_id", "status", "created_at"), allowMissingColumns=True
        )
    )
    run_stream(events, alerts.spec.name, warehouse, pace, process_timers, "update")
    return alerts.read()


def start_timers(orders: DataFrame) -> DataFrame:
    """Create a timer for each order row, starting at its `created_at`."""
    return orders.select(
        "order_id",
        "customer_id",
        "total_amount",
        F.col("created_at").alias("processing_since"),
        shift_timestamp("created_at", STUCK_ORDER_TIMEOUT).alias("deadline"),
    )


def drop_stopped_timers(timers: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop timers whose order changed status after the start and at or before the deadline."""
    status_changes = orders.filter(F.col("status") != PROCESSING).select(
        "order_id", "created_at"
    )
    changed_at = F.col("created_at")
    within_timeout = (changed_at > F.col("processing_since")) & (
        changed_at <= F.col("deadline")
    )
    stopped_ids = (
        lookup_join(status_changes, timers, ["order_id"])
        .filter(within_timeout)
        .select("order_id")
        .distinct()
    )
    return timers.join(stopped_ids, "order_id", "left_anti")
