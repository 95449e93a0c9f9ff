"""Maintain the most ordered products per seven-day sliding window from the order item stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.calendar import broadcast_dates
from tillhouse.operators.partitions import task_count_for_rows
from tillhouse.operators.versions import top_per_group
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec, by_month_of_date
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

WINDOW_DAYS = 7

TRENDING_PRODUCTS = TableSpec(
    "live_trending_products",
    "window_start date, place int, product_id string, order_count bigint",
    sort_by=("window_start", "place"),
    partition=by_month_of_date("window_month", "window_start"),
)

PRODUCT_ORDER_OCCURRENCES = TableSpec(
    "stg_product_sightings",
    "day date, product_id string, order_id string",
    sort_by=("day",),
    partition=by_month_of_date("load_month", "day"),
    appended=True,
)


def stream_trending_products(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    places: int = 10,
) -> DataFrame:
    """Maintain the top products by distinct order count for every seven-day window of load time.

    A sliding window in the state store would hold every row seven times. Instead, each row is
    staged once, and each batch re-ranks its affected windows using the surrounding days' rows.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    trending_table = warehouse.table(TRENDING_PRODUCTS)
    staging_table = warehouse.table(PRODUCT_ORDER_OCCURRENCES)

    def upsert_rankings(batch_df: DataFrame, batch_name: str) -> None:
        repartitioned_df = batch_df.repartition(
            task_count_for_rows(spark, batch_df.count()), *batch_df.columns
        )
        staging_table.append(repartitioned_df.distinct(), batch_name)
        batch_dates = checkpointed(batch_df.select("day").distinct())
        affected_windows = _expand_date_range(batch_dates, WINDOW_DAYS - 1, 0).toDF(
            "window_start"
        )
        required_dates = _expand_date_range(
            batch_dates, WINDOW_DAYS - 1, WINDOW_DAYS - 1
        )
        occurrences = staging_table.read(staging_table.partitions_of(required_dates))
        order_counts = count_orders_per_window(
            occurrences.join(broadcast_dates(required_dates), "day", "left_semi")
        )
        order_counts = order_counts.join(
            broadcast_dates(affected_windows), "window_start", "left_semi"
        )
        sort_order = [F.desc("order_count"), "product_id"]
        top_products = top_per_group(order_counts, ["window_start"], sort_order, places)
        trending_table.upsert(top_products, affected_windows, on=["window_start"])

    items = Shop(spark, source_dir).stream("raw_order_items", pace.files_per_batch)
    occurrence_stream = items.select(
        utc_date("created_at").alias("day"), "product_id", "order_id"
    )
    run_stream(
        occurrence_stream, trending_table.spec.name, warehouse, pace, upsert_rankings
    )
    return trending_table.read()


def count_orders_per_window(occurrences: DataFrame) -> DataFrame:
    """Count distinct orders per product and sliding window, omitting windows with no orders.

    A product-order occurrence counts only in windows that exclude the pair's previous occurrence,
    which makes the counts additive. They are pre-aggregated by day, leaving few rows per product,
    then exploded into their windows. Task count scales with the input to keep task size bounded.
    """
    spark = occurrences.sparkSession
    row_count = occurrences.count()
    previous_date = F.lag("day").over(
        Window.partitionBy("product_id", "order_id").orderBy("day")
    )
    window_starts = F.sequence(F.date_sub("day", F.col("windows") - 1), F.col("day"))
    return (
        occurrences.repartition(
            task_count_for_rows(spark, row_count), "product_id", "order_id"
        )
        .withColumn(
            "windows", F.least(F.datediff("day", previous_date), F.lit(WINDOW_DAYS))
        )
        .filter("windows > 0")
        .groupBy("product_id", "day", "windows")
        .count()
        .repartition(task_count_for_rows(spark, row_count * WINDOW_DAYS), "product_id")
        .select("product_id", "count", F.explode(window_starts).alias("window_start"))
        .groupBy("window_start", "product_id")
        .agg(F.sum("count").alias("order_count"))
    )


def _expand_date_range(
    dates: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    date_range = F.sequence(
        F.date_sub("day", days_before), F.date_add("day", days_after)
    )
    return dates.select(F.explode(date_range).alias("day")).distinct()
