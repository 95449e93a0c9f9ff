"""Customer RFM quintiles, quarterly segment migration and product mix by segment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.segments import days_since, segment
from tillhouse.facts import current_lines, customer_sales, aggregate_customer_purchases
from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.running import cumulative_value_counts
from tillhouse.products.classes import with_abc_class
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop


def rfm_quintiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score recency, frequency and spend by exact quintiles instead of fixed thresholds."""
    return score_by_quintile(
        aggregate_customer_purchases(customer_sales(Shop(spark, source_dir).orders()))
    )


def score_by_quintile(totals: DataFrame) -> DataFrame:
    """Score each metric by the share of customers with a lower value, so ties get equal scores."""
    customers = checkpointed(
        totals.withColumn("last_day", F.unix_date("last_order_date"))
    )
    score_cols = {
        "r_score": "last_day",
        "f_score": "total_orders",
        "m_score": "total_spent",
    }
    scored = customers
    for score_col, metric_col in score_cols.items():
        quintile = (
            F.expr("1 + 5 * before_rows div all_rows").cast("int").alias(score_col)
        )
        quintiles = cumulative_value_counts(customers, [], metric_col).select(
            metric_col, quintile
        )
        scored = lookup_join(scored, quintiles, [metric_col])
    return scored.select(
        *totals.columns, *score_cols, F.concat_ws("", *score_cols).alias("rfm_score")
    )


def segment_migration(
    spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute customer counts and revenue per segment transition over the last quarter."""
    sales = customer_sales(Shop(spark, source_dir).orders())
    return count_segment_transitions(sales, months_before(run_date, 3), run_date)


def count_segment_transitions(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count segment transitions between two dates. New customers have `from_segment` 'None'."""
    order_day = F.col("order_day")

    def segment_as_of(cutoff: date) -> Column:
        frequency = F.count_if(order_day < cutoff)
        recency = days_since(F.max(F.when(order_day < cutoff, order_day)), cutoff)
        return F.when(frequency > 0, segment(recency, frequency)).otherwise("None")

    return (
        sales.filter(order_day < end_date)
        .groupBy("customer_id")
        .agg(
            segment_as_of(start_date).alias("from_segment"),
            segment_as_of(end_date).alias("to_segment"),
            F.sum(F.when(order_day >= start_date, F.col("net"))).alias("spent"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            money_sum("spent").alias("quarter_revenue"),
        )
    )


def segment_product_mix(
    spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cross-tabulate customer segments and ABC classes to show each segment's product mix."""
    shop = Shop(spark, source_dir)
    return crosstab_segments_and_classes(
        customer_sales(shop.orders()), shop.items(), run_date
    )


def crosstab_segments_and_classes(
    sales: DataFrame, items: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate lines by segment (based on all `sales`) and ABC class (based on line revenue)."""
    sales = checkpointed(sales.select("order_id", "customer_id", "order_day", "net"))
    recency = days_since("last_order_date", run_date)
    segments = aggregate_customer_purchases(sales).select(
        "customer_id", segment(recency, F.col("total_orders")).alias("customer_segment")
    )
    lines = checkpointed(
        current_lines(sales, items).select(
            "customer_id", "product_id", "quantity", "total_price"
        )
    )
    product_revenue = lines.groupBy("product_id").agg(
        money_sum("total_price").alias("total_revenue")
    )
    abc_classes = with_abc_class(product_revenue).select("product_id", "abc_category")
    for join_key, lookup_df in {
        "customer_id": segments,
        "product_id": abc_classes,
    }.items():
        lines = lookup_join(
            lines, broadcast_if_small(checkpointed(lookup_df)), [join_key]
        )
    return lines.groupBy("customer_segment", "abc_category").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("quantity"),
        money_sum("total_price").alias("revenue"),
    )
