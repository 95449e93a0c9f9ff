"""Approximate quantiles, heavy hitters and ABC classes from bounded-size summaries."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import completed
from tillhouse.functions.dates import utc_month
from tillhouse.functions.labels import first_match, or_unknown
from tillhouse.functions.money import cents, from_cents
from tillhouse.operators.running import log_bucket
from tillhouse.products.classes import ABC_PERCENT
from tillhouse.products.mart import sales_per_product
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
CLASS_TOLERANCE_PERCENT = 1
BUCKETS_PER_REFINEMENT = 1_000


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and shipping country."""
    return estimate_quantiles(Shop(spark, source_dir).orders())


def estimate_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate net amount quantiles over completed order rows, without deduplication.

    Each estimate is an observed value with a rank error of at most 0.05%.
    """
    estimates = F.percentile_approx(
        cents("net"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    month = utc_month("order_date").alias("order_month")
    return (
        completed(orders)
        .groupBy(month, or_unknown("shipping_address_country"))
        .agg(
            F.count("*").alias("order_rows"),
            *(
                from_cents(estimates[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_top_products(
    spark: SparkSession, source_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent products in each month's item rows without counting every product."""
    return heavy_hitters(Shop(spark, source_dir).items(), share)


def heavy_hitters(items: DataFrame, share: float) -> DataFrame:
    """Return all products with at least `share` of a month's rows, and none below `share` / 2.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is
    sized for an error below `share` / 4, and the threshold is midway between the two bounds.
    """
    k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(num_counters)
    )
    return (
        items.groupBy(utc_month("created_at").alias("load_month"))
        .agg(top_k.alias("top"), F.count("*").alias("month_lines"))
        .select(
            "load_month",
            F.inline("top").alias("product_id", "approx_lines"),
            "month_lines",
        )
        .filter(F.col("approx_lines") >= F.col("month_lines") * share * 0.75)
    )


def approx_product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign ABC classes to a very large catalog by two estimated revenue cutoffs, with no sort."""
    shop = Shop(spark, source_dir)
    return classify_by_cutoffs(sales_per_product(shop.orders(), shop.items()))


def classify_by_cutoffs(products: DataFrame) -> DataFrame:
    """Classify products with positive revenue. Boundary error is at most 1% of total revenue."""
    with_revenue = products.filter(F.col("total_revenue") > 0).select(
        "product_id", "total_revenue"
    )
    with_revenue = checkpointed(with_revenue)
    revenue = cents("total_revenue")
    histogram = _revenue_histogram(with_revenue, log_bucket(revenue))
    rules = [
        (revenue > _estimate_cutoff(with_revenue, histogram, percent), category)
        for category, percent in ABC_PERCENT.items()
        if histogram
    ]
    return with_revenue.withColumn("abc_category", first_match(rules, "C"))


def _revenue_histogram(products: DataFrame, bucket_id: Column) -> list[Row]:
    """Collect revenue in cents per bucket, highest bucket first (at most a few thousand rows)."""
    revenue = cents("total_revenue")
    buckets = products.groupBy(bucket_id).agg(
        F.min(revenue).alias("low"),
        F.max(revenue).alias("high"),
        F.sum(revenue).alias("revenue"),
    )
    return sorted(buckets.collect(), key=lambda row: -row.high)


def _estimate_cutoff(products: DataFrame, histogram: list[Row], percent: int) -> int:
    """Return the upper bound of the bucket where cumulative revenue exceeds `percent` of the total.

    The bucket is subdivided until its revenue is within tolerance or it holds one distinct value.
    """
    total = sum(row.revenue for row in histogram)
    revenue_above = 0
    while True:
        offsets = accumulate((row.revenue for row in histogram), initial=revenue_above)
        revenue_above, bucket = next(
            (offset, row)
            for offset, row in zip(offsets, histogram, strict=False)
            if (offset + row.revenue) * 100 > total * percent
        )
        if (
            bucket.low == bucket.high
            or bucket.revenue * 100 <= total * CLASS_TOLERANCE_PERCENT
        ):
            return bucket.high
        revenue = cents("total_revenue")
        width = math.ceil((bucket.high - bucket.low) / BUCKETS_PER_REFINEMENT)
        bucket_products = products.filter(revenue.between(bucket.low, bucket.high))
        histogram = _revenue_histogram(
            bucket_products, F.floor((revenue - bucket.low) / width)
        )
