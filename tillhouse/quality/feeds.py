"""Rejection rates per feed file, for detecting faulty upstream sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest import validation
from tillhouse.sources.shop import Shop


def feed_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the invalid records in each feed file by reject reason, without loading anything."""
    shop = Shop(spark, source_dir)
    validated_feeds = {
        "raw_products": validation.check_products(shop.table("product_feed")),
        "raw_customers": validation.validate_customers(shop.table("customer_feed")),
        "raw_orders": validation.check_orders(shop.table("order_feed")),
        "raw_order_items": validation.check_order_lines(shop.table("order_feed")),
    }
    validation_results = (
        records.select(
            F.lit(target).alias("target_table"), "file_name", "reject_reason"
        )
        for target, records in validated_feeds.items()
    )
    return count_validation_results(reduce(DataFrame.union, validation_results))


def count_validation_results(validation_results: DataFrame) -> DataFrame:
    """Count rejections per target table and file. A missing key counts as a missing field."""
    reason = F.col("reject_reason")
    return validation_results.groupBy("target_table", "file_name").agg(
        F.count("*").alias("records"),
        F.count_if(reason == "malformed").alias("malformed"),
        F.count_if(reason.isin("missing_key", "missing_field")).alias("missing_field"),
        F.count_if(reason == "bad_value").alias("bad_value"),
        (F.count(reason) / F.count("*")).alias("rejected_share"),
    )
