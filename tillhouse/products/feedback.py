"""Customer feedback metrics per product: return rates and review ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.money import ratio
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.shop import Shop

LOWEST_RATING = 1
HIGHEST_LOW_RATING = 2
HIGHEST_RATING = 5


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fraction of each product's sold units that were returned."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return match_returns(lines, shop.table("order_returns"))


def match_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Match returns to sold lines and compute the return rate per product.

    Unmatched returns are dropped, and returned quantity is capped at the quantity ordered.
    """
    keys = ["order_id", "product_id"]
    is_positive = F.col("quantity") > 0
    sold = lines.filter(is_positive).select(*keys, F.col("quantity").alias("sold"))
    returned = (
        returns.filter(is_positive)
        .distinct()
        .select(*keys, F.col("quantity").alias("back"))
    )
    returned_quantity = F.sum(F.least("sold", F.zeroifnull("back")))
    return (
        sold.unionByName(returned, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"))
        .filter(F.isnotnull("sold"))
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("sold_quantity"),
            returned_quantity.alias("returned_quantity"),
            ratio(returned_quantity, F.sum("sold")).alias("return_rate"),
        )
    )


def product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's mean rating and low-rating count, counting edited reviews once."""
    return summarise_reviews(Shop(spark, source_dir).table("product_reviews"))


def summarise_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate the latest version of each review by product.

    A review whose latest version is invalid is dropped, with no fallback to older versions.
    """
    rating = F.col("rating")
    return (
        get_latest_records(
            reviews, "review_id", ties=[F.desc("rating"), F.desc("product_id")]
        )
        .filter(
            F.isnotnull("product_id") & rating.between(LOWEST_RATING, HIGHEST_RATING)
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(rating).alias("avg_rating"),
            F.count_if(rating <= HIGHEST_LOW_RATING).alias("low_ratings"),
            F.max("created_at").alias("last_review_at"),
        )
    )
