"""Scorecards: the product and customer marts with their placeholder columns populated.

The daily pipeline leaves these columns unpopulated to avoid depending on auxiliary sources or a
trained model. The scorecards join in the jobs' computed values and can run on their own schedule.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers.mart import CUSTOMER_MART, score_customers
from tillhouse.customers.profile import favorite_category
from tillhouse.learning.customers import churn_probability
from tillhouse.products.feedback import product_ratings, return_rate
from tillhouse.products.mart import PRODUCT_MART, classify_products
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

PRODUCT_SCORECARD = replace(PRODUCT_MART, name="dwh_product_scorecard")
CUSTOMER_SCORECARD = replace(
    CUSTOMER_MART, name="dwh_customer_scorecard", partition=None
)


def product_scorecard(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild dwh_product_scorecard: the product mart with actual ratings and return rates.

    Missing values stay null, since 0 would imply a bad rating or no returns.
    """
    shop = Shop(spark, source_dir)
    scorecard = (
        classify_products(shop.orders(), shop.items())
        .join(product_ratings(spark, source_dir), "product_id", "left")
        .join(return_rate(spark, source_dir), "product_id", "left")
    )
    return (warehouse or scratch_warehouse(spark)).rebuild(PRODUCT_SCORECARD, scorecard)


def customer_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild dwh_customer_scorecard: the customer mart with favorite category and churn risk.

    Both come from current sales, and are null for a customer whose orders were all cancelled.
    """
    scorecard = (
        score_customers(Shop(spark, source_dir).orders(), run_date)
        .drop("favorite_category", "churn_probability")
        .join(favorite_category(spark, source_dir), "customer_id", "left")
        .join(churn_probability(spark, source_dir, run_date), "customer_id", "left")
    )
    return (warehouse or scratch_warehouse(spark)).rebuild(
        CUSTOMER_SCORECARD, scorecard
    )
