"""Current product catalog snapshot and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.timeline import with_next, with_previous
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.schemas import RAW_PRODUCTS
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

CURRENT_PRODUCTS = TableSpec(
    "current_products",
    f"{RAW_PRODUCTS}, version_count bigint, first_loaded_at timestamp",
    sort_by=("product_id",),
)

PRICE_HISTORY = TableSpec(
    "dwh_product_price_history",
    """product_id string, valid_from timestamp, valid_to timestamp, unit_price decimal(10,2),
    unit_cost decimal(10,2), is_current boolean""",
    sort_by=("product_id", "valid_from"),
)


def latest_products(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild current_products with the latest record for each product, active or not."""
    snapshot = deduplicate_catalog(Shop(spark, source_dir).products())
    return (warehouse or scratch_warehouse(spark)).rebuild(CURRENT_PRODUCTS, snapshot)


def deduplicate_catalog(products: DataFrame) -> DataFrame:
    """Return the latest record per product. Nulls are not filled from older versions."""
    version_stats = products.groupBy("product_id").agg(
        F.count_distinct("created_at").alias("version_count"),
        F.min("created_at").alias("first_loaded_at"),
    )
    return get_latest_records(products, "product_id").join(version_stats, "product_id")


def product_price_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild dwh_product_price_history, the SCD Type 2 history of product prices and costs."""
    periods = price_periods(Shop(spark, source_dir).products())
    return (warehouse or scratch_warehouse(spark)).rebuild(PRICE_HISTORY, periods)


def price_periods(products: DataFrame) -> DataFrame:
    """Return one validity period per price or cost change. `valid_to` is exclusive."""
    pricing = F.col("terms")
    versions = products.select(
        "product_id",
        F.col("created_at").alias("valid_from"),
        F.struct("unit_price", "unit_cost").alias("terms"),
    ).distinct()
    changes = (
        with_previous(versions, "product_id", "valid_from", pricing, "old_terms")
        .filter(~pricing.eqNullSafe(F.col("old_terms")))
        .drop("old_terms")
    )
    return with_next(
        changes, "product_id", "valid_from", F.col("valid_from"), "valid_to"
    ).select(
        "product_id",
        "valid_from",
        "valid_to",
        "terms.*",
        F.isnull("valid_to").alias("is_current"),
    )
