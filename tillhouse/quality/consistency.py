"""Referential integrity and reconciliation checks across the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import aggregate_latest_loads
from tillhouse.functions.money import MONEY_TYPE, money_sum
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.shop import Shop


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report keys with no match in the related raw table, which joins would silently drop."""
    shop = Shop(spark, source_dir)
    orders, items = shop.orders(), shop.items()
    checks = [
        find_orphan_keys("order_without_items", orders, items, "order_id"),
        find_orphan_keys("items_without_order", items, orders, "order_id"),
        find_orphan_keys("unknown_customer", orders, shop.customers(), "customer_id"),
        find_orphan_keys("unknown_product", items, shop.products(), "product_id"),
    ]
    return reduce(DataFrame.union, checks)


def find_orphan_keys(
    check_name: str, df: DataFrame, ref_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null values of `key` that occur in `df` but not in `ref_df`.

    Both tables share one aggregation, so each task holds one entry per key and avoids a sort.
    """
    key_value = F.col(key).alias("key_value")
    source_keys = df.select(key_value, "created_at", F.lit(False).alias("is_partner"))
    ref_keys = ref_df.select(key_value, F.lit(True).alias("is_partner"))
    orphans = (
        source_keys.unionByName(ref_keys, allowMissingColumns=True)
        .filter(F.isnotnull("key_value"))
        .groupBy("key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_seen_at"),
            F.bool_or("is_partner").alias("has_partner"),
        )
        .filter("NOT has_partner")
        .drop("has_partner")
    )
    return orphans.select(F.lit(check_name).alias("check_name"), "*")


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders with inconsistent totals.

    An order is reported if its total differs from the sum of its lines, or if any line total
    differs from quantity times unit price.
    """
    shop = Shop(spark, source_dir)
    return reconcile_totals(shop.orders(), shop.items())


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile the latest version of every order that has lines, to the cent."""
    has_price_mismatch = F.col("total_price") != F.col("quantity") * F.col("unit_price")
    line_totals = aggregate_latest_loads(
        items,
        F.count("*").alias("line_count"),
        money_sum("total_price").alias("line_total"),
        F.count_if(has_price_mismatch).alias("bad_lines"),
    )
    difference = (F.col("total_amount") - F.col("line_total")).cast(MONEY_TYPE)
    return (
        get_latest_records(orders, "order_id")
        .join(line_totals, "order_id")
        .filter((difference != 0) | (F.col("bad_lines") > 0))
        .select(
            "order_id",
            "status",
            "total_amount",
            "line_count",
            "line_total",
            difference.alias("difference"),
            "bad_lines",
        )
    )
