"""Market basket analysis. A basket is the set of distinct products in a current sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.money import ratio
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop


def basket_affinity(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that are bought together, with support, confidence and lift."""
    shop = Shop(spark, source_dir)
    return pair_affinities(
        current_lines(get_current_sales(shop.orders()), shop.items()), min_orders
    )


def pair_affinities(lines: DataFrame, min_orders: int) -> DataFrame:
    """Compute association metrics per pair. Lift above 1 means above-chance co-occurrence."""
    basket_items, basket_count = _basket_contents(lines)
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_itemsets(basket_items, min_orders, max_size=2).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        F.col("baskets").alias("pair_orders"),
    )
    for suffix in "ab":
        join_key = f"product_{suffix}"
        pairs = lookup_join(
            pairs, item_counts.toDF(join_key, f"with_{suffix}"), [join_key]
        )
    pair_orders = F.col("pair_orders")
    orders_a = F.col("with_a")
    orders_b = F.col("with_b")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        ratio(pair_orders, F.lit(basket_count)).alias("support"),
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a * basket_count / orders_b).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source_dir: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return sets of products that are often bought together, as candidates for bundles."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return bundle_candidates(lines, min_orders, max_size)


def bundle_candidates(lines: DataFrame, min_orders: int, max_size: int) -> DataFrame:
    """Return one row per frequent itemset, keyed by its sorted product IDs."""
    basket_items, basket_count = _basket_contents(lines)
    return frequent_itemsets(basket_items, min_orders, max_size).select(
        F.array_join("items", ",").alias("product_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        ratio(F.col("baskets"), F.lit(basket_count)).alias("support"),
    )


def _basket_contents(lines: DataFrame) -> tuple[DataFrame, int]:
    basket_items = (
        lines.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    basket_items = checkpointed(basket_items)
    return basket_items, basket_items.select("basket").distinct().count()
