"""Current sales by catalog category: best sellers, ABC classes, margin and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales, with_catalog_category
from tillhouse.functions.dates import utc_month
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import MONEY_TYPE, money_sum, ratio
from tillhouse.operators.timeline import as_of_join
from tillhouse.operators.versions import top_per_group
from tillhouse.products.classes import with_abc_class
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop


def top_products_by_category(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products per category and month, with their revenue share."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return best_sellers(lines, shop.products(), top_n)


def best_sellers(lines: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by revenue per category and month.

    Ties are broken by ascending product ID. Revenue share is relative to the whole category,
    including products outside the top N.
    """
    group_cols = ["sale_month", "category"]
    monthly_sales = lines.groupBy(
        "product_id", utc_month("order_date").alias("sale_month")
    ).agg(
        money_sum("total_price").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    monthly_sales = checkpointed(with_catalog_category(monthly_sales, products))
    totals = monthly_sales.groupBy(*group_cols).agg(
        F.sum("revenue").alias("group_revenue")
    )
    ranked = top_per_group(
        monthly_sales, group_cols, [F.desc("revenue"), "product_id"], top_n
    )
    share = ratio(F.col("revenue"), F.col("group_revenue")).alias("revenue_share")
    return ranked.join(totals, group_cols).select(
        *group_cols, "place", "product_id", "revenue", "quantity", share
    )


def abc_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign ABC classes per category, so low-priced categories are prioritised separately."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return classify_within_categories(lines, shop.products())


def classify_within_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sold product, classifying each category independently."""
    revenues = lines.groupBy("product_id").agg(
        money_sum("total_price").alias("total_revenue")
    )
    classified = with_abc_class(
        with_catalog_category(revenues, products), within=["category"]
    )
    return classified.select(
        "product_id", "category", "total_revenue", "cumulative_share", "abc_category"
    )


def gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute margin per month, category and supplier, using the cost as of each order date."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return margins_at_historic_cost(lines, shop.products())


def margins_at_historic_cost(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute margins from an as-of join of order lines to catalog costs.

    Revenue with no known cost is reported separately and excluded from margin and margin rate.
    """
    lines_with_cost = as_of_join(
        lines.select("product_id", "order_date", "quantity", "total_price"),
        products.select(
            "product_id", "created_at", "category", "supplier", "unit_cost"
        ),
        "product_id",
        "order_date",
    )
    totals = lines_with_cost.groupBy(
        utc_month("order_date").alias("sale_month"),
        or_unknown("category"),
        or_unknown("supplier"),
    ).agg(
        money_sum("total_price").alias("revenue"),
        money_sum(F.when(F.isnull("unit_cost"), F.col("total_price"))).alias(
            "uncosted_revenue"
        ),
        money_sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
    )
    costed_revenue = F.col("revenue") - F.col("uncosted_revenue")
    margin = (costed_revenue - F.col("cost")).cast(MONEY_TYPE)
    return totals.withColumns(
        {"margin": margin, "margin_rate": ratio(margin, costed_revenue)}
    )


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the percentage change in line quantity for a 1% price increase, per category."""
    shop = Shop(spark, source_dir)
    lines = current_lines(get_current_sales(shop.orders()), shop.items())
    return estimate_elasticity(lines, shop.products())


def estimate_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a log-log regression of quantity on price with product fixed effects.

    Pooling the centred sums of each product gives the slope in a single pass over the lines.
    """
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    repriced_products = (
        lines.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_quantity, log_price).alias("sxy"),
            F.regr_sxx(log_quantity, log_price).alias("sxx"),
            (F.min("unit_price") < F.max("unit_price")).alias("was_repriced"),
        )
        .filter("was_repriced")
    )
    return (
        with_catalog_category(repriced_products, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("lines").alias("line_count"),
            ratio(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
