"""The product mart and its supporting metrics, all computed from the raw layer as loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import get_raw_sales_lines
from tillhouse.functions.moments import moment_sums
from tillhouse.functions.money import cents, from_cents, money_sum
from tillhouse.operators.surrogates import surrogate_key
from tillhouse.products.classes import with_abc_class, with_xyz_class
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

PRODUCT_MART = TableSpec(
    "dwh_product_performance",
    """product_id string, product_name string, category string, total_sold_quantity bigint,
    total_revenue decimal(18,2), total_orders bigint, avg_rating double, return_rate double,
    abc_category string, xyz_category string""",
    sort_by=("product_id",),
    stamp="updated_at",
)


def product_performance(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild dwh_product_performance: units, revenue, orders and the ABC and XYZ classes.

    Rating and return rate are set to 0 in this table; separate jobs compute them.
    """
    shop = Shop(spark, source_dir)
    placeholders = {"avg_rating": F.lit(0.0), "return_rate": F.lit(0.0)}
    products = classify_products(shop.orders(), shop.items()).withColumns(placeholders)
    return (warehouse or scratch_warehouse(spark)).rebuild(PRODUCT_MART, products)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all-time units, revenue and distinct orders per product."""
    shop = Shop(spark, source_dir)
    return sales_per_product(shop.orders(), shop.items())


def monthly_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units, revenue and distinct orders per product and month, for inventory planning."""
    shop = Shop(spark, source_dir)
    return sales_per_product_month(shop.orders(), shop.items())


def product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's ABC class with its rank and cumulative share on the Pareto curve."""
    return with_abc_class(
        product_sales(spark, source_dir).select("product_id", "total_revenue")
    )


def product_xyz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's XYZ class with its monthly demand variability metrics."""
    return demand_stability(monthly_product_sales(spark, source_dir))


def abc_xyz_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product count and revenue for each cell of the ABC-XYZ matrix."""
    revenue = money_sum("monthly_revenue").alias("total_revenue")
    products = demand_stability(monthly_product_sales(spark, source_dir), revenue)
    return class_grid(with_abc_class(products.select("total_revenue", "xyz_category")))


def sales_per_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the lines of completed orders by product."""
    return (
        get_raw_sales_lines(orders, items)
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("total_sold_quantity"),
            money_sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def sales_per_product_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the lines of completed orders by product and UTC order month."""
    return (
        get_raw_sales_lines(orders, items, _sale_month())
        .groupBy("product_id", "sale_month")
        .agg(
            F.sum("units").alias("monthly_quantity"),
            money_sum("revenue").alias("monthly_revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def demand_stability(monthly_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each product's XYZ class from `monthly_quantity`, along with any `extra_aggs`."""
    moments = moment_sums(F.col("monthly_quantity"))
    return with_xyz_class(
        monthly_sales.groupBy("product_id").agg(*extra_aggs, *moments)
    )


def classify_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute sales totals and the ABC and XYZ classes per product.

    Each product takes the minimum name and category across its lines. A compact surrogate key,
    `label`, replaces those text columns until the lines are pre-aggregated. The subtotals and the
    text lookup are then repartitioned by product, so both remaining aggregations share one shuffle.
    """
    text_cols = ("product_name", "category")
    label_lookup = checkpointed(items.select("product_id", *text_cols).distinct())
    label_key = surrogate_key(label_lookup, text_cols, within=["product_id"])
    sum_aggs = [F.sum(c).alias(c) for c in ("monthly_quantity", "revenue")]
    shared_aggs = [
        F.sum("orders").alias("orders"),
        *(F.min(c).alias(c) for c in text_cols),
    ]
    subtotals = (
        _subtotals(
            get_raw_sales_lines(
                orders, items.withColumn("label", label_key), _sale_month()
            )
        )
        .unionByName(
            label_lookup.withColumn("label", label_key), allowMissingColumns=True
        )
        .repartition("product_id")
        .groupBy("product_id", "sale_month", "label")
        .agg(*sum_aggs, *shared_aggs)
    )
    products = demand_stability(
        # Drop lookup rows with no matching subtotal: they appear in no completed order.
        subtotals.filter(F.isnotnull("orders")),
        *shared_aggs,
        F.sum("monthly_quantity").alias("total_sold_quantity"),
        money_sum("revenue").alias("total_revenue"),
    )
    return with_abc_class(products.withColumnRenamed("orders", "total_orders"))


def class_grid(products: DataFrame) -> DataFrame:
    """Pivot to one row per ABC class, with product count and revenue columns per XYZ class."""
    abc_classes = products.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list("ABC"))).alias("abc_category")
    )
    xyz_filters = {name.lower(): F.col("xyz_category") == name for name in "XYZ"}
    return (
        products.unionByName(abc_classes, allowMissingColumns=True)
        .groupBy("abc_category")
        .agg(
            *(
                F.count_if(cond).alias(f"{name}_products")
                for name, cond in xyz_filters.items()
            ),
            *(
                money_sum(F.when(cond, F.col("total_revenue"))).alias(f"{name}_revenue")
                for name, cond in xyz_filters.items()
            ),
        )
    )


def _subtotals(lines: DataFrame) -> DataFrame:
    """Compute each product's `monthly_quantity`, `revenue` per label and distinct `orders`.

    An amended order can appear in two months, so distinct order counts are not additive across
    months. The first two grouping sets compute sums and distinct orders in one pass over the
    lines; the next two separate monthly totals from label totals. Each row carries only the
    measures of its own grouping set through the shuffle.
    """
    keys = ["product_id", "sale_month", "label"]
    is_by_month = F.grouping("sale_month") == 0
    has_month = F.isnotnull("sale_month")
    return (
        lines.groupingSets([keys, ["product_id", "order_id"]], *keys, "order_id")
        .agg(
            F.sum(F.when(is_by_month & has_month, F.col("units"))).alias("units"),
            F.sum(F.when(is_by_month & has_month, cents("revenue"))).alias("cents"),
        )
        .groupingSets([["product_id", "sale_month"], ["product_id", "label"]], *keys)
        .agg(
            F.sum(F.when(is_by_month, F.col("units"))).alias("monthly_quantity"),
            from_cents(F.sum(F.when(~is_by_month, F.col("cents")))).alias("revenue"),
            F.count("order_id").alias("orders"),
        )
        .filter(has_month | ~is_by_month)
    )


def _sale_month() -> Column:
    return F.trunc("order_day", "month").alias("sale_month")
