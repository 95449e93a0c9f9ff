"""Star schema for dashboard drill-down: a fact table at order-product grain and two dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.money import cents, from_cents, money_sum
from tillhouse.operators.partitions import task_count_for_rows
from tillhouse.operators.timeline import as_of_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources import schemas
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import ORDER_MONTH, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

CUSTOMER_DIMENSION = TableSpec(
    "dim_customers", schemas.RAW_CUSTOMERS, ("customer_id", "created_at")
)
PRODUCT_DIMENSION = TableSpec(
    "dim_products", schemas.RAW_PRODUCTS, ("product_id", "created_at")
)
SALES_FACTS = TableSpec(
    "fact_sales",
    """order_id string, product_id string, customer_id string, order_date timestamp,
    customer_version timestamp, product_version timestamp, quantity bigint,
    gross_amount decimal(18,2), allocated_discount decimal(18,2), allocated_shipping decimal(18,2),
    net_revenue decimal(18,2)""",
    sort_by=("order_date", "order_id"),
    partition=ORDER_MONTH,
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "discount_amount",
    "shipping_cost",
)


def sales_star_schema(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild fact_sales and its dimensions, allocating discounts and shipping across products.

    Each fact row references the customer and product versions that were valid at order time.
    """
    shop, warehouse = Shop(spark, source_dir), warehouse or scratch_warehouse(spark)

    def rebuild_and_join_dim(
        facts: DataFrame, entity: str, spec: TableSpec, df: DataFrame
    ) -> DataFrame:
        key = f"{entity}_id"
        version = F.col("created_at").alias(f"{entity}_version")
        dimension = warehouse.rebuild(spec, _deduplicate_and_sort(df, spec.sort_by))
        return as_of_join(
            facts, dimension.select(key, "created_at", version), key, "order_date"
        )

    # All line items of an order share a customer version, so look it up before joining the items.
    sales = get_current_sales(shop.orders()).select(*ORDER_COLUMNS)
    sales = rebuild_and_join_dim(
        sales, "customer", CUSTOMER_DIMENSION, shop.customers()
    )
    facts = build_sales_facts(sales, shop.items())
    facts = rebuild_and_join_dim(facts, "product", PRODUCT_DIMENSION, shop.products())
    # Derive net revenue last to keep the column out of any shuffle by product.
    net_revenue = F.col("gross_amount") - F.col("allocated_discount")
    return warehouse.rebuild(SALES_FACTS, facts.withColumn("net_revenue", net_revenue))


def build_sales_facts(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per sale and product, with its allocated discount and shipping.

    Line items are shuffled once, by order. The join, aggregation and ranking reuse that
    partitioning.
    """
    # Double the row count because each task holds both the raw line items and their fact rows.
    num_tasks = task_count_for_rows(items.sparkSession, 2 * items.count())
    facts = (
        current_lines(sales, items, num_tasks)
        .groupBy(*sales.columns, "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            money_sum("total_price").alias("gross_amount"),
        )
    )
    facts = _allocate_pro_rata(facts, "discount_amount", "allocated_discount")
    return _allocate_pro_rata(facts, "shipping_cost", "allocated_shipping")


def _deduplicate_and_sort(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Drop exact duplicates using the single shuffle and sort that a sorted table already needs."""
    other_cols = [name for name in df.columns if name not in sort_by]
    return get_latest_records(df.repartitionByRange(*sort_by), *sort_by, *other_cols)


def _allocate_pro_rata(facts: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Allocate an order's `amount_col` pro rata by gross amount, or equally if none is positive.

    Uses the largest remainder method to preserve the total: shares are truncated to whole cents,
    and leftover cents go to the rows with the largest remainders.
    """
    by_order = Window.partitionBy("order_id")
    clamped_gross = F.greatest(cents("gross_amount"), F.lit(0))
    total = F.zeroifnull(cents(amount_col))
    weight = F.when(F.max(clamped_gross).over(by_order) > 0, clamped_gross).otherwise(1)
    fraction_cols = {
        "_part": F.col("_weight").cast("decimal(18,0)")
        * F.abs(total).cast("decimal(18,0)"),
        "_whole": F.sum("_weight").over(by_order),
    }
    rank = F.row_number().over(
        by_order.orderBy(F.desc(F.expr("_part % _whole")), "product_id")
    )
    gets_extra_cent = rank <= F.abs(total) - F.sum("_cut").over(by_order)
    share = F.col("_cut") + gets_extra_cent.cast("int")
    return (
        facts.withColumn("_weight", weight)
        .withColumns(fraction_cols)
        .withColumn("_cut", F.expr("_part div _whole"))
        .select(
            *facts.columns,
            from_cents(F.when(total < 0, -share).otherwise(share)).alias(output_col),
        )
    )
