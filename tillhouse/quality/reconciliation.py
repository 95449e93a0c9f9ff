"""Reconcile revenue across the three marts to the cent and audit the stored tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.mart import (
    CUSTOMER_MART,
    customer_rfm,
    publish_latest_versions,
)
from tillhouse.facts import completed
from tillhouse.functions.money import cents, from_cents, money_sum, net_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.products.mart import PRODUCT_MART, product_performance
from tillhouse.sales.daily import DAILY_SALES, daily_sales
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

MART_DIFFERENCES = TableSpec(
    "audit_mart_differences",
    "mart string, unexplained decimal(18,2)",
    sort_by=("mart",),
    stamp="checked_at",
)


def mart_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reconcile monthly revenue across the customer mart, daily sales and the product mart.

    Missing marts are built first. Any difference between stored and expected revenue, e.g. from a
    stale or partially written mart, is logged and saved to audit_mart_differences.
    """
    shop = Shop(spark, source_dir)
    warehouse = warehouse or scratch_warehouse(spark)
    builders = {
        CUSTOMER_MART: partial(customer_rfm, run_date=run_date),
        DAILY_SALES: daily_sales,
        PRODUCT_MART: product_performance,
    }
    for spec, build in builders.items():
        if not warehouse.table(spec).folder.names():
            build(spark, source_dir, warehouse)

    bridge = checkpointed(revenue_bridge(shop.orders(), shop.items()))
    differences = warehouse.rebuild(
        MART_DIFFERENCES, _unexplained_differences(warehouse, bridge)
    )
    for mart, amount in differences.collect():
        log.log(
            logging.WARNING if amount else logging.INFO,
            "%s: %s unexplained",
            mart,
            amount,
        )
    return bridge


def revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each mart's monthly revenue and the reconciling amounts, without deduplication.

    Both join inputs are reduced to the required data before the shuffle. Line items are summed as
    integer cents because partial decimal sums take several times more space.
    """
    all_loads = F.sum("load")
    latest = F.max_by("load", "created_at")
    line_totals = (
        items.groupBy("order_id", "created_at")
        .agg(F.sum(cents("total_price")).alias("load"))
        .groupBy("order_id")
        .agg(
            from_cents(all_loads).alias("all_lines"),
            from_cents(all_loads - latest).alias("old_lines"),
        )
    )
    sales = completed(orders).select(
        "order_id",
        F.trunc("order_day", "month").alias("order_month"),
        F.isnull("customer_id").alias("is_guest"),
        "total_amount",
        "discount_amount",
    )
    is_guest, all_lines, old_lines = map(F.col, ("is_guest", "all_lines", "old_lines"))
    net = net_amount()
    has_lines = all_lines.isNotNull()
    metrics = {
        "customer_mart_revenue": F.when(~is_guest, net),
        "guest_revenue": F.when(is_guest, net),
        "itemless_revenue": F.when(~has_lines, net),
        "daily_sales_revenue": F.when(has_lines, net),
        "discounts": F.when(has_lines, F.col("discount_amount")),
        "superseded_line_revenue": old_lines,
        "line_mismatch": all_lines - old_lines - F.col("total_amount"),
        "product_mart_revenue": all_lines,
    }
    return (
        lookup_join(sales, line_totals, ["order_id"], "left")
        .groupBy("order_month")
        .agg(*(money_sum(amount).alias(name) for name, amount in metrics.items()))
    )


def _unexplained_differences(warehouse: Warehouse, bridge: DataFrame) -> DataFrame:
    def reconcile(spec: TableSpec, stored: DataFrame, expected_col: str) -> DataFrame:
        amounts = stored.union(bridge.select(-F.col(expected_col))).toDF("amount")
        return amounts.agg(
            F.lit(spec.name).alias("mart"), money_sum("amount").alias("unexplained")
        )

    def read_revenue(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).select("total_revenue")

    customer_spend = publish_latest_versions(warehouse).select("total_spent")
    return (
        reconcile(CUSTOMER_MART, customer_spend, "customer_mart_revenue")
        .union(reconcile(DAILY_SALES, read_revenue(DAILY_SALES), "daily_sales_revenue"))
        .union(
            reconcile(PRODUCT_MART, read_revenue(PRODUCT_MART), "product_mart_revenue")
        )
    )
