"""Erases the PII of customers inactive beyond the retention period, preserving all sales figures.

Only the three tables in `PII_COLUMNS` are covered. Quarantined records and previously derived
tables, such as current_customers, retain their PII.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.ingest.raw_layer import RAW_CUSTOMERS, RAW_ORDERS, as_raw_rows
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources import schemas
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse

PRODUCT_REVIEWS = TableSpec(
    "product_reviews",
    schemas.PRODUCT_REVIEWS,
    ("review_id", "created_at"),
    appended=True,
)
PII_COLUMNS = {
    RAW_CUSTOMERS: ("email", "first_name", "last_name", "gender", "age", "city"),
    RAW_ORDERS: ("shipping_address_city",),
    PRODUCT_REVIEWS: ("review_text",),
}
ERASURE_AUDIT = TableSpec(
    "audit_erasures",
    "customer_id string, run_date date",
    ("customer_id",),
    appended=True,
)


def erase_lapsed_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retention_days: int = 365,
) -> DataFrame:
    """Null out the PII of long-inactive customers in every stored version of their rows.

    Tables missing from the warehouse are first copied from `source_dir`, which is never modified.
    Returns each customer's PII value counts in the source and as read back from the warehouse.
    """
    shop, warehouse = Shop(spark, source_dir), warehouse or scratch_warehouse(spark)
    tables = [warehouse.table(spec) for spec in PII_COLUMNS]
    for table in tables:
        if not table.changes_applied():
            table.append(as_raw_rows(shop.table(table.spec.name)), "copy")

    is_erased = F.col("last_activity_date") < run_date - timedelta(days=retention_days)
    pii_summary = _summarise_customer_pii(warehouse.read).withColumn(
        "is_erased", is_erased
    )
    statuses = checkpointed(
        pii_summary.select("customer_id", "last_activity_date", "is_erased")
    )
    ids_to_erase = statuses.filter("is_erased").select("customer_id")
    for table in tables:
        erase_pii(table, ids_to_erase)
    audit = warehouse.table(ERASURE_AUDIT)
    unaudited_ids = ids_to_erase.join(audit.read(), "customer_id", "left_anti")
    audit.append(
        unaudited_ids.withColumn("run_date", F.lit(run_date)), f"erasure-{uuid4().hex}"
    )

    source_summary = _summarise_customer_pii(lambda spec: shop.table(spec.name))
    before = source_summary.select(
        "customer_id", F.col("personal_values").alias("values_before")
    )
    after = _summarise_customer_pii(warehouse.read).drop("last_activity_date")
    return (
        statuses.join(after, "customer_id")
        .join(before, "customer_id", "left")
        .select(
            *statuses.columns,
            "stored_rows",
            F.zeroifnull("values_before").alias("values_before"),
            F.col("personal_values").alias("values_after"),
        )
    )


def erase_pii(table: Table, customers: DataFrame) -> None:
    """Null out the PII of `customers`, rewriting only the partitions that still contain it.

    Rows are redacted before staging, so the erased values are never copied.
    """
    erasure_flags = broadcast_if_small(customers.withColumn("is_erased", F.lit(True)))

    def with_flags(df: DataFrame) -> DataFrame:
        return lookup_join(df, erasure_flags, ["customer_id"], "left")

    affected = with_flags(table.stored()).filter(
        F.col("is_erased") & (_count_pii_values(table.spec) > 0)
    )
    partitions = table.partitions_of(affected)
    is_retained = F.isnull("is_erased")
    redacted_columns = {
        name: F.when(is_retained, F.col(name)) for name in PII_COLUMNS[table.spec]
    }
    table.rewrite(
        with_flags(table.stored(partitions)).withColumns(redacted_columns), partitions
    )


def _summarise_customer_pii(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return the last activity date, row count and PII value count for each customer.

    Only the initial sign-up, orders and reviews count as activity.
    """
    timestamp_columns = {
        RAW_CUSTOMERS: F.col("created_at").alias("signed_up"),
        RAW_ORDERS: F.col("order_date").alias("active"),
        PRODUCT_REVIEWS: F.col("created_at").alias("active"),
    }
    activity_dfs = (
        read_table(spec).select(
            "customer_id", timestamp, _count_pii_values(spec).alias("held")
        )
        for spec, timestamp in timestamp_columns.items()
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), activity_dfs
        )
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            utc_date(F.greatest(F.min("signed_up"), F.max("active"))).alias(
                "last_activity_date"
            ),
            F.count("*").alias("stored_rows"),
            F.sum("held").alias("personal_values"),
        )
    )


def _count_pii_values(spec: TableSpec) -> Column:
    return sum(F.isnotnull(name).cast("int") for name in PII_COLUMNS[spec])
