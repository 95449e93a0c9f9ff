"""Customer profiles: master data, purchase history and identity resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, customer_sales
from tillhouse.functions.money import MONEY_TYPE, money_sum
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop


def customer_360_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the latest master data and current order history of everyone who registered or bought."""
    shop = Shop(spark, source_dir)
    return build_profiles(shop.customers(), customer_sales(shop.orders()), shop.items())


def build_profiles(
    customers: DataFrame, sales: DataFrame, items: DataFrame
) -> DataFrame:
    """Build customer profiles. `usual_device` has the most orders; ties break alphabetically."""
    device_totals = sales.groupBy("customer_id", "device_type").agg(
        F.count("*").alias("orders"),
        F.sum("net").alias("net"),
        F.max("order_day").alias("day"),
    )
    device_sort_key = F.when(
        F.isnotnull("device_type"), F.struct(-F.col("orders"), "device_type")
    )
    order_history = device_totals.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        money_sum("net").alias("total_spent"),
        F.max("day").alias("last_order_date"),
        F.min(device_sort_key)["device_type"].alias("usual_device"),
    )
    product_counts = (
        current_lines(sales, items)
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("distinct_products"))
    )
    return (
        order_history.join(product_counts, "customer_id", "left")
        .join(get_latest_records(customers, "customer_id"), "customer_id", "full")
        .select(
            "customer_id",
            F.isnotnull("created_at").alias("is_registered"),
            "email",
            "country",
            "is_premium",
            "registration_date",
            F.zeroifnull("total_orders").alias("total_orders"),
            F.zeroifnull("total_spent").cast(MONEY_TYPE).alias("total_spent"),
            F.zeroifnull("distinct_products").alias("distinct_products"),
            "last_order_date",
            "usual_device",
        )
    )


def favorite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's top category by units purchased."""
    shop = Shop(spark, source_dir)
    return get_favorite_categories(
        current_lines(customer_sales(shop.orders()), shop.items())
    )


def get_favorite_categories(lines: DataFrame) -> DataFrame:
    """Select each customer's top category as recorded on order lines; ties break alphabetically."""
    category_totals = (
        lines.filter(F.col("category") != "")
        .groupBy("customer_id", "category")
        .agg(F.sum("quantity").alias("units"))
    )
    return category_totals.groupBy("customer_id").agg(
        F.min(F.struct(-F.col("units"), "category"))["category"].alias(
            "favorite_category"
        ),
        F.max("units").alias("category_quantity"),
        F.sum("units").alias("total_quantity"),
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked by shared email addresses to deduplicate customers."""
    return group_accounts(Shop(spark, source_dir).customers())


def group_accounts(customers: DataFrame) -> DataFrame:
    """Label each account with its group's minimum ID and size. Historical emails also match."""
    normalised_email = F.translate(
        F.trim("email"), ascii_uppercase, ascii_lowercase
    ).alias("address")
    account_emails = customers.filter(F.col("email").contains("@")).select(
        "customer_id", normalised_email
    )
    # Link each account to the minimum account ID for its email to avoid generating all pairs.
    min_ids = account_emails.groupBy("address").agg(
        F.min("customer_id").alias("first_account")
    )
    edges = lookup_join(account_emails, min_ids, ["address"]).select(
        "customer_id", "first_account"
    )

    members = checkpointed(connected_components(edges)).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        customers.select("customer_id")
        .distinct()
        .join(lookup_join(members, group_sizes, ["group_id"]), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
