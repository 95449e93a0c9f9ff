"""Datasets for the sales dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts import get_current_sales
from tillhouse.functions.dates import YOY_WEEKDAY_LAG_DAYS, months_apart
from tillhouse.functions.labels import or_unknown
from tillhouse.functions.money import MONEY_TYPE, cents, from_cents, money_sum, ratio
from tillhouse.operators.calendar import fill_date_gaps
from tillhouse.operators.partitions import task_count_for_rows
from tillhouse.operators.timeline import as_of_join
from tillhouse.sales.daily import orders_with_units, sales_figures
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

CUBE_DIMENSIONS = (
    "shipping_address_country",
    "device_type",
    "traffic_source",
    "payment_method",
)


def executive_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly and all-time orders, customers, revenue and units, as in daily sales."""
    shop = Shop(spark, source_dir)
    return summarise_months(shop.orders(), shop.items())


def summarise_months(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per month with month-over-month revenue growth, plus a 'total' row.

    Distinct customer counts aren't additive across days, so this reads orders, not daily sales.
    The unpartitioned window processes only one row per month.
    """
    periods = (
        orders_with_units(orders, items)
        .withColumn("month", F.trunc("order_day", "month"))
        .rollup("month")
        .agg(*sales_figures())
    )
    by_month = Window.orderBy("month")
    is_consecutive = months_apart(F.lag("month").over(by_month), "month") == 1
    previous_revenue = F.when(is_consecutive, F.lag("total_revenue").over(by_month))
    return periods.select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("total")).alias("period"),
        "total_orders",
        "total_customers",
        "total_revenue",
        "avg_order_value",
        "total_items_sold",
        _growth_rate(F.col("total_revenue"), previous_revenue).alias("revenue_growth"),
    )


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with moving averages, month-to-date totals and YoY growth."""
    return revenue_trends(get_current_sales(Shop(spark, source_dir).orders()))


def revenue_trends(sales: DataFrame) -> DataFrame:
    """Compute trends for each date from first to last sale. Windows process one row per day."""
    daily = sales.groupBy(F.col("order_day").alias("date")).agg(
        money_sum("net").alias("revenue")
    )
    series = fill_date_gaps(checkpointed(daily), "date", "day").fillna(0, "revenue")
    by_date = Window.orderBy("date")
    within_month = Window.partitionBy(F.trunc("date", "month")).orderBy("date")
    revenue_last_year = F.lag("revenue", YOY_WEEKDAY_LAG_DAYS).over(by_date)

    def moving_average(num_days: int) -> Column:
        window = by_date.rowsBetween(1 - num_days, 0)
        mean = F.sum("revenue").over(window).cast("double") / num_days
        return F.when(F.count("*").over(window) == num_days, mean).alias(
            f"avg_{num_days}d"
        )

    return series.select(
        "date",
        "revenue",
        moving_average(7),
        moving_average(28),
        F.sum("revenue").over(within_month).cast(MONEY_TYPE).alias("month_to_date"),
        revenue_last_year.alias("revenue_last_year"),
        _growth_rate(F.col("revenue"), revenue_last_year).alias("yearly_growth"),
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of current sales by country, device, traffic source and payment method."""
    orders = Shop(spark, source_dir).orders()
    return build_channel_cube(get_current_sales(orders), most_sales=orders.count())


def build_channel_cube(sales: DataFrame, most_sales: int | None = None) -> DataFrame:
    """Aggregate all 16 grouping sets. `rollup_level` is a bitmask of the rolled-up dimensions.

    A null dimension always means "all"; missing values are labelled 'unknown'.
    `most_sales` is an upper bound on the row count, used only to choose the number of partitions.
    If omitted, counting `sales` costs an extra scan.
    """
    num_groupings = 2 ** len(CUBE_DIMENSIONS)
    num_tasks = task_count_for_rows(
        sales.sparkSession, (most_sales or sales.count()) * num_groupings
    )
    amounts = {
        "gross_amount": "total_amount",
        "discount_amount": "discount_amount",
        "shipping_cost": "shipping_cost",
    }
    sums = [F.sum(name).alias(name) for name in ("order_count", *amounts)]
    rollup_levels = F.sequence(F.lit(0), F.lit(num_groupings - 1))
    masked_dimensions = {
        name: F.when(F.getbit("rollup_level", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    # `cube` with a distinct count would shuffle every customer once per grouping set. Instead,
    # pre-aggregate to one row per customer and channel, and explode after repartitioning.
    return (
        sales.groupBy("customer_id", *map(or_unknown, CUBE_DIMENSIONS))
        .agg(
            F.count("*").alias("order_count"),
            *(F.sum(cents(source)).alias(name) for name, source in amounts.items()),
        )
        .repartition(num_tasks, "customer_id")
        .withColumn("rollup_level", F.explode(rollup_levels))
        .withColumns(masked_dimensions)
        .groupBy("customer_id", "rollup_level", *CUBE_DIMENSIONS)
        .agg(*sums)
        .groupBy("rollup_level", *CUBE_DIMENSIONS)
        .agg(sums[0], F.count("customer_id").alias("customer_count"), *sums[1:])
        .withColumn("net_revenue", F.col("gross_amount") - F.col("discount_amount"))
        .withColumns(
            {name: from_cents(F.zeroifnull(name)) for name in (*amounts, "net_revenue")}
        )
    )


def sales_by_customer_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate current sales by customer country, age band and premium status at order time."""
    shop = Shop(spark, source_dir)
    return summarise_customer_groups(get_current_sales(shop.orders()), shop.customers())


def summarise_customer_groups(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate by customer group. Guests and not-yet-loaded customers form the all-null group."""
    customer_versions = customers.select(
        "customer_id",
        "created_at",
        "country",
        "is_premium",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
    )
    orders = sales.select("customer_id", "order_date", "net")
    return (
        as_of_join(orders, customer_versions, "customer_id", "order_date")
        .groupBy("country", "is_premium", "age_band")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum("net").alias("net_revenue"),
        )
    )


def _growth_rate(current: Column, previous: Column) -> Column:
    return ratio(current - previous, previous)
