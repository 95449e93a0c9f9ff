"""Year-over-year changes in product ABC classes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import current_lines, get_current_sales
from tillhouse.functions.dates import YOY_WEEKDAY_LAG_DAYS
from tillhouse.functions.money import money_sum
from tillhouse.products.classes import with_abc_class
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop

LATEST, PREVIOUS = 0, 1


def abc_migration(
    spark: SparkSession,
    source_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    period_days: int = YOY_WEEKDAY_LAG_DAYS,
) -> DataFrame:
    """Return products whose ABC class over the last 52 weeks differs from the year before.

    The mart's all-time class hides these changes: a former best seller stays in 'A' and a
    growing new product stays in 'C'.
    """
    shop = Shop(spark, source_dir)
    period = F.floor((F.datediff(F.lit(run_date), "order_day") - 1) / period_days)
    sales = get_current_sales(shop.orders()).withColumn("period", period)
    return class_changes(
        current_lines(sales.filter(period.isin(LATEST, PREVIOUS)), shop.items())
    )


def class_changes(lines: DataFrame) -> DataFrame:
    """Classify each `period` independently and return the products whose class changed.

    A product with no lines in a period gets the class 'None' for that period.
    """
    revenues = lines.groupBy("product_id", "period").agg(
        money_sum("total_price").alias("total_revenue")
    )

    def build_period_aggs(period: int, prefix: str) -> list[Column]:
        in_period = F.col("period") == period
        abc_class = F.coalesce(
            F.max(F.when(in_period, F.col("abc_category"))), F.lit("None")
        )
        revenue = money_sum(F.when(in_period, F.col("total_revenue")))
        return [abc_class.alias(f"{prefix}_class"), revenue.alias(f"{prefix}_revenue")]

    return (
        with_abc_class(revenues, within=["period"])
        .groupBy("product_id")
        .agg(*build_period_aggs(PREVIOUS, "from"), *build_period_aggs(LATEST, "to"))
        .filter(F.col("from_class") != F.col("to_class"))
    )
