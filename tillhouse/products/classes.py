"""Product classification by revenue (ABC) and by monthly demand variability (XYZ)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_match
from tillhouse.functions.moments import MOMENT_COLUMNS, Moments
from tillhouse.functions.money import MONEY_TYPE, ratio
from tillhouse.operators.running import pareto_curve
from tillhouse.sources.scratch import checkpointed

# Inclusive upper bound on cumulative revenue percentage per class; anything higher is 'C'.
ABC_PERCENT = {"A": 80, "B": 95}
# Inclusive upper bound on the coefficient of variation per class; anything higher is 'Z'.
XYZ_VARIATION = {"X": 0.25, "Y": 0.5}


def with_abc_class(
    products: DataFrame,
    within: Sequence[str] = (),
    bounds: Mapping[str, int] = ABC_PERCENT,
) -> DataFrame:
    """Add rank, cumulative revenue, cumulative share and ABC class based on `total_revenue`.

    Cumulative revenue includes the product itself and all products tied with it, so a product
    that crosses a bound is assigned to the next class.
    """
    cumulative = F.col("cumulative").cast(MONEY_TYPE)
    total = F.col("group_total").cast(MONEY_TYPE)
    rules = [
        (cumulative * 100 <= total * percent, label)
        for label, percent in bounds.items()
    ]
    return pareto_curve(checkpointed(products), within, "total_revenue").select(
        *products.columns,
        F.col("rank").alias("revenue_rank"),
        cumulative.alias("cumulative_revenue"),
        ratio(cumulative, total).alias("cumulative_share"),
        first_match(rules, "C").alias("abc_category"),
    )


def with_xyz_class(
    products: DataFrame, bounds: Mapping[str, float] = XYZ_VARIATION
) -> DataFrame:
    """Derive the coefficient of variation and XYZ class from the moments of monthly quantities.

    Only months with sales are included, so a product that sold in a single month is 'X'.
    """
    moments = Moments.of_columns()
    mean = F.col("mean_quantity")
    cv = F.col("variation_coeff")
    rules = [
        (~moments.varies_more_than(cv, max_cv), label)
        for label, max_cv in bounds.items()
    ]
    return (
        products.withColumns(
            {
                "months_sold": moments.count,
                "mean_quantity": moments.mean(),
                "stddev_quantity": moments.stddev(),
            }
        )
        .withColumn(
            "variation_coeff",
            F.when(mean > 0, F.col("stddev_quantity") / mean).otherwise(0.0),
        )
        .withColumn("xyz_category", first_match(rules, "Z"))
        .drop(*MOMENT_COLUMNS)
    )
