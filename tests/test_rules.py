"""Test the marts' business rules at boundary values against hand-calculated results."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import as_dicts, assert_same_rows, values
from tests.support.shops import line, money, make_order
from tillhouse.anomalies.clipping import clip_daily_amounts
from tillhouse.anomalies.zscores import order_anomalies_history
from tillhouse.cohorts.retention import cohort_retention, compute_cohort_retention
from tillhouse.customers.mart import score_customers
from tillhouse.customers.segments import RfmThresholds, rfm_score, segment
from tillhouse.functions.moments import moment_sums
from tillhouse.products.classes import with_abc_class, with_xyz_class
from tillhouse.products.mart import demand_stability, product_performance
from tillhouse.sales.daily import daily_sales
from tillhouse.sources.shop import Shop


def test_segment_uses_first_matching_rule(spark):
    cases = [
        (-1, 10, "Champions"),
        (30, 10, "Champions"),
        (31, 10, "Potential Loyalists"),
        (30, 9, "Loyal Customers"),
        (30, 5, "Loyal Customers"),
        (30, 4, "Potential Loyalists"),
        (90, 1, "New Customers"),
        (90, 2, "At Risk"),
        (180, 1, "At Risk"),
        (181, 1, "Cant Lose Them"),
        (365, 1, "Cant Lose Them"),
        (366, 1, "Lost"),
    ]
    df = spark.createDataFrame(cases, "r int, f int, name string")
    segmented_df = df.withColumn("name", segment(F.col("r"), F.col("f")))
    assert values(segmented_df, "r", "f", "name") == sorted(cases)


def test_rfm_thresholds_are_inclusive(spark):
    cases = {"555": (30, 20, 5000), "111": (181, 1, 499.99), "433": (60, 5, 1000)}
    scores = [rfm_score(*map(F.lit, rfm_values)) for rfm_values in cases.values()]
    assert list(spark.range(1).select(scores).first()) == list(cases)


def test_abc_cumulative_share_includes_current_product_and_ties(spark):
    cases = {
        "ABC": (80, 15, 5),
        "AAC": (40, 40, 20),
        "BBBC": (30, 30, 30, 10),
        "C": (100,),
    }
    rows = [
        (case, money(revenue))
        for case, revenues in cases.items()
        for revenue in revenues
    ]
    products_df = spark.createDataFrame(
        rows, "case string, total_revenue decimal(18,2)"
    )
    classes = values(
        with_abc_class(products_df, within=["case"]), "case", "abc_category"
    )
    assert classes == sorted((case, label) for case in cases for label in case)


def test_xyz_thresholds_are_inclusive_and_exact(spark):
    scale = 10**16
    cases = {
        (7,): "X",
        (0, 0): "X",
        (3, 5): "X",
        (3 * scale, 5 * scale + 1): "Y",
        (1, 3): "Y",
        (scale, 3 * scale + 1): "Z",
        (1, 9): "Z",
    }
    rows = [(str(demand), quantity) for demand in cases for quantity in demand]
    demand = spark.createDataFrame(rows, "product_id string, monthly_quantity bigint")
    classes = values(demand_stability(demand), "product_id", "xyz_category")
    assert classes == sorted((str(demand), label) for demand, label in cases.items())


def test_thresholds_are_configurable(spark, shop):
    shop.land("raw_orders", [make_order("a", "2025-10-01"), make_order("b")])
    orders_df = Shop(spark, shop.path).orders()
    scored_df = score_customers(
        orders_df, date(2026, 1, 1), RfmThresholds(spend=(40, 20, 10, 5))
    )
    assert values(scored_df, "rfm_score") == ["524"]
    assert values(compute_cohort_retention(orders_df, followed=1), "month_number") == [
        0
    ]

    df = spark.createDataFrame(
        [(money(1),), (money(3),)], "total_revenue decimal(18,2)"
    )
    assert values(with_abc_class(df, bounds={"A": 50, "B": 75}), "abc_category") == [
        "B",
        "C",
    ]
    moments_df = df.agg(*moment_sums(F.col("total_revenue")))
    assert values(with_xyz_class(moments_df, {"X": 0.5, "Y": 1}), "xyz_category") == [
        "X"
    ]


def test_daily_sales_avoid_join_fanout_and_exclude_orders_without_lines(spark, shop):
    duplicate = make_order("repeated", total=10.01, customer_id=None)
    shop.land(
        "raw_orders",
        [make_order("no lines"), make_order("plain", total=10), duplicate, duplicate],
    )
    lines = [line("plain", quantity=2), line("plain", quantity=3), line("repeated")]
    shop.land("raw_order_items", lines)
    assert as_dicts(daily_sales(spark, shop.path)) == [
        {
            "date": date(2025, 12, 31),
            "total_orders": 2,
            "total_revenue": money(30.02),
            "total_customers": 1,
            "avg_order_value": money(10.01),
            "total_items_sold": 7,
        }
    ]


def test_order_amended_across_months_counts_as_one_order_per_product(spark, shop):
    shop.land(
        "raw_orders", [make_order("o", "2025-01-31"), make_order("o", "2025-02-01")]
    )
    shop.land(
        "raw_order_items", [line("o", quantity=2), line("o", product_name="kettle")]
    )
    columns = ("product_name", "total_sold_quantity", "total_revenue", "total_orders")
    assert values(product_performance(spark, shop.path), *columns) == [
        ("kettle", 6, 60, 1)
    ]


def test_cohorts_start_at_first_completed_order_and_are_tracked_for_twelve_months(
    spark, shop
):
    months = {"a": ["2024-03", "2025-02", "2025-03"], "b": ["2024-03"], "c": []}
    rows = [
        make_order(customer_id + month, f"{month}-01", customer_id=customer_id)
        for customer_id, repeat_months in months.items()
        for month in ["2024-02", *repeat_months]
    ]
    shop.land("raw_orders", [*rows, make_order("x", "2024-01-05", status="cancelled")])
    retention_df = cohort_retention(spark, shop.path)
    assert values(retention_df, "cohort_month", "month_number", "retention_rate") == [
        (date(2024, 2, 1), 0, 100.0),
        (date(2024, 2, 1), 1, 66.67),
        (date(2024, 2, 1), 12, 33.33),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark, shop):
    totals = {
        "2025-01-01": [0.1] * 9 + [99_999_999.99],
        "2025-01-02": [10] * 10 + [100],
        "2025-01-03": [100] * 10 + [10],
        "2025-01-04": [0.07] * 30,
    }
    rows = [
        make_order(f"{day}/{n}", day, total)
        for day in totals
        for n, total in enumerate(totals[day])
    ]
    shop.land("raw_orders", rows)
    assert values(order_anomalies_history(spark, shop.path), "order_id", "z_score") == [
        ("2025-01-02/10", pytest.approx(math.sqrt(10))),
        ("2025-01-03/10", pytest.approx(-math.sqrt(10))),
    ]


@pytest.mark.parametrize("amounts_per_task", [1, 4, 1000])
def test_iterative_clipping_detects_masked_outliers(spark, amounts_per_task):
    amounts = [10, 11] * 10 + [50, -1_000, 100_000]
    rows = [
        (str(n), date(2025, 1, 1), money(amount)) for n, amount in enumerate(amounts)
    ]
    schema = "order_id string, order_day date, total_amount decimal(10,2)"
    sales_df = spark.createDataFrame(rows, schema)
    outliers_df = clip_daily_amounts(sales_df, amounts_per_task=amounts_per_task)
    assert values(outliers_df, "round_number", "total_amount") == [
        (1, 100_000),
        (2, -1_000),
        (3, 50),
    ]


def test_clipping_oversized_day_matches_single_task_result(spark):
    rng = Random(8)
    amounts = (
        rng.choice((1, 1, -1)) * rng.lognormvariate(4, 1.2) for _ in range(3_000)
    )
    rows = [
        (str(n), date(2025, 1, 1), money(amount)) for n, amount in enumerate(amounts)
    ]
    schema = "order_id string, order_day date, total_amount decimal(10,2)"
    sales_df = spark.createDataFrame(rows, schema)
    single_task_rows = as_dicts(clip_daily_amounts(sales_df))
    assert max(values(single_task_rows, "round_number")) > 8
    assert_same_rows(
        clip_daily_amounts(sales_df, amounts_per_task=200), single_task_rows
    )
