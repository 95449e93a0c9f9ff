"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import as_dicts, run_duckdb_query, values
from tests.support.shops import SourceFolder, at
from tests.support.tangle import write_fuzz_tables
from tillhouse.definitions import with_shared_ctes
from tillhouse.sketches import buyers, distributions


@pytest.fixture(scope="module", params=["supplied", "tangled"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "supplied":
        return str(data_dir / "sf0.1")
    return write_fuzz_tables(SourceFolder(tmp_path_factory.mktemp("shop"))).path


def index_by_key(rows, num_key_columns: int = 2) -> dict:
    row_tuples = (tuple(row.values()) for row in as_dicts(rows))
    return {row[:num_key_columns]: row[num_key_columns:] for row in row_tuples}


def query_exact_results(query: str, folder: str, num_key_columns: int = 2) -> dict:
    return index_by_key(
        run_duckdb_query(with_shared_ctes(query), folder), num_key_columns
    )


def assert_classes_within_one_point(abc_df) -> None:
    sums_df = abc_df.groupBy("total_revenue", "abc_category").agg(
        F.sum("total_revenue").alias("sum")
    )
    groups = values(sums_df, "total_revenue", "abc_category", "sum")[::-1]
    assert len({revenue for revenue, _, _ in groups}) == len(groups)
    assert [label for _, label, _ in groups] == sorted(label for _, label, _ in groups)
    share_bounds = {"A": (0, 81), "B": (79, 96), "C": (94, 100)}
    total = sum(revenue for _, _, revenue in groups)
    running_total = 0
    for _, label, revenue in groups:
        running_total += revenue
        assert (
            share_bounds[label][0]
            < 100 * running_total / total
            <= share_bounds[label][1]
        )


def test_approx_active_customers(spark, folder):
    query = """
        SELECT grain, date_trunc(grain, order_day)::DATE, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM cohort_rows)
        GROUP BY 1, 2"""
    exact = query_exact_results(query, folder)
    estimates = index_by_key(buyers.approx_active_customers(spark, folder))
    assert estimates.keys() == exact.keys()
    for period, count in exact.items():
        assert estimates[period] == pytest.approx(count, rel=0.05, abs=2)
    assert min(estimates.values()) >= (1,)


def test_approx_retention_overlap(spark, folder):
    rows = query_exact_results(
        "SELECT order_month, list(customer_id) FROM cohort_rows GROUP BY 1", folder, 1
    )
    by_month = {month: set(customers) for (month,), (customers,) in rows.items()}
    estimates = index_by_key(buyers.approx_retention_overlap(spark, folder))
    assert estimates.keys() == {
        (a, b) for a in by_month for b in by_month if 0 < (b - a).days <= 366
    }
    for (start, end), (base, overlap) in estimates.items():
        tolerance = max(2, 0.05 * len(by_month[start]), 0.05 * len(by_month[end]))
        assert base == pytest.approx(len(by_month[start]), rel=0.05, abs=2)
        assert (
            0 <= overlap <= base
            and abs(overlap - len(by_month[start] & by_month[end])) <= tolerance
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    # Two months with 200,000 distinct buyers each and a 50% overlap.
    is_february = F.col("id") >= 200_000
    orders_df = spark.range(400_000).select(
        (F.col("id") - 100_000 * is_february.cast("int"))
        .cast("string")
        .alias("customer_id"),
        F.when(is_february, at("2025-02-10"))
        .otherwise(at("2025-01-10"))
        .alias("order_date"),
        F.lit("completed").alias("status"),
        *(F.lit(0).alias(name) for name in ("total_amount", "discount_amount")),
    )
    daily_df = buyers.build_daily_sketches(orders_df)
    monthly_df = buyers.build_monthly_sketches(orders_df)
    assert (
        max(len(sketch) for sketch in values(daily_df.union(monthly_df), "buyers"))
        < 300_000
    )
    yearly_buyers = index_by_key(buyers.estimate_buyers_by_period(daily_df))[
        "year", date(2025, 1, 1)
    ]
    assert yearly_buyers == pytest.approx((300_000,), rel=0.05)
    (overlap,) = index_by_key(buyers.estimate_overlaps(monthly_df)).values()
    assert overlap == pytest.approx((200_000, 100_000), abs=10_000)


def test_approx_order_value_quantiles(spark, folder):
    query = """
        SELECT order_month, coalesce(shipping_address_country, 'unknown'), list(net ORDER BY net)
        FROM completed_rows GROUP BY 1, 2"""
    exact = query_exact_results(query, folder)
    estimates = index_by_key(distributions.approx_order_value_quantiles(spark, folder))
    assert estimates.keys() == exact.keys()
    for group, (count, *quantiles) in estimates.items():
        (amounts,) = exact[group]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (probability - 0.005) * count - 1


def test_approx_top_products(spark, folder):
    query = """
        SELECT date_trunc('month', created_at)::DATE AS load_month, product_id, count(*),
            (sum(count(*)) OVER (PARTITION BY load_month))::BIGINT
        FROM raw_order_items GROUP BY 1, 2"""
    exact = query_exact_results(query, folder)
    estimates = index_by_key(distributions.approx_top_products(spark, folder))
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    }
    for key, (estimate, month_lines) in estimates.items():
        count, total = exact[key]
        assert (
            month_lines == total
            and count >= 0.001 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = F.when(row_id % 500 == 0, "on the bound").when(
        row_id % 1_001 == 1, "too rare"
    )
    items_df = spark.range(400_000).select(
        product_id.otherwise(row_id.cast("string")).alias("product_id"),
        F.lit(at("2025-01-10")).alias("created_at"),
    )
    estimates = values(
        distributions.heavy_hitters(items_df, 0.002), "product_id", "approx_lines"
    )
    assert estimates == [("on the bound", pytest.approx(800, abs=400))]


def test_approx_abc_classes(spark, folder):
    abc_df = distributions.approx_product_abc(spark, folder)
    query = (
        "SELECT product_id, total_revenue FROM revenue_classes WHERE total_revenue > 0"
    )
    assert index_by_key(abc_df).keys() == query_exact_results(query, folder).keys()
    assert_classes_within_one_point(abc_df)


def test_approx_abc_classes_with_nearly_equal_revenues(spark):
    revenue = (100_000 + F.col("id") / 100).cast("decimal(18,2)").alias("total_revenue")
    products_df = spark.range(3_000).select(F.col("id").alias("product_id"), revenue)
    assert_classes_within_one_point(distributions.classify_by_cutoffs(products_df))
