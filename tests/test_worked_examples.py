"""Report tests on small datasets, with hand-calculated results and boundary values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.comparison import values
from tests.support.runs import run_jobs_concurrently
from tests.support.shops import (
    DEFAULT_TIMESTAMP,
    SourceFolder,
    at,
    line,
    money,
    make_order,
)
from tillhouse.jobs import discover_jobs

JOBS = discover_jobs()
SEP, OCT, NOV, DEC = (f"2025-{month:02d}-01" for month in range(9, 13))
FIRST_SALE = {
    "customer_id": "ann",
    "discount_amount": money(10),
    "shipping_cost": money(5),
    "payment_method": "card",
    "device_type": "phone",
    "traffic_source": "ads",
}

# Ann orders in September (loaded twice), October and December. Bob orders 90 days before the run
# date, the guest order has no line items, and Cat's order is later cancelled. Before
# deduplication, tea accounts for 80% of product revenue and cups for 15%.
SAMPLE_TABLES = {
    "raw_orders": [
        make_order("a1", "2025-09-30 23:59:59", 40, **FIRST_SALE),
        make_order("a1", "2025-09-30 23:59:59", 40, "2025-10-02", **FIRST_SALE),
        make_order(
            "a2",
            OCT,
            15,
            customer_id="ann",
            device_type="desktop",
            traffic_source="mail",
        ),
        make_order("a3", "2025-12-02", 80, customer_id="ann", status="processing"),
        make_order("a3", "2025-12-02", 80, "2025-12-02 06:00", customer_id="ann"),
        make_order("b1", "2025-10-03", 25.01, customer_id="bob"),
        make_order("c1", SEP, 50, customer_id="cat"),
        make_order("c1", SEP, 50, "2025-09-05", customer_id="cat", status="cancelled"),
        make_order("g1", "2025-12-31", 7, customer_id=None),
    ],
    "raw_order_items": [
        line("a1", "tea", 4, 10),
        line("a2", "cup", 3, 5),
        line("a3", "tea", 8, 10),
        line("b1", "cup", 3, 5),
        line("b1", "pot", 1, 10),
        line("stray", "ghost"),
    ],
    "raw_customers": [
        {
            "customer_id": name,
            "country": country,
            "registration_date": day,
            "created_at": at(loaded_at),
        }
        for name, country, day, loaded_at in [
            ("ann", "FR", date(2025, 1, 1), SEP),
            ("ann", "DE", date(2025, 8, 31), OCT),
            ("cat", None, date(2025, 8, 15), SEP),
        ]
    ],
    "raw_products": [
        {
            "product_id": name,
            "category": category,
            "is_active": True,
            "created_at": at(SEP),
        }
        | overrides
        for name, category, overrides in [
            *[("tea", "leaves", {"supplier": "dropped since"})] * 2,
            ("tea", "drinks", {"created_at": at(DEC)}),
            ("cup", "ware", {}),
            ("pot", "ware", {}),
            ("mug", "ware", {"launch_date": date(2025, 10, 2)}),
            ("vase", None, {}),
            ("urn", None, {"is_active": False}),
        ]
    ],
}

# Maps each job name to the columns to compare and the expected rows.
EXPECTED_FULL_RESULTS = {
    "product_sales": (
        "product_id total_sold_quantity total_revenue total_orders",
        [("cup", 6, 30, 2), ("pot", 1, 10, 1), ("tea", 16, 160, 2)],
    ),
    "monthly_product_sales": (
        "product_id sale_month monthly_quantity monthly_revenue order_count",
        [
            ("cup", OCT, 6, 30, 2),
            ("pot", OCT, 1, 10, 1),
            ("tea", SEP, 8, 80, 1),
            ("tea", DEC, 8, 80, 1),
        ],
    ),
    "executive_overview": (
        """period total_orders total_customers total_revenue avg_order_value total_items_sold
        revenue_growth""",
        [
            ("2025-09", 1, 1, 60, 30, 8, None),
            ("2025-10", 2, 2, 40.01, 20.01, 7, -19.99 / 60),
            ("2025-12", 1, 1, 80, 80, 8, None),
            ("total", 4, 2, 180.01, 36, 23, None),
        ],
    ),
    "cohort_matrix": (
        "cohort_month cohort_size m0 m1 m2 m3 m12",
        [(SEP, 2, 100, 50, None, 50, None), (OCT, 1, 100, None, None, None, None)],
    ),
    "cohort_revenue": (
        """cohort_month month_number customers_count total_revenue avg_revenue_per_user
        cumulative_revenue_per_customer""",
        [
            (SEP, 0, 2, 110, 55, 55),
            (SEP, 1, 1, 15, 15, 62.5),
            (SEP, 3, 1, 80, 80, 102.5),
            (OCT, 0, 1, 25.01, 25.01, 25.01),
        ],
    ),
    "rfm_segment_summary": (
        "customer_segment customer_count customer_share total_spent avg_orders avg_recency_days",
        [
            ("At Risk", 1, 1 / 3, 50, 1, 122),
            ("New Customers", 1, 1 / 3, 25.01, 1, 90),
            ("Potential Loyalists", 1, 1 / 3, 155, 3, 30),
        ],
    ),
    "reload_inflation": (
        """order_month stored_rows stored_revenue current_orders current_revenue excess_revenue
        excess_share""",
        [
            (SEP, 3, 110, 1, 30, 80, 80 / 30),
            (OCT, 2, 40.01, 2, 40.01, 0, 0),
            (DEC, 2, 87, 2, 87, 0, 0),
        ],
    ),
    "order_total_reconciliation": (
        "order_id total_amount line_count line_total difference bad_lines",
        [("b1", 25.01, 2, 25, 0.01, 0)],
    ),
    "orphan_keys": (
        "check_name key_value row_count first_seen_at",
        [
            ("items_without_order", "stray", 1, "2025-12-31"),
            ("order_without_items", "c1", 2, SEP),
            ("order_without_items", "g1", 1, "2025-12-31"),
            ("unknown_customer", "bob", 1, "2025-10-03"),
            ("unknown_product", "ghost", 1, "2025-12-31"),
        ],
    ),
    "idle_products": (
        "product_id last_sale_date idle_days units_sold",
        [("mug", None, 91, 0), ("vase", None, None, 0)],
    ),
    "customer_360_profile": (
        """customer_id is_registered country total_orders total_spent distinct_products
        last_order_date usual_device""",
        [
            ("ann", True, "DE", 3, 125, 2, "2025-12-02", "desktop"),
            ("bob", False, None, 1, 25.01, 2, "2025-10-03", None),
            ("cat", True, None, 0, 0, 0, None, None),
        ],
    ),
    "segment_migration": (
        "from_segment to_segment customer_count quarter_revenue",
        [
            ("New Customers", "Potential Loyalists", 1, 95),
            ("None", "New Customers", 1, 25.01),
        ],
    ),
    "segment_product_mix": (
        "customer_segment abc_category customer_count product_count quantity revenue",
        [
            ("New Customers", "B", 1, 1, 3, 15),
            ("New Customers", "C", 1, 1, 1, 10),
            ("Potential Loyalists", "A", 1, 1, 12, 120),
            ("Potential Loyalists", "B", 1, 1, 3, 15),
        ],
    ),
    "retention_by_source": (
        "first_source cohort_month month_number customers_count retention_rate",
        [
            *(("ads", SEP, month, 1, 100) for month in (0, 1, 3)),
            ("unknown", OCT, 0, 1, 100),
        ],
    ),
    "signup_conversion": (
        "registration_month registered converted converted_30d conversion_rate median_wait_days",
        [("2025-08-01", 2, 1, 1, 0.5, 30)],
    ),
    "customer_growth": (
        """activity_month active_customers new_customers retained_customers reactivated_customers
        lapsed_customers""",
        [
            (SEP, 1, 1, 0, 0, 0),
            (OCT, 2, 1, 1, 0, 0),
            (NOV, 0, 0, 0, 0, 2),
            (DEC, 1, 0, 0, 1, 0),
        ],
    ),
    "repeat_purchase_intervals": (
        """customer_id total_orders mean_gap_days median_gap_days max_gap_days
        days_since_last_order is_overdue""",
        [("ann", 3, 31.5, 31.5, 62, 30, False)],
    ),
    "top_products_by_category": (
        "sale_month category place product_id revenue quantity revenue_share",
        [
            (SEP, "drinks", 1, "tea", 40, 4, 1),
            (OCT, "ware", 1, "cup", 30, 6, 0.75),
            (OCT, "ware", 2, "pot", 10, 1, 0.25),
            (DEC, "drinks", 1, "tea", 80, 8, 1),
        ],
    ),
    "order_outcomes": (
        """order_month payment_method order_count completed_orders cancelled_orders cancel_rate
        reversed_orders avg_processing_hours""",
        [
            (SEP, "card", 1, 1, 0, 0, 0, None),
            (SEP, "unknown", 1, 0, 1, 1, 1, None),
            (OCT, "unknown", 2, 2, 0, 0, 0, None),
            (DEC, "unknown", 2, 2, 0, 0, 0, 6),
        ],
    ),
}

# Same format for longer results. Only rows whose first column matches an expected row are compared.
EXPECTED_PARTIAL_RESULTS = {
    "latest_products": (
        "product_id category supplier created_at version_count first_loaded_at",
        [("tea", "drinks", None, DEC, 2, SEP), ("urn", None, None, SEP, 1, SEP)],
    ),
    "rolling_active_customers": (
        "date active_1d active_7d active_30d active_90d",
        [
            ("2025-09-30", 1, 1, 1, 1),
            ("2025-10-07", 0, 2, 2, 2),
            ("2025-10-08", 0, 1, 2, 2),
            ("2025-10-30", 0, 0, 2, 2),
            ("2025-10-31", 0, 0, 1, 2),
            ("2025-11-02", 0, 0, 0, 2),
            ("2025-12-02", 1, 1, 1, 2),
        ],
    ),
    "sales_trends": (
        "date revenue avg_7d avg_28d month_to_date revenue_last_year",
        [
            ("2025-10-05", 0, None, None, 40.01, None),
            ("2025-10-06", 0, 70.01 / 7, None, 40.01, None),
            ("2025-10-27", 0, 0, 70.01 / 28, 40.01, None),
            ("2025-12-31", 7, 1, 0.25, 87, None),
        ],
    ),
    "sales_cube": (
        """rollup_level device_type payment_method order_count customer_count gross_amount
        discount_amount shipping_cost net_revenue""",
        [
            (11, "desktop", None, 1, 1, 15, 0, 0, 15),
            (11, "phone", None, 1, 1, 40, 10, 5, 30),
            (11, "unknown", None, 3, 2, 112.01, 0, 0, 112.01),
            (14, None, "card", 1, 1, 40, 10, 5, 30),
            (14, None, "unknown", 4, 2, 127.01, 0, 0, 127.01),
            (15, None, None, 5, 2, 167.01, 10, 5, 157.01),
        ],
    ),
}


def assert_rows(
    result, columns: str, expected: list[tuple], excerpt: bool = False
) -> None:
    """Assert that rows match `expected`, comparing dates as ISO strings and decimals as floats."""

    def normalize(value: object) -> object:
        if isinstance(value, date):
            return value.isoformat()[:10]
        return float(value) if isinstance(value, Decimal) else value

    rows = [tuple(map(normalize, row)) for row in values(result, *columns.split())]
    if excerpt:
        rows = [row for row in rows if row[0] in {key for key, *_ in expected}]
    assert rows == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tea_shop_results(spark, tmp_path_factory):
    shop = SourceFolder(tmp_path_factory.mktemp("tea"))
    for table, rows in SAMPLE_TABLES.items():
        shop.land(table, rows)
    return run_jobs_concurrently(
        spark,
        {name: JOBS[name] for name in EXPECTED_FULL_RESULTS | EXPECTED_PARTIAL_RESULTS},
        shop.path,
    )


@pytest.fixture
def run(spark, shop):
    return lambda name: JOBS[name](spark, shop.path)


def write_daily_orders(shop: SourceFolder, *sales: tuple) -> None:
    """Write one order and line item for each (day, product, quantity[, price]) tuple."""
    shop.land(
        "raw_orders", [make_order(str(n), day) for n, (day, *_) in enumerate(sales)]
    )
    shop.land(
        "raw_order_items", [line(str(n), *item) for n, (_, *item) in enumerate(sales)]
    )


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS | EXPECTED_PARTIAL_RESULTS)
def test_job_output_matches_expected_rows(name, tea_shop_results):
    result = tea_shop_results[name].result()
    assert_rows(
        result,
        *(EXPECTED_FULL_RESULTS | EXPECTED_PARTIAL_RESULTS)[name],
        excerpt=name in EXPECTED_PARTIAL_RESULTS,
    )


def test_abc_xyz_matrix(shop, run):
    stable_sales = [(SEP, "p", 3, 10), (OCT, "p", 5, 10)]
    variable_sales = [(SEP, "q", 1, 6), (DEC, "q", 3, 3)]
    write_daily_orders(
        shop, *stable_sales, *variable_sales, (SEP, "r", 1, 1), (OCT, "r", 4, 1)
    )
    assert_rows(
        run("abc_xyz_matrix"),
        "abc_category x_products y_products z_products x_revenue y_revenue z_revenue",
        [("A", 1, 0, 0, 80, 0, 0), ("B", 0, 1, 0, 0, 15, 0), ("C", 0, 0, 1, 0, 0, 5)],
    )


def test_abc_migration(shop, run):
    prior_sales = [
        ("2024-01-04", "faded", 80),
        ("2025-01-01", "rising", 15),
        ("2025-01-01", "slow", 5),
    ]
    write_daily_orders(
        shop,
        *prior_sales,
        ("2025-01-02", "rising", 8),
        (DEFAULT_TIMESTAMP, "slow", 2),
        ("2024-01-03", "old", 99),
    )
    assert_rows(
        run("abc_migration"),
        "product_id from_class from_revenue to_class to_revenue",
        [("faded", "A", 800, "None", 0), ("rising", "B", 150, "A", 80)],
    )


def test_rfm_quintiles(shop, run):
    purchases = [
        ("a", SEP, 50),
        ("b", OCT, 40),
        ("c", OCT, 30),
        ("d", NOV, 30),
        *[("e", DEC, 5)] * 2,
    ]
    rows = [
        make_order(str(n), *sale, customer_id=name)
        for n, (name, *sale) in enumerate(purchases)
    ]
    shop.land("raw_orders", rows)
    scores = [("a", "115"), ("b", "214"), ("c", "212"), ("d", "412"), ("e", "551")]
    assert_rows(run("rfm_quintiles"), "customer_id rfm_score", scores)


def test_load_lateness(shop, run):
    delays = [-0.5, *range(16), 3_600.9, 3_601, 43_200]
    rows = [
        make_order(str(delay), loaded=at(DEFAULT_TIMESTAMP) + timedelta(seconds=delay))
        for delay in delays
    ]
    shop.land("raw_orders", [*rows, make_order("0", loaded="2026-02-01")])
    assert_rows(
        run("load_lateness"),
        "order_count early_orders late_orders missed_run_orders median_delay p95_delay max_delay",
        [(20, 1, 2, 1, 8, 3_601, 43_200)],
    )


def test_product_demand_smoothing(shop, run):
    sales = [("2025-12-01", "p", 10), ("2025-12-03", "p", 20), ("2025-12-15", "p", 1)]
    write_daily_orders(shop, *sales, ("2025-12-09", "p", 0), (DEC, "sold once", 5))
    assert_rows(
        run("product_demand_smoothing"),
        "product_id demand_days smoothed_size smoothed_gap daily_rate",
        [("p", 3, 10, 3, 10 / 3)],
    )


def test_safety_stock(shop, run):
    write_daily_orders(
        shop, ("2025-12-28", "p", 4), ("2025-12-30", "p", 4), ("2026-01-01", "p", 99)
    )
    safety_stock = 1.645 * 2 * math.sqrt(14)
    assert_rows(
        run("safety_stock"),
        "demand_days mean_daily stddev_daily safety_stock reorder_point",
        [(2, 2, 2, safety_stock, 28 + safety_stock)],
    )


def test_replenishment_backtest(shop, run):
    backtest_sales = [
        ("2025-10-03", "p", 10),
        ("2025-10-16", "p", 10),
        ("2025-10-17", "p", 10),
    ]
    write_daily_orders(
        shop,
        ("2025-10-02", "p", 1),
        *backtest_sales,
        ("2025-12-31", "p", 1),
        (DEC, "too new", 1),
    )
    assert_rows(
        run("replenishment_backtest"),
        "target_stock demand_units lost_units stockout_days avg_stock fill_rate",
        [(14, 31, 6, 1, 14 - (24 * 14 + 1) / 90, 25 / 31)],
    )


def test_sales_trends_compare_with_the_same_weekday_last_year(shop, run):
    shop.land(
        "raw_orders",
        [make_order("then", "2025-01-01", 40), make_order("now", "2025-12-31", 50)],
    )
    expected = [("2025-12-30", None, None), ("2025-12-31", 40, 0.25)]
    assert_rows(
        run("sales_trends"), "date revenue_last_year yearly_growth", expected, True
    )


def test_price_elasticity(shop, run):
    elastic_sales = [(SEP, "p", 4, 1), (OCT, "p", 1, 2)]
    inelastic_sales = [(SEP, "q", 3, 50), (OCT, "q", 3, 100)]
    write_daily_orders(
        shop,
        *elastic_sales,
        *inelastic_sales,
        (NOV, "p", 9, 0),
        (SEP, "one price", 1),
        (OCT, "one price", 7),
    )
    expected = [("unknown", 2, 4, -1)]
    assert_rows(
        run("price_elasticity"),
        "category product_count line_count elasticity",
        expected,
    )


def test_event_anomalies(shop, run):
    # A single outlier among n equal values is sqrt(n) standard deviations from the mean.
    samples = [
        *(("three", v) for v in [0] * 9 + [10]),
        *((None, v) for v in [0] * 10 + [-11]),
    ]
    events = [
        {"event_id": 1, "ts": at(DEFAULT_TIMESTAMP), "event_type": t, "value": v}
        for t, v in samples
    ]
    shop.land(
        "events", [*events, events[0] | {"value": math.nan}, events[0] | {"ts": None}]
    )
    assert_rows(
        run("event_anomalies"),
        "event_type value group_mean group_stddev z_score",
        [(None, -11, -1, math.sqrt(10), -math.sqrt(10))],
    )


def test_product_ratings(shop, run):
    versions = [
        (1, 5, SEP),
        (1, 2, OCT),
        (2, 4, SEP),
        (2, 6, DEC),
        (3, 1, NOV),
        (3, 3, NOV),
    ]
    reviews = [
        {"review_id": n, "rating": r, "created_at": at(day)} for n, r, day in versions
    ]
    shop.land("product_reviews", [review | {"product_id": "p"} for review in reviews])
    columns = "review_count avg_rating low_ratings last_review_at"
    assert_rows(run("product_ratings"), columns, [(2, 2.5, 1, NOV)])


def test_raw_layer_profile(shop, run):
    brands = [(None, -1), (None, -1), (" ", 0), ("\U0001f600é", 1), ("\U0001f600É", 1)]
    shop.land(
        "raw_order_items", [line("o", quantity=n, brand=brand) for brand, n in brands]
    )
    profile = run("raw_layer_profile").toArrow()
    columns = """column_name row_count repeated_rows null_count blank_count negative_count
        distinct_count max_length"""
    expected = [
        ("brand", 0, 0, 0, 0, 0, 0, None),
        ("brand", 5, 1, 2, 1, 0, 3, 2),
        ("quantity", 5, 1, 0, 0, 2, 3, None),
    ]
    assert len(profile) == 48
    assert_rows(profile, columns, expected, excerpt=True)


def test_sales_star_schema_allocates_amounts_without_rounding_loss(shop, run):
    amounts = {"discount_amount": money(0.1), "shipping_cost": money(-0.05)}
    shop.land(
        "raw_orders", [make_order("free", **amounts), make_order("paid", **amounts)]
    )
    prices = {"free": {"a": 0, "b": -1, "c": 0}, "paid": {"a": 1, "b": 2, "c": -5}}
    shop.land(
        "raw_order_items",
        [line(o, p, 1, prices[o][p]) for o in prices for p in prices[o]],
    )
    loads = [("a", SEP), ("a", DEFAULT_TIMESTAMP), ("b", "2026-01-01")]
    shop.land(
        "raw_products", [{"product_id": p, "created_at": at(day)} for p, day in loads]
    )
    assert_rows(
        run("sales_star_schema"),
        "order_id product_id product_version allocated_discount allocated_shipping",
        [
            ("free", "a", "2025-12-31", 0.04, -0.02),
            ("free", "b", None, 0.03, -0.02),
            ("free", "c", None, 0.03, -0.01),
            ("paid", "a", "2025-12-31", 0.03, -0.02),
            ("paid", "b", None, 0.07, -0.03),
            ("paid", "c", None, 0, 0),
        ],
    )
