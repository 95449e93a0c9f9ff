"""Test shuffles and synthetic edge cases for the product mart and revenue bridge."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import values
from tests.support.runs import settings
from tests.support.shops import line, money, make_order
from tests.support.work import collect_shuffle_stats
from tillhouse.products import mart
from tillhouse.quality.reconciliation import revenue_bridge
from tillhouse.sources.shop import Shop


@pytest.fixture
def source(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Shop(spark, shop.path)


def test_product_names_are_not_shuffled_per_order_line(shop, source, monkeypatch):
    shop.land("raw_orders", [make_order(str(n)) for n in range(20)])
    shop.land(
        "raw_order_items", [line(str(n), product_name="Kettle") for n in range(20)]
    )
    monkeypatch.setattr(mart, "with_abc_class", lambda df: df)
    shuffles = collect_shuffle_stats(
        mart.classify_products(source.orders(), source.items())
    )
    assert [
        row_count for columns, row_count in shuffles if "product_name" in columns
    ] == [4]


def test_revenue_bridge_does_not_shuffle_customer_id_or_derived_columns(shop, source):
    shop.land("raw_orders", [make_order("o")])
    shop.land("raw_order_items", [line("o")])
    shuffles = collect_shuffle_stats(revenue_bridge(source.orders(), source.items()))
    shuffled = set().union(*(columns for columns, _ in shuffles))
    assert "order_id" in shuffled and shuffled.isdisjoint(
        {"customer_id", "order_day", "net"}
    )


@pytest.mark.parametrize("hashes_clash", [False, True])
def test_product_mart_handles_unsold_duplicate_and_incomplete_lines(
    shop, source, monkeypatch, hashes_clash
):
    if hashes_clash:
        for name in ("hash", "xxhash64"):
            monkeypatch.setattr(F, name, lambda *columns: F.lit("clash"))
    amended = [make_order("moved", "2025-10-05"), make_order("moved", "2025-11-05")]
    others = [
        make_order("open", status="processing"),
        make_order("undated", order_date=None),
        make_order(None),
    ]
    shop.land(
        "raw_orders", [*amended, make_order("twice"), make_order("twice"), *others]
    )
    shop.land(
        "raw_order_items",
        [
            line("moved", product_name="m"),
            line("moved", category="m"),
            *[line("twice", product_name="z", category="z")] * 2,
            *(
                line(order_id, product_name="a", category="a")
                for order_id in ("open", "lost", None)
            ),
            line("open", "unsold", product_name="m"),
            line("twice", "nameless", total_price=None),
            line("twice", None, product_name=""),
            line("undated", "undated", product_name="u"),
        ],
    )
    products_df = mart.classify_products(source.orders(), source.items())
    metric_columns = (
        "total_sold_quantity",
        "total_revenue",
        "total_orders",
        "months_sold",
    )
    assert values(
        products_df, "product_id", "product_name", "category", *metric_columns
    ) == [
        (None, "", None, 2, 20, 1, 1),
        ("nameless", None, None, 2, 0, 1, 1),
        ("p", "m", "m", 8, 80, 2, 3),
        ("undated", "u", None, None, 0, 1, 0),
    ]


def test_revenue_bridge_handles_duplicate_and_incomplete_rows(shop, source):
    guest = make_order(
        "guest", "2025-10-05", customer_id=None, discount_amount=money("0.01")
    )
    shop.land(
        "raw_orders",
        [guest, guest, make_order(None, "2025-11-05"), make_order("unpriced")],
    )
    shop.land(
        "raw_order_items",
        [
            line("guest", price="-0.07", loaded="2025-10-05"),
            *[line("guest", price=6)] * 2,
            line(None),
            line("unpriced", price=3, loaded="2025-12-01"),
            line("unpriced", total_price=None),
        ],
    )
    bridge_df = revenue_bridge(source.orders(), source.items())
    assert values(bridge_df, *bridge_df.columns) == [
        (date(2025, 10, 1), *map(money, (0, 19.98, 0, 19.98, 0.02, -0.14, 4, 23.86))),
        (date(2025, 11, 1), 10, 0, 10, 0, 0, 0, 0, 0),
        (date(2025, 12, 1), 10, 0, 0, 10, 0, 0, 0, 3),
    ]
