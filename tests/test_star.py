"""Test the star schema's shuffle counts and dimension tables. All customers are synthetic."""

from tests.support.comparison import values
from tests.support.runs import assert_files_sorted, settings
from tests.support.shops import at, line, money, make_order
from tests.support.work import collect_plan_metric, collect_shuffle_stats
from tillhouse.operators import timeline
from tillhouse.sales.star import CUSTOMER_DIMENSION, SALES_FACTS, sales_star_schema
from tillhouse.sources.tables import Table


def test_lines_are_shuffled_only_by_order_and_by_product(
    spark, shop, warehouse, monkeypatch
):
    orders = [make_order(str(n), discount_amount=money("0.21")) for n in range(5)]
    lines = [line(str(n), f"p{product:02d}") for n in range(5) for product in range(20)]
    shop.land("raw_orders", orders)
    shop.land("raw_order_items", [*lines, line("0", "replaced", loaded="2025-12-30")])
    shop.land(
        "raw_customers", [{"customer_id": "c", "created_at": orders[0]["order_date"]}]
    )
    shop.land(
        "raw_products", [{"product_id": "p00", "created_at": orders[0]["order_date"]}]
    )
    shuffle_sizes = []
    original_rebuild = warehouse.rebuild

    def rebuild_spy(spec, df):
        if spec is SALES_FACTS:
            shuffle_sizes.extend(
                collect_plan_metric(
                    df, "Exchange hashpartitioning", "shuffleRecordsWritten"
                )
            )
        return original_rebuild(spec, df)

    monkeypatch.setattr(warehouse, "rebuild", rebuild_spy)
    monkeypatch.setattr(timeline, "broadcast_if_small", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = sales_star_schema(spark, shop.path, warehouse)
    assert (
        values(facts_df, "allocated_discount")
        == [money("0.01")] * 95 + [money("0.02")] * 5
    )
    assert sum(row_count >= len(lines) for row_count in shuffle_sizes) == 2


def test_dimensions_are_shuffled_once_and_net_revenue_only_on_write(
    spark, shop, warehouse, monkeypatch
):
    shop.land("raw_orders", [make_order("o")])
    shop.land("raw_order_items", [line("o")])
    shop.land(
        "raw_customers", [{"customer_id": "c", "created_at": at("2025-01-01")}] * 2
    )
    shop.land("raw_products", [{"product_id": "p", "created_at": at("2025-01-01")}] * 2)
    shuffles, original_arrange = {}, Table._arrange

    def arrange_spy(table, df):
        shuffles[table.spec.name] = collect_shuffle_stats(original_arrange(table, df))
        return original_arrange(table, df)

    monkeypatch.setattr(Table, "_arrange", arrange_spy)
    monkeypatch.setattr(timeline, "broadcast_if_small", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = sales_star_schema(spark, shop.path, warehouse)
    assert values(facts_df, "net_revenue") == [10]
    assert len(shuffles["dim_customers"]) == len(shuffles["dim_products"]) == 1
    assert sum("net_revenue" in columns for columns, _ in shuffles["fact_sales"]) == 1


def test_dimensions_drop_only_exact_duplicates(spark, shop, warehouse):
    early_ts = at("2025-01-01")
    late_ts = at("2025-06-01")
    columns = ("customer_id", "created_at", "city")
    versions = [
        (None, early_ts, None),
        ("c", None, "Ayr"),
        ("c", early_ts, None),
        ("c", early_ts, "Ayr"),
        ("often", late_ts, ""),
    ]
    rows = [dict(zip(columns, version, strict=True)) for version in versions]
    shop.land("raw_customers", rows[::-1])
    shop.land("raw_customers", rows + rows[-1:] * timeline.MAX_SHORT_HISTORY_SIZE)
    buyers = {"1": "c", "2": "often", "3": None}
    shop.land(
        "raw_orders", [make_order(n, customer_id=buyer) for n, buyer in buyers.items()]
    )
    shop.land("raw_order_items", [line(n) for n in buyers])
    facts_df = sales_star_schema(spark, shop.path, warehouse)
    assert values(warehouse.read(CUSTOMER_DIMENSION), *columns) == versions
    assert values(facts_df, "order_id", "customer_version", "product_version") == [
        ("1", early_ts, None),
        ("2", late_ts, None),
        ("3", None, None),
    ]


def test_dimension_files_are_sorted(spark, shop, warehouse):
    versions = [(f"c{n * 7 % 20:02d}", f"2025-01-{28 - n % 27:02d}") for n in range(60)]
    shop.land(
        "raw_customers",
        [{"customer_id": c, "created_at": at(day)} for c, day in versions],
    )
    sales_star_schema(spark, shop.path, warehouse)
    assert_files_sorted(warehouse, CUSTOMER_DIMENSION, *CUSTOMER_DIMENSION.sort_by)
