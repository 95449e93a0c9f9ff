"""Test ingestion into the raw layer. The invalid records in these tests are synthetic."""

import logging
import os
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support.comparison import as_dicts, assert_same_rows, values
from tests.support.runs import assert_files_sorted, list_data_files, stopped
from tests.support.shops import (
    DEFAULT_TIMESTAMP,
    at,
    make_order_document,
    line,
    money,
    make_order,
    records,
)
from tillhouse.ingest import loads
from tillhouse.ingest.compaction import compact_order_partitions
from tillhouse.ingest.history import load_order_history
from tillhouse.ingest.raw_layer import RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS
from tillhouse.quality.feeds import feed_rejections

ITEM = {"product_id": "p", "quantity": 1, "unit_price": 2, "total_price": 2}


def collect_reject_reasons(result_df) -> list[str | None]:
    return [reason for _, reason in values(result_df, "feed_id", "reject_reason")]


def test_product_records_are_unquoted_trimmed_rounded_or_rejected(
    spark, shop, warehouse
):
    cases = {
        ' p1 ," 12"" pan, black ",,,,,1.005,-1.005,999.994,TRUE,2024-02-29': None,
        'p0,"' + 'long "" name, ' * 20_000 + '",,,,,,,,,': None,
        "p2,,,,,,,,999.995,,": "bad_value",
        "p3,,,,,,1e3,,,,": "bad_value",
        "p4,,,,,,,,,y,": "bad_value",
        "p5,,,,,,,,,,2025-02-29": "bad_value",
        "  ,,,,,,oops,,,,": "missing_key",
        'p6,"unclosed,,,,,,,,,': "malformed",
        "p7,too,few": "malformed",
        None: "malformed",
    }
    shop.land("product_feed", records(cases))
    result_df = loads.load_products(spark, shop.path, warehouse)
    assert collect_reject_reasons(result_df) == list(cases.values())
    columns = (
        "product_id",
        "product_name",
        "category",
        "unit_cost",
        "unit_price",
        "is_active",
    )
    assert values(result_df.filter("feed_id = 1"), *columns) == [
        ("p1", '12" pan, black', None, money(1.01), money(-1.01), True)
    ]
    quarantined = values(
        warehouse.read(loads.PRODUCTS_ROUTE.rejected), "body", "reject_reason"
    )
    assert dict(quarantined) == {
        body: reason for body, reason in cases.items() if reason
    }
    assert_files_sorted(warehouse, RAW_PRODUCTS, "product_id", "created_at")


def test_load_orders_rejects_malformed_incomplete_or_invalid_documents(spark, shop):
    cases = {
        make_order_document(total_amount="12.345", extra={"ignored": [1]}): None,
        f" {make_order_document(total_amount=99_999_999.99)} ": None,
        make_order_document(total_amount=99_999_999.995): "bad_value",
        make_order_document(order_date="2025-03-01T10:00:00"): "bad_value",
        make_order_document(shipping_cost="free"): "bad_value",
        make_order_document(status="", total_amount="n/a"): "missing_field",
        "{}": "missing_field",
        make_order_document()[:-1]: "malformed",
        make_order_document() + " trailing": "malformed",
        f"{make_order_document()},{make_order_document()}": "malformed",
        make_order_document().replace('"', "'"): "malformed",
        "42": "malformed",
        make_order_document() + ',{"_end_of_record":""}] junk': "malformed",
        make_order_document().replace(": 10", ": 010.00000000000000001"): "malformed",
    }
    shop.land("order_feed", records(cases))
    assert collect_reject_reasons(loads.load_orders(spark, shop.path)) == list(
        cases.values()
    )


@pytest.mark.parametrize("quote", ["", '"'], ids=["bare", "quoted"])
def test_high_precision_decimals_are_rounded_without_floating_point_error(
    spark, shop, quote
):
    rounded = {
        "2.6749999999999998": 2.67,
        "1.00499999999999999": 1,
        "-1.00500000000000001": -1.01,
    }
    status_text = 'say "x": 1.00499999999999999'
    template = make_order_document(
        total_amount="@", status=status_text, items=[ITEM | {"unit_price": "@"}]
    )
    bodies = [template.replace('"@"', quote + number + quote) for number in rounded]
    shop.land("order_feed", records(bodies))

    expected = [(n, money(amount)) for n, amount in enumerate(rounded.values(), 1)]
    orders = loads.load_orders(spark, shop.path).toArrow()
    assert values(orders, "feed_id", "total_amount") == expected
    assert set(values(orders, "status")) == {status_text}
    assert (
        values(loads.load_order_items(spark, shop.path), "feed_id", "unit_price")
        == expected
    )


def test_invalid_line_items_are_rejected_individually(spark, shop):
    items = [ITEM, ITEM | {"quantity": 1.5}, ITEM | {"product_id": ""}, ITEM, "text"]
    shop.land(
        "order_feed",
        records(
            [
                make_order_document(items=items),
                make_order_document(order_id="", items=items),
            ]
        ),
    )
    result_df = loads.load_order_items(spark, shop.path)
    assert values(result_df, "line_number", "order_id", "reject_reason") == [
        (1, "o", None),
        (2, None, "bad_value"),
        (3, None, "missing_field"),
        (4, "o", None),
        (5, None, "missing_field"),
    ]


def test_feed_load_is_idempotent_across_failures_reruns_and_appends(
    spark, shop, warehouse, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    april_order = make_order_document(order_date="2025-04-01 00:00:00")
    shop.land(
        "order_feed",
        records([make_order_document(), make_order_document(), april_order, "junk"]),
    )
    with stopped(loads.ORDERS_ROUTE.rejected):
        loads.load_orders(spark, shop.path, warehouse)
    compact_order_partitions(spark, shop.path, warehouse)
    shop.land("order_feed", records([make_order_document()], first_id=5))

    for expected_log in (
        "checked 5, loaded 1, rejected 1",
        "checked 0, loaded 0, rejected 0",
    ):
        assert values(loads.load_orders(spark, shop.path, warehouse), "feed_id") == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert expected_log in caplog.text
    stored = values(warehouse.read(RAW_ORDERS), "feed_id", "order_month")
    assert stored == [(1, 202503), (2, 202503), (3, 202504), (5, 202503)]
    assert values(warehouse.read(loads.ORDERS_ROUTE.rejected), "body") == ["junk"]

    compact_order_partitions(spark, shop.path, warehouse)
    loads.load_orders(spark, shop.path, warehouse)
    assert values(warehouse.read(RAW_ORDERS), "feed_id") == [1, 3]


def test_empty_feed_writes_no_data_files(spark, shop, warehouse):
    assert loads.load_orders(spark, shop.path, warehouse).isEmpty()
    assert (
        list_data_files(warehouse, RAW_ORDERS)
        == list_data_files(warehouse, loads.ORDERS_ROUTE.rejected)
        == []
    )


@pytest.mark.parametrize(
    ("load", "valid"),
    [
        (loads.load_products, "p,,,,,,,,,,"),
        (loads.load_customers, "c,,,,,30,,,,,,"),
        (loads.load_orders, make_order_document()),
    ],
)
def test_directory_load_validates_records_and_assigns_unique_feed_ids(
    spark, shop, warehouse, tmp_path, load, valid
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "monday").write_text(f"{valid}\n{valid}\njunk\n")
    load(spark, shop.path, warehouse, files=str(input_dir))
    (input_dir / "tuesday").write_text(f"{valid}\n")
    result_df = load(spark, shop.path, warehouse, files=str(input_dir))
    assert values(result_df, "reject_reason") == [None, None, None, "malformed"]
    assert len(set(values(result_df, "feed_id"))) == 4


def test_loads_only_new_lines_from_touched_or_appended_files(
    spark, warehouse, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    east_file, west_file = (
        tmp_path / "in box" / region / "orders [1]+.json" for region in ("east", "west")
    )

    def load_and_get_counts() -> tuple[str, int]:
        caplog.clear()
        loads.load_order_items(spark, "", warehouse, files=str(tmp_path / "in box"))
        feed_ids = values(warehouse.read(RAW_ORDER_ITEMS), "feed_id")
        assert len(set(feed_ids)) == len(feed_ids)
        return caplog.text.partition("checked ")[2][:1], len(feed_ids)

    for file in (east_file, west_file):
        file.parent.mkdir(parents=True)
        file.write_text(f"{make_order_document(items=[ITEM])}\n" * 2)
    assert load_and_get_counts() == ("4", 4)
    assert load_and_get_counts() == ("", 4)
    os.utime(east_file, (1, 1))
    assert load_and_get_counts() == ("0", 4)
    west_file.write_text(f"{make_order_document(items=[ITEM])}\n" * 3)
    assert load_and_get_counts() == ("1", 5)


def test_rejections_are_counted_per_file_without_loading(spark, shop):
    bodies = [
        make_order_document(items=[ITEM, {}]),
        make_order_document(status=None),
        "junk",
        make_order_document(total_amount="x"),
    ]
    shop.land("order_feed", records(bodies))
    shop.land("customer_feed", records([{"customer_id": " "}]))
    columns = ("target_table", "records", "malformed", "missing_field", "bad_value")
    assert values(feed_rejections(spark, shop.path), *columns, "rejected_share") == [
        ("raw_customers", 1, 0, 1, 0, 1.0),
        ("raw_order_items", 2, 0, 1, 0, 0.5),
        ("raw_orders", 4, 1, 1, 1, 0.75),
    ]


def test_history_load_resumes_after_failure_between_orders_and_items(
    spark, shop, warehouse
):
    order_dates = {
        "too old": "2024-12-31 23:59:59",
        "last": "2026-01-01 23:59:59",
        "first": "2025-01-01",
        "too new": "2026-01-02",
    }
    shop.land(
        "raw_orders",
        [make_order(order_id, timestamp) for order_id, timestamp in order_dates.items()]
        * 2,
    )
    shop.land("raw_order_items", map(line, order_dates))
    with stopped(RAW_ORDER_ITEMS):
        load_order_history(spark, shop.path, warehouse)

    daily_counts_df = load_order_history(spark, shop.path, warehouse).filter(
        "order_rows > 0"
    )
    assert values(daily_counts_df, "date", "order_rows", "item_rows") == [
        (date(2025, 1, 1), 2, 1),
        (date(2026, 1, 1), 2, 1),
    ]
    assert warehouse.read(RAW_ORDERS).count() == 4
    assert_files_sorted(warehouse, RAW_ORDER_ITEMS, "order_id", "product_id")


def test_history_load_restarted_next_day_appends_only_new_day(spark, shop, warehouse):
    order_dates = [
        ("old", "2025-06-01"),
        ("moved", "2025-12-31"),
        ("moved", "2026-01-02"),
    ]
    shop.land(
        "raw_orders",
        [make_order(*row) for row in [*order_dates, ("new", "2026-01-02")]],
    )
    shop.land("raw_order_items", map(line, ["old", "moved", "new"]))
    with stopped(RAW_ORDER_ITEMS):
        load_order_history(spark, shop.path, warehouse, date(2026, 1, 1))

    daily_counts_df = load_order_history(spark, shop.path, warehouse, date(2026, 1, 2))
    counts = values(daily_counts_df.filter("order_rows > 0"), "order_rows", "item_rows")
    assert counts == [(1, 1), (1, 1), (2, 1)]
    assert values(warehouse.read(RAW_ORDERS), "order_id") == [
        "moved",
        "moved",
        "new",
        "old",
    ]
    assert values(warehouse.read(RAW_ORDER_ITEMS), "order_id") == [
        "moved",
        "new",
        "old",
    ]


def test_null_created_at_defaults_to_current_timestamp(spark, shop, warehouse):
    shop.land(
        "raw_orders", [make_order("given"), make_order("unknown", created_at=None)]
    )
    load_order_history(spark, shop.path, warehouse)
    load_times = dict(values(warehouse.read(RAW_ORDERS), "order_id", "created_at"))
    assert load_times["given"] == at(DEFAULT_TIMESTAMP)
    assert abs(load_times["unknown"] - datetime.now(UTC)) < timedelta(minutes=10)


def test_compaction_recovers_from_failure_and_is_idempotent(spark, data_dir, warehouse):
    source_dir = str(data_dir / "sf0.001")
    expected = as_dicts(compact_order_partitions(spark, source_dir).drop("rows_before"))
    for method in ("_record", "_publish"):
        with stopped(RAW_ORDERS, method):
            compact_order_partitions(spark, source_dir, warehouse)

    partition_stats_df = compact_order_partitions(spark, source_dir, warehouse).drop(
        "rows_before"
    )
    assert_same_rows(partition_stats_df, expected)
    files = list_data_files(warehouse, RAW_ORDERS)
    assert len(files) == len(expected)
    assert_files_sorted(warehouse, RAW_ORDERS, "order_date", "order_id")
    compact_order_partitions(spark, source_dir, warehouse)
    assert list_data_files(warehouse, RAW_ORDERS) == files


def test_compaction_rewrites_only_partitions_with_new_data(spark, shop, warehouse):
    shop.land(
        "raw_orders",
        [make_order("january", "2025-01-05"), make_order("march", "2025-03-05")],
    )
    compact_order_partitions(spark, shop.path, warehouse)
    january_files = list_data_files(warehouse, RAW_ORDERS, "order_month=202501")
    shop.land(
        "order_feed",
        records(
            [
                make_order_document(),
                make_order_document(),
                make_order_document(status="cancelled"),
            ]
        ),
    )
    loads.load_orders(spark, shop.path, warehouse)

    partition_stats_df = compact_order_partitions(spark, shop.path, warehouse)
    counts = values(partition_stats_df, "order_month", "rows_before", "rows_after")
    assert counts == [(202501, 1, 1), (202503, 4, 3)]
    assert list_data_files(warehouse, RAW_ORDERS, "order_month=202501") == january_files
    assert len(list_data_files(warehouse, RAW_ORDERS, "order_month=202503")) == 1
