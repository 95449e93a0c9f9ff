"""Test the raw layer profile's shuffles and its metrics on synthetic edge cases."""

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import values
from tests.support.shops import line, make_order
from tests.support.work import collect_shuffle_stats
from tillhouse.quality.profile import profile_table, raw_layer_profile

SCHEMA = "name string, amount int, brand string"


def test_row_level_shuffles_exclude_descriptive_columns(spark, shop):
    shop.land(
        "raw_orders", [make_order(str(n), payment_method="card") for n in range(20)]
    )
    shop.land(
        "raw_order_items", [line(str(n), product_name="Kettle") for n in range(20)]
    )
    shuffles = collect_shuffle_stats(raw_layer_profile(spark, shop.path))
    row_shuffles = [columns for columns, _ in shuffles if "order_id" in columns]
    assert len(row_shuffles) == 2
    assert all(
        columns.isdisjoint({"payment_method", "product_name"})
        for columns in row_shuffles
    )


@pytest.mark.parametrize(
    ("descriptive", "hashes_clash"),
    [
        ((), False),
        (("brand", "name"), False),
        (("brand", "name"), True),
        (("name", "amount", "brand"), False),
    ],
)
def test_descriptive_columns_do_not_affect_metrics(
    spark, monkeypatch, descriptive, hashes_clash
):
    if hashes_clash:
        for name in ("hash", "xxhash64"):
            monkeypatch.setattr(F, name, lambda *columns: F.lit("clash"))
    similar = [
        ("a", 1, None),
        (None, 1, "a"),
        ("a", 1, ""),
        ("A", 1, ""),
        ("a ", 1, ""),
    ]
    duplicates = [(None, None, None)] * 2 + [("  ", -1, "abc")] * 3
    profile_df = profile_table(
        spark.createDataFrame(similar + duplicates, SCHEMA), "t", descriptive
    )
    assert values(profile_df, *profile_df.columns) == [
        ("t", "amount", 10, 3, 2, 0, 3, 2, None),
        ("t", "brand", 10, 3, 3, 3, 0, 3, 3),
        ("t", "name", 10, 3, 3, 3, 0, 4, 2),
    ]


def test_empty_table_profile_has_one_row_per_column(spark):
    profile_df = profile_table(
        spark.createDataFrame([], SCHEMA), "t", ["name", "brand"]
    )
    expected = [
        ("t", name, 0, 0, 0, 0, 0, 0, None) for name in ("amount", "brand", "name")
    ]
    assert values(profile_df, *profile_df.columns) == expected
