"""Tests for the sliding-window order counts behind trending products, using synthetic data."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import values
from tillhouse.operators import partitions
from tillhouse.streaming.trending import count_orders_per_window


@pytest.mark.parametrize("products", [300, 900])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, products):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_500)
    day_order_pairs = [(1, "a"), (1, "a"), (3, "a"), (3, "b"), (12, "a")]
    rows = [
        (date(2025, 3, day), f"p{n}", order)
        for n in range(products)
        for day, order in day_order_pairs
    ]
    product_orders = spark.createDataFrame(
        rows, "day date, product_id string, order_id string"
    )
    counts = (
        count_orders_per_window(product_orders)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )

    windowed_rows = {
        (day - timedelta(offset), *ids) for day, *ids in rows for offset in range(7)
    }
    expected = sorted(
        (*key, n) for key, n in Counter(row[:2] for row in windowed_rows).items()
    )
    assert values(counts, "window_start", "product_id", "order_count") == expected
    assert max(Counter(values(counts, "task")).values()) <= 1_500
