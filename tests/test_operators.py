"""Test the generic operators against brute-force reference results."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import values
from tests.support.shops import at
from tillhouse.operators import itemsets, running, timeline
from tillhouse.operators.components import connected_components
from tillhouse.operators.running import with_row_number, pareto_curve


def test_pareto_curve_handles_ties_negatives_and_wide_range(spark):
    choice = Random(1).choice
    rows = [
        (choice("ab"), choice(range(-3, 40)) * choice((1, 1000, 10**9)))
        for _ in range(400)
    ]
    expected = [
        (
            key,
            value,
            1 + sum(k == key and v > value for k, v in rows),
            sum(v for k, v in rows if k == key and v >= value),
        )
        for key, value in rows
    ]
    curve_df = pareto_curve(
        spark.createDataFrame(rows, "key string, value long"), ["key"], "value"
    )
    assert values(curve_df, "key", "value", "rank", "cumulative") == sorted(expected)


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    df = spark.range(5_000).withColumn("level", F.col("id") % 3 - 1)
    numbered_rows = values(with_row_number(df, F.col("level"), "id"), "number", "level")
    assert [number for number, _ in numbered_rows] == list(range(1, 5_001))
    assert [level for _, level in numbered_rows] == sorted(
        level for _, level in numbered_rows
    )


@pytest.mark.parametrize(
    "longest", [timeline.MAX_SHORT_HISTORY_SIZE, 4 * timeline.MAX_SHORT_HISTORY_SIZE]
)
def test_as_of_join_on_short_and_long_histories(spark, longest):
    rng = Random(2)
    timestamps = [
        at("2025-01-01") + timedelta(minutes=7 * step) for step in range(2_000)
    ]
    versions = [
        (key, valid_from, rng.choice((None, 1, 2, 3)))
        for key, count in {"long": longest, "short": 3}.items()
        for valid_from in rng.sample(timestamps[100:], count)
    ]
    keys = ("long", "long", "short", "absent", None)
    facts = [(n, rng.choice(keys), rng.choice(timestamps)) for n in range(1_500)]

    def price_as_of(key, ts):
        candidates = [row for row in versions if row[0] == key and row[1] <= ts]
        return max(candidates)[2] if candidates else None

    joined_df = timeline.as_of_join(
        spark.createDataFrame(facts, "n int, key string, time timestamp"),
        spark.createDataFrame(
            versions * 2, "key string, created_at timestamp, price int"
        ),
        "key",
        "time",
    )
    assert values(joined_df, "n", "price") == [
        (n, price_as_of(key, ts)) for n, key, ts in facts
    ]


def test_previous_and_next_values_within_and_across_hours(spark):
    minutes = sorted(Random(3).sample(range(5_000), 200))
    rows = [
        (key, at("2025-01-01") + timedelta(minutes=m), m)
        for key in "ab"
        for m in minutes
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp, minute int")
    df = timeline.with_previous(df, "key", "time", F.col("minute"), "previous")
    df = timeline.with_next(df, "key", "time", F.col("minute"), "next")
    expected = zip(minutes, [None, *minutes[:-1]], [*minutes[1:], None], strict=True)
    assert values(df, "minute", "previous", "next") == [
        row for row in expected for _ in "ab"
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        *((3_000, 3_001), (3_001, 3_002), (3_002, 3_000), (3_001, 3_000)),
        (4_000, 4_000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert Counter(values(components_df, "component")) == {0: 600, 1_000: 301, 3_000: 3}


@pytest.mark.parametrize(
    ("small_basket", "min_baskets", "max_size"),
    [(64, 3, 4), (4, 3, 4), (4, 1, 2), (1, 2, 2)],
)
def test_frequent_itemsets_do_not_truncate_large_baskets(
    spark, monkeypatch, small_basket, min_baskets, max_size
):
    monkeypatch.setattr(itemsets, "SMALL_BASKET", small_basket)
    rng = Random(5)
    baskets = [
        rng.sample(range(18), rng.choice((1, 2, 3, 4, 5, 11))) for _ in range(50)
    ]
    baskets.append(list(range(18)))
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, max_size + 1)
        for subset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    itemsets_df = itemsets.frequent_itemsets(basket_items_df, min_baskets, max_size)
    expected = [
        (list(subset), count)
        for subset, count in counts.items()
        if count >= min_baskets
    ]
    assert values(itemsets_df, "items", "baskets") == sorted(expected)


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    # Exploding the full-catalog basket into pairs would produce 1.25 billion rows.
    catalog_df = spark.range(50_000).select(F.col("id").alias("item"))
    basket_ids = F.array(F.lit(-1), F.floor(F.col("item") / 2))
    basket_items_df = catalog_df.select(F.explode(basket_ids).alias("basket"), "item")
    assert (
        itemsets.frequent_itemsets(basket_items_df, min_baskets=2, max_size=2).count()
        == 25_000
    )


def test_row_numbers_are_consistent_for_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(running, "SMALL_GROUP", 50)
    rows = [
        (size, key, key % 3 if key < 50 else 3)
        for size in (50, 51)
        for key in range(size)
    ]
    rows = spark.createDataFrame(rows, "size int, key int, value int")
    actual = values(
        with_row_number(rows, F.col("value"), "key", ["size"]), "size", "number", "key"
    )
    small_group, large_group = (
        [row[1:] for row in actual if row[0] == size] for size in (50, 51)
    )
    assert [number for number, _ in small_group] == list(range(1, 51))
    assert large_group == [*small_group, (51, 50)]
