"""Exact, level-wise frequent itemset mining over (basket, item) rows.

Every basket is counted in full, but a large one is neither collected into a single list nor
expanded into all its pairs:

* Only frequent itemsets are extended (the Apriori principle).
* A pair that shares m baskets still shares one when the m - 1 largest baskets of each item are
  ignored (prefix filtering). Those baskets are therefore deferred during candidate generation
  and only probed for the candidate pairs afterwards. The cost of an order containing the whole
  catalog is thus linear in its size.
* Candidate pairs are generated from tiles, each a pair of short item lists. A small basket is one
  tile. The non-deferred items of a large basket are split into many tiles, which are distributed
  across the cluster.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, lookup_join, matching
from tillhouse.operators.versions import top_per_group
from tillhouse.sources.scratch import checkpointed

# Maximum number of items in a small basket. Also the mean block size when splitting a large one.
SMALL_BASKET = 64

PAIR_COLUMNS = ("first", "second")


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find all itemsets of size 2 to `max_size` that occur in at least `min_baskets` baskets.

    Returns each itemset as a sorted `items` array, with its support count in `baskets`.
    `basket_items` must have one row per `basket` and `item`, and is read several times.
    """
    is_frequent = F.col("count") >= min_baskets
    frequent_items = checkpointed(
        basket_items.groupBy("item").count().filter(is_frequent)
    )
    # Each occurrence pairs a basket with a frequent itemset in it: the `prefix` columns plus `item`.
    occurrences = matching(basket_items, frequent_items.select("item"))
    prefix = []
    levels = []
    for size in range(2, max_size + 1):
        itemset_cols = [*prefix, *PAIR_COLUMNS]
        pairs = _pair_occurrences(occurrences, prefix, min_baskets)
        frequent = pairs.groupBy(itemset_cols).count().filter(is_frequent)
        if size < max_size:
            frequent = checkpointed(frequent)
            prefix = [*prefix, f"member_{size - 1}"]
            frequent_pairs = matching(
                pairs.select(*itemset_cols, "basket"), frequent.select(itemset_cols)
            )
            occurrences = checkpointed(frequent_pairs.toDF(*prefix, "item", "basket"))
        levels.append(
            frequent.select(F.array(itemset_cols), "count").toDF("items", "baskets")
        )
    return reduce(DataFrame.union, levels)


def _pair_occurrences(
    occurrences: DataFrame, prefix: list[str], min_baskets: int
) -> DataFrame:
    """Return all occurrences of item pairs that share a prefix and could reach `min_baskets`."""
    basket_keys = [*prefix, "basket"]
    item_keys = [*prefix, "item"]
    sizes = occurrences.groupBy(basket_keys).agg(F.count("*").alias("size"))
    large_sizes = checkpointed(sizes.filter(F.col("size") > SMALL_BASKET))
    if large_sizes.isEmpty():
        return _generate_candidate_pairs(_small_basket_tiles(occurrences, basket_keys))

    large_sizes = broadcast_if_small(large_sizes)
    small_baskets = lookup_join(occurrences, large_sizes, basket_keys, "left_anti")
    large_baskets = checkpointed(lookup_join(occurrences, large_sizes, basket_keys))
    deferred = top_per_group(
        large_baskets, item_keys, [F.desc("size"), F.desc("basket")], min_baskets - 1
    )
    remaining = large_baskets.join(deferred, [*item_keys, "basket"], "left_anti")
    tiles = checkpointed(
        _small_basket_tiles(small_baskets, basket_keys).unionByName(
            _large_basket_tiles(remaining, basket_keys)
        )
    )
    candidates = _generate_candidate_pairs(tiles)
    return candidates.unionByName(
        checkpointed(
            _probe_deferred_baskets(candidates, deferred, large_baskets, prefix)
        )
    )


def _small_basket_tiles(small_baskets: DataFrame, basket_keys: list[str]) -> DataFrame:
    item_lists = (
        small_baskets.repartition(*basket_keys)
        .groupBy(basket_keys)
        .agg(F.collect_list("item").alias("first"))
    )
    return item_lists.filter(F.size("first") > 1).withColumn("second", F.col("first"))


def _large_basket_tiles(large_baskets: DataFrame, basket_keys: list[str]) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / SMALL_BASKET)
    block = F.pmod(F.xxhash64("item"), num_blocks).alias("block")
    item_lists = large_baskets.groupBy(*basket_keys, "size", block).agg(
        F.collect_list("item").alias("items")
    )
    partner_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner")
    left = item_lists.select(
        *basket_keys, "block", partner_blocks, F.col("items").alias("first")
    )
    right = item_lists.select(
        *basket_keys, F.col("block").alias("partner"), F.col("items").alias("second")
    )
    # Tiles are small but expensive to expand, so AQE would coalesce them into a single partition.
    num_partitions = large_baskets.sparkSession.sparkContext.defaultParallelism
    tiles = left.join(right, [*basket_keys, "partner"])
    return tiles.repartition(num_partitions, *basket_keys, "block", "partner").select(
        *basket_keys, *PAIR_COLUMNS
    )


def _generate_candidate_pairs(tiles: DataFrame) -> DataFrame:
    for item_col in PAIR_COLUMNS:
        tiles = tiles.withColumn(item_col, F.explode(item_col))
    return tiles.filter(F.col("first") < F.col("second"))


def _probe_deferred_baskets(
    candidates: DataFrame,
    deferred: DataFrame,
    large_baskets: DataFrame,
    prefix: list[str],
) -> DataFrame:
    """Return the occurrences of candidate pairs in baskets that were deferred for either item."""
    basket_lists = deferred.groupBy(*prefix, "item").agg(F.collect_list("basket"))
    basket_lists = broadcast_if_small(checkpointed(basket_lists))
    pairs = candidates.drop("basket")
    for item_col in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs,
            basket_lists.toDF(*prefix, item_col, f"held_by_{item_col}"),
            [*prefix, item_col],
        )
    baskets = F.explode(F.array_union("held_by_first", "held_by_second"))
    occurrences = pairs.distinct().select(
        *prefix, *PAIR_COLUMNS, baskets.alias("basket")
    )

    basket_items = broadcast_if_small(large_baskets.select(*prefix, "basket", "item"))
    for item_col in PAIR_COLUMNS:
        item_lookup = basket_items.withColumnRenamed("item", item_col)
        occurrences = lookup_join(
            occurrences, item_lookup, item_lookup.columns, "left_semi"
        )
    return occurrences
