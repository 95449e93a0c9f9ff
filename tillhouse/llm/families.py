"""Verifies near-duplicate candidates by exact Jaccard similarity of their full shingle sets.

Documents connected by candidate pairs or oversized LSH forest nodes form a candidate cluster (the
`family` column). Texts are shuffled once per cluster rather than once per pair, and only a spanning
forest of the verified links is kept. This also recovers links that were skipped in oversized nodes.

A cluster too large for one task is handled in three exact steps. First, prefix filtering splits it
where members share none of their rarest shingles, separating pages that only share boilerplate.
Second, clusters that are still too large are partitioned into blocks. The most representative
member, the pivot, is replicated to each block, and members linked to it need no further comparison
with each other. Both steps are linear. Finally, members not linked to the pivot are compared with
every block, in tiles of bounded size.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import sliced_udf
from tillhouse.llm.links import EDGE_SCHEMA, groups, spanning_stars
from tillhouse.llm.shingles import intersection_sizes, shingle_sets
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize_to_parquet

SHINGLES_PER_WEIGHT = 2_000


@dataclass(frozen=True)
class ComparisonConfig:
    """Jaccard threshold, shingle size and the total text weight assigned to one task.

    A text's weight is 1, plus 1 for every `SHINGLES_PER_WEIGHT` shingles.
    """

    threshold: Fraction
    shingle_words: int
    block_weight: int

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's rows with its columns. `settled` flags edges connected to the pivot."""
        sets = list(shingle_sets(tile["text"].combine_chunks(), self.shingle_words))
        ids = tile["doc_id"].to_numpy()
        sizes = np.array([*map(len, sets)])
        rows, columns = (
            np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_row", "is_column")
        )
        intersection = intersection_sizes(sets, rows, columns)
        union = sizes[rows, None] + sizes[columns] - intersection
        threshold = self.threshold
        row_pos, col_pos = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        low, high = spanning_stars(ids[rows[row_pos]], ids[columns[col_pos]])
        pivot = tile["pivot"][0].as_py()
        in_pivot_component = low == low[high == pivot].min(initial=pivot)
        return pa.table({"low": low, "high": high, "settled": in_pivot_component})


def verify_candidate_pairs(
    pairs: DataFrame,
    overflow_edges: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    comparison: ComparisonConfig,
    folder: Folder,
) -> DataFrame:
    """Return edges spanning exactly the connected components of verified links in each cluster.

    Clusters are built from both `pairs` and the `overflow_edges` of oversized nodes, but only
    `pairs` are used to choose pivots. `signatures` provides each candidate's `n_shingles` and the
    `text_hash` used to join it to `texts`.
    """
    endpoints = pairs.select(
        F.explode(F.array("low", "high")).alias("doc_id"), "surplus"
    )
    weight = (1 + F.floor(F.col("n_shingles") / SHINGLES_PER_WEIGHT)).alias("weight")
    pivot_scores = endpoints.groupBy("doc_id").agg(F.sum("surplus").alias("likeness"))
    members = signatures.select("doc_id", "text_hash", weight).join(
        pivot_scores, "doc_id", "left"
    )
    members = members.fillna(0, "likeness")
    members = _assign_candidate_clusters(
        members, pairs.drop("surplus").union(overflow_edges), comparison, folder
    )
    members = texts.join(
        broadcast_if_small(members), ["doc_id", "text_hash"]
    ).distinct()
    members = materialize_to_parquet(members, folder)

    large_clusters = members.filter("blocks > 1")
    if not large_clusters.isEmpty():
        edges = _rare_shingle_edges(large_clusters, comparison, folder)
        reclustered = _assign_candidate_clusters(
            large_clusters.drop("pivot", "blocks"), edges, comparison, folder
        )
        members = members.filter("blocks = 1").unionByName(reclustered)

    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.when(is_pivot, _index_range("blocks")).otherwise(F.array("block"))
    blocks = _assign_tiles(
        members, F.lit(0), F.explode(block_ids), is_row=True, is_column=True
    )
    links = _compared(blocks, comparison, folder)

    large_clusters = members.filter("blocks > 1")
    if not large_clusters.isEmpty():
        tiles = _tile_unmatched_members(large_clusters, links, comparison, folder)
        links = links.union(_compared(tiles, comparison, folder))
    return links.drop("settled")


def _assign_candidate_clusters(
    members: DataFrame, edges: DataFrame, comparison: ComparisonConfig, folder: Folder
) -> DataFrame:
    """Add each member's `block` and its cluster's `pivot` and `blocks`, dropping isolated members.

    The pivot is the member with the most and closest candidates, and also serves as the cluster id.
    """
    members = members.join(groups(edges, folder).toDF("doc_id", "family"), "doc_id")
    clusters = members.groupBy("family").agg(
        F.max(F.struct("likeness", "doc_id"))["doc_id"].alias("pivot"),
        F.ceil(F.sum("weight") / comparison.block_weight).alias("blocks"),
    )
    clustered = lookup_join(members, clusters, ["family"]).drop("family")
    return materialize_to_parquet(
        clustered.withColumn("block", F.pmod("text_hash", "blocks")), folder
    )


def _rare_shingle_edges(
    large_clusters: DataFrame, comparison: ComparisonConfig, folder: Folder
) -> DataFrame:
    """Return edges connecting cluster members that share one of their rarest shingles.

    This is prefix filtering: a match lacks at most a fraction (1 - threshold) of a set, so in any
    fixed order, the first shared shingle is among the first (1 - threshold) * size + 1 of each set.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, comparison.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    shingles = sliced_udf(compute_shingles, "array<long>")("text").alias("shingles")
    sets = large_clusters.select("pivot", "doc_id", "text_hash", shingles)
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("*", size, F.explode("shingles").alias("shingle")).drop(
        "shingles"
    )
    postings = materialize_to_parquet(postings, folder)
    join_keys = ["pivot", "shingle"]

    prefix_ratio = 1 - comparison.threshold
    rarest_first = Window.partitionBy("doc_id", "text_hash").orderBy("count", "shingle")
    prefixes = (
        lookup_join(postings, postings.groupBy(join_keys).count(), join_keys)
        .withColumn("before", F.row_number().over(rarest_first).cast("long") - 1)
        .filter(
            F.col("before") * prefix_ratio.denominator
            <= F.col("size") * prefix_ratio.numerator
        )
        .filter("count > 1")
    )
    prefixes = materialize_to_parquet(
        prefixes.select(*join_keys, F.col("doc_id").alias("high")), folder
    )
    min_ids = prefixes.groupBy(join_keys).agg(F.min("high").alias("low"))
    return (
        lookup_join(prefixes, min_ids, join_keys)
        .select("low", "high")
        .filter("low < high")
        .distinct()
    )


def _tile_unmatched_members(
    large_clusters: DataFrame,
    links: DataFrame,
    comparison: ComparisonConfig,
    folder: Folder,
) -> DataFrame:
    """Build tiles pairing bands of members not linked to the pivot (rows) with blocks (columns)."""
    matched_ids = links.filter("settled").select(
        F.explode(F.array("low", "high")).alias("doc_id")
    )
    unmatched = large_clusters.join(matched_ids.distinct(), "doc_id", "left_anti")
    band_counts = unmatched.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / comparison.block_weight)
    )
    band_counts = broadcast_if_small(
        materialize_to_parquet(band_counts.toDF("pivot", "bands"), folder)
    )
    band_id = F.pmod(F.xxhash64("text_hash"), "bands")
    block_id = F.col("block")
    all_bands, all_blocks = (
        F.explode(_index_range(count_col)) for count_col in ("bands", "blocks")
    )
    rows = _assign_tiles(
        unmatched.join(band_counts, "pivot"), band_id, all_blocks, is_row=True
    )
    return rows.union(
        _assign_tiles(
            large_clusters.join(band_counts, "pivot"),
            all_bands,
            block_id,
            is_column=True,
        )
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _assign_tiles(
    members: DataFrame,
    row: Column,
    column: Column,
    is_row: bool = False,
    is_column: bool = False,
) -> DataFrame:
    tile_keys = "pivot", row.alias("row"), column.alias("column")
    axis_flags = F.lit(is_row).alias("is_row"), F.lit(is_column).alias("is_column")
    return members.select(*tile_keys, *axis_flags, "doc_id", "text")


def _compared(
    tiles: DataFrame, comparison: ComparisonConfig, folder: Folder
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return comparison.link(tile)

    by_tile = tiles.groupBy("pivot", "row", "column")
    return materialize_to_parquet(
        by_tile.applyInArrow(verify_tile, f"{EDGE_SCHEMA}, settled boolean"), folder
    )
