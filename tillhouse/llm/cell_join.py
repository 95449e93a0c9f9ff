"""Cosine similarity join between vectors and the members of the index cells they probe.

Adjacent cells are grouped into buckets (the `shelf` column). A vector is sent once to each bucket
it probes, where it is compared with the members in double precision. Large buckets are split into
tiles of bounded size. Each tile emits link counts and a spanning forest rather than all pairs.

An oversized bucket is usually caused by one cluster of near-duplicates. Vectors within half the
threshold angle of a chosen member form the bucket's core, and are all linked by the triangle
inequality. Their links are counted without pairwise comparison, so the cluster takes linear time.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.links import spanning_stars
from tillhouse.llm.multi_index import (
    VECTORS_PER_CELL,
    as_matrix,
    cosine_similarities,
    l2_normalize,
)
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize_to_parquet

LINK_STATS_SCHEMA = "vec_id long, links long, low long"
COSINES_PER_BATCH = 2**20


def join_cells(
    indexed: DataFrame, threshold: float, tile_size: int, folder: Folder
) -> DataFrame:
    """Return rows of `vec_id`, a partial link count (`links`) and the minimum id reached (`low`).

    `indexed` has `vec_id`, `embedding`, the number of `copies` it represents, and the `cells` it
    probes: its own cell followed by higher ones only, so each pair is found from one side.
    """
    bucket_expr = f"cell div {max(1, tile_size // VECTORS_PER_CELL // 2)}"
    buckets = F.expr(f"array_distinct(transform(cells, cell -> {bucket_expr}))")
    probes = indexed.select("*", F.posexplode(buckets).alias("stop", "shelf")).select(
        *("shelf", "vec_id", "copies", "embedding"),
        (F.col("stop") == 0).alias("is_home"),
        F.col("cells")[0].alias("home"),
        F.expr(f"filter(cells, cell -> {bucket_expr} = shelf)").alias("cells"),
    )
    probes = _with_core_flag(probes, threshold, tile_size, folder)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, threshold)

    tiles = _assign_tiles(probes, tile_size, folder).groupBy("shelf", "row", "column")
    link_stats = tiles.applyInArrow(verify_tile, LINK_STATS_SCHEMA).union(
        _count_core_links(probes.filter("is_core"))
    )
    return materialize_to_parquet(link_stats, folder)


def _with_core_flag(
    probes: DataFrame, threshold: float, tile_size: int, folder: Folder
) -> DataFrame:
    """Add `is_core`. A bucket with more than `tile_size` members gets a core centred on one."""
    members = probes.filter("is_home")
    centre_id = F.min_by("vec_id", F.xxhash64("vec_id")).alias("vec_id")
    buckets = members.groupBy("shelf").agg(centre_id, F.count("*").alias("residents"))
    centre_ids = materialize_to_parquet(
        buckets.filter(F.col("residents") > tile_size).select("vec_id"), folder
    )
    if centre_ids.isEmpty():
        return probes.withColumn("is_core", F.lit(False))
    centres = members.join(broadcast_if_small(centre_ids), "vec_id").select(
        "shelf", "embedding"
    )
    centres = broadcast_if_small(
        materialize_to_parquet(centres.toDF("shelf", "centre"), folder)
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_near_centre(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        mask = np.array(centres.is_valid())
        if mask.any():
            left, right = (
                l2_normalize(as_matrix(side.filter(mask)))
                for side in (vectors, centres)
            )
            mask[mask] = (left * right).sum(axis=1) >= half_angle_cosine
        return pa.array(mask)

    with_centres = probes.join(centres, "shelf", "left")
    return with_centres.withColumn(
        "is_core", is_near_centre("embedding", "centre")
    ).drop("centre")


def _count_core_links(core_vectors: DataFrame) -> DataFrame:
    """Count the links among core vectors using per-cell member and probe counts."""
    probes = core_vectors.select(
        "vec_id", "copies", "home", F.explode("cells").alias("cell")
    )
    is_member = F.col("cell") == F.col("home")
    cell_stats = probes.groupBy("cell").agg(
        F.sum(F.when(is_member, F.col("copies"))).alias("hosts"),
        F.sum("copies").alias("everyone"),
        F.min("vec_id").alias("low"),
    )
    link_count = F.when(is_member, F.col("everyone") - F.col("copies")).otherwise(
        F.col("hosts")
    )
    return lookup_join(probes, cell_stats.filter("hosts > 0"), ["cell"]).select(
        "vec_id", link_count, "low"
    )


def _assign_tiles(probes: DataFrame, tile_size: int, folder: Folder) -> DataFrame:
    """Replicate vectors to their tiles. Query rows list their probed `cells`; members have null.

    Queries are hash-partitioned into tile rows and members into tile columns, with core partitions
    last. Tiles that pair a core row with a core column are skipped.
    """
    is_core = F.col("is_core")
    axis_filters = {"row": F.lit(True), "column": F.col("is_home")}
    grid_sizes = probes.groupBy("shelf").agg(
        *(
            F.ceil(F.count_if(on_axis & is_kind) / tile_size).alias(f"{kind}_{axis}s")
            for axis, on_axis in axis_filters.items()
            for kind, is_kind in {"outer": ~is_core, "core": is_core}.items()
        )
    )
    probes = probes.join(
        broadcast_if_small(materialize_to_parquet(grid_sizes, folder)), "shelf"
    )

    def assign_index(axis: str) -> Column:
        n_outer = F.col(f"outer_{axis}s")
        n_core = F.col(f"core_{axis}s")
        id_hash = F.xxhash64("vec_id")
        return F.when(is_core, n_outer + F.pmod(id_hash, n_core)).otherwise(
            F.pmod(id_hash, n_outer)
        )

    def explode_indices(axis: str) -> Column:
        count = F.col(f"outer_{axis}s") + F.when(is_core, 0).otherwise(
            F.col(f"core_{axis}s")
        )
        return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))

    vector_cols = "shelf", "vec_id", "copies", "embedding", "home"
    queries = probes.select(
        *vector_cols, "cells", assign_index("row"), explode_indices("column")
    )
    members = probes.filter("is_home").select(
        *vector_cols, F.lit(None), explode_indices("row"), assign_index("column")
    )
    return queries.union(members).toDF(*vector_cols, "cells", "row", "column")


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's queries with its members, counting same-cell pairs from the lower id."""
    ids, copies, assigned_cells = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "home")
    )
    vectors = as_matrix(tile["embedding"])
    cells = tile["cells"].combine_chunks()
    is_member = cells.is_null().to_numpy(zero_copy_only=False)
    query_indices = pc.list_parent_indices(cells).to_numpy()
    probed_cells = cells.flatten().to_numpy()

    link_counts = np.zeros(len(ids), np.int64)
    edges = [(ids[:0], ids[:0])]
    for cell in np.intersect1d(assigned_cells[is_member], probed_cells):
        queries = query_indices[probed_cells == cell]
        members = np.flatnonzero(is_member & (assigned_cells == cell))
        for batch in np.array_split(
            queries, -(-len(queries) * len(members) // COSINES_PER_BATCH)
        ):
            is_linked = (
                cosine_similarities(vectors[batch], vectors[members]) >= threshold
            )
            is_linked &= (assigned_cells[batch, None] < cell) | (
                ids[batch, None] < ids[members]
            )
            if is_linked.any():
                link_counts[batch] += is_linked @ copies[members]
                link_counts[members] += copies[batch] @ is_linked
                query_pos, member_pos = np.nonzero(is_linked)
                edges.append(
                    spanning_stars(ids[batch[query_pos]], ids[members[member_pos]])
                )

    low, high = spanning_stars(*map(np.concatenate, zip(*edges)))
    ids, link_counts = ids[link_counts > 0], link_counts[link_counts > 0]
    root_by_id = dict(zip(high.tolist(), low.tolist()))
    root_ids = np.array(
        [root_by_id.get(vec_id, vec_id) for vec_id in ids.tolist()], np.int64
    )
    return pa.table({"vec_id": ids, "links": link_counts, "low": root_ids})
