"""Clusters near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated into one weighted vector. Codebooks are fitted on a bounded
sample, and every vector is indexed. The number of cells to probe (nprobe) is tuned automatically
to reach the target recall on both the true neighbours of sample queries, found by brute force, and
synthetic neighbours exactly at the threshold, which are the hardest to find. Candidates in the
probed cells are then verified by cosine similarity (see `cell_join`).
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cell_join import join_cells
from tillhouse.llm.frames import releasing_shuffles, stored
from tillhouse.llm.links import groups
from tillhouse.llm.multi_index import (
    ROWS_PER_BATCH,
    VECTORS_PER_CELL,
    MultiIndex,
    as_matrix,
    cosine_similarities,
    l2_normalize,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall target and resource limits for the search.

    Codebooks are fitted on a sample of at most `sample_values` vector components, whose first
    `recall_queries` vectors are used as queries. A tile has about `tile_vectors` vectors per side.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    sample_values: int = 2**22
    recall_queries: int = 1_000
    tile_vectors: int = 8_192


def embedding_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every row of `embeddings`.

    Two vectors are linked if the search finds the pair and their cosine similarity meets the
    threshold. `component_id` is the minimum id in the connected component, and that vector is kept.
    An `embedding` that is null, empty or all zeros, or has a null or non-finite element, has no
    links, and vectors of different dimensions are never linked. A row with a null id has no links
    or component and is kept. Rows that share an id are represented by their maximum embedding and
    all get its result. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = rows.dropna().filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )

    with create_scratch_folder(spark, "embeddings") as folder, releasing_shuffles(
        spark
    ):
        vectors = valid_rows.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
        vectors = materialize_to_parquet(vectors.withColumn("digest", digest), folder)
        deduped = vectors.groupBy("embedding", "digest").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        deduped = materialize_to_parquet(
            deduped.withColumn("width", F.size("embedding")), folder
        )
        stats_by_dim = (
            _index_and_search(
                deduped.filter(F.col("width") == dim), dim, count, config, folder
            )
            for dim, count in deduped.groupBy("width")
            .count()
            .filter("count > 1")
            .collect()
        )
        exact_matches = deduped.select("vec_id", F.col("copies") - 1, "vec_id")
        link_stats = reduce(
            DataFrame.union, stats_by_dim, exact_matches.toDF("vec_id", "links", "low")
        )

        edges = link_stats.filter("low < vec_id").select(
            "low", F.col("vec_id").alias("high")
        )
        stats_by_digest = (
            deduped.join(
                link_stats.groupBy("vec_id").agg(F.sum("links").alias("links")),
                "vec_id",
            )
            .join(groups(edges, folder).toDF("vec_id", "component"), "vec_id", "left")
            .select(
                "digest", "links", F.coalesce("component", "vec_id").alias("component")
            )
        )
        stats_by_id = lookup_join(
            vectors.select("vec_id", "digest"), stats_by_digest, ["digest"]
        )
        component = F.coalesce("component", "vec_id")
        result = lookup_join(
            rows.select("vec_id"), stats_by_id, ["vec_id"], "left"
        ).select(
            "vec_id",
            F.zeroifnull("links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return stored(result, "components")


def tune_nprobe(
    vectors: DataFrame, index: MultiIndex, queries: pa.Table, config: SearchConfig
) -> int:
    """Return how many cells to probe for the target recall on true and synthetic neighbours."""
    query_vectors = as_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()

    def count_required_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            candidates, ids = as_matrix(batch["embedding"]), batch["vec_id"].to_numpy()
            is_match = (
                cosine_similarities(query_vectors, candidates) >= config.threshold
            ) & (query_ids[:, None] != ids)
            matched_queries = np.flatnonzero(is_match.any(axis=1))
            required_probes = [
                index.visits_needed(query_vectors[i], candidates[is_match[i]])
                for i in matched_queries
            ]
            if required_probes:
                histogram = np.unique(
                    np.concatenate(required_probes), return_counts=True
                )
                yield pa.record_batch(list(histogram), ["visits", "pairs"])

    histograms = vectors.mapInArrow(count_required_probes, "visits long, pairs long")
    nprobes, pair_counts = np.reshape(
        sorted(histograms.groupBy("visits").sum("pairs").collect()), (-1, 2)
    ).T
    min_nprobe = nprobes[
        np.cumsum(pair_counts) >= config.target_recall * pair_counts.sum()
    ][:1]

    rng = np.random.default_rng(0)
    synthetic_nprobes = []
    for query in l2_normalize(query_vectors):
        orthogonal = rng.normal(size=(-(-4_000 // len(query_vectors)), len(query)))
        orthogonal -= np.outer(orthogonal @ query, query)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        synthetic_neighbours = (
            config.threshold * query + math.sqrt(1 - config.threshold**2) * orthogonal
        )
        synthetic_nprobes.append(index.visits_needed(query, synthetic_neighbours))
    nprobe = int(
        max(
            [
                np.quantile(synthetic_nprobes, config.target_recall, method="higher"),
                *min_nprobe,
            ]
        )
    )
    log.info(
        "visiting %d of %d cells finds %d of the %d neighbours of %d queries",
        *(
            nprobe,
            index.side**2,
            pair_counts[nprobes <= nprobe].sum(),
            pair_counts.sum(),
            len(query_vectors),
        ),
    )
    return nprobe


def _index_and_search(
    vectors: DataFrame, dim: int, count: int, config: SearchConfig, folder: Folder
) -> DataFrame:
    """Index `count` vectors of dimension `dim` and return their link statistics."""
    sample_size = max(2, config.sample_values // dim)
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(2**40)) / 2**40
    sample = (
        vectors.filter(sample_key <= (2 * sample_size + 40) / count)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    sample = sample.select("vec_id", "embedding").toArrow()
    codebook_size = math.ceil(math.sqrt(count / VECTORS_PER_CELL))
    index = MultiIndex.fit(as_matrix(sample["embedding"]), codebook_size)
    nprobe = tune_nprobe(vectors, index, sample[: config.recall_queries], config)

    @F.arrow_udf("array<long>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        """Return each vector's assigned cell, then its higher probed cells in ascending order."""
        probe_lists = []
        for start in range(0, len(embeddings), ROWS_PER_BATCH):
            cells = index.nearest_cells(
                as_matrix(embeddings[start : start + ROWS_PER_BATCH]), nprobe
            )
            probe_lists += [
                np.sort(cell_ids[cell_ids >= cell_ids[0]]) for cell_ids in cells
            ]
        return pa.array(probe_lists, pa.list_(pa.int64()))

    indexed = materialize_to_parquet(
        vectors.withColumn("cells", get_probe_cells("embedding")), folder
    )
    return join_cells(indexed, config.threshold, config.tile_vectors, folder)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch[start : start + ROWS_PER_BATCH]
