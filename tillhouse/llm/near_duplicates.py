"""Near-duplicate text detection using MinHash signatures, an LSH forest and exact verification.

1. Compute all signatures in one pass and deduplicate texts with identical shingle sets.
2. Generate candidates from longest-common-prefix neighbours and oversized nodes (`forest`).
3. Verify the candidates against their full shingle sets (`families`).
4. Group documents by the connected components of the verified edges.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import release_memory, sanitise_text
from tillhouse.llm.families import ComparisonConfig, verify_candidate_pairs
from tillhouse.llm.forest import LSHForestConfig, candidate_pairs, oversized_node_edges
from tillhouse.llm.frames import listed, releasing_shuffles, temp_column_name, stored
from tillhouse.llm.links import groups
from tillhouse.llm.shingles import hash_multipliers, shingle_sets, signature
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    trees: int = 24,
    block_weight: int = 1_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `documents`.

    Two texts match if the Jaccard similarity of their word shingle sets is at least `threshold`,
    using exact arithmetic. `component_id` is the minimum id in the connected component, and that
    document is kept. Null texts and texts without words have no shingles and never match. Rows
    with a null id never match, have a null component and are kept. Rows that share an id count as
    one document that can match on any of its texts, and all are returned. Other columns are ignored.
    """
    forest_config = LSHForestConfig(threshold, trees)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    comparison_config = ComparisonConfig(exact_threshold, shingle_size, block_weight)
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    with create_scratch_folder(spark, "near-duplicates") as folder, releasing_shuffles(
        spark
    ):
        signatures = materialize_to_parquet(
            _compute_signatures(texts, shingle_size, forest_config.symbols), folder
        )
        eligible = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representative = F.min(
            F.struct("doc_id", "text_hash", "n_shingles", "signature")
        ).alias("first")
        deduplicated = (
            eligible.groupBy("digest").agg(representative).select("digest", "first.*")
        )
        deduplicated = materialize_to_parquet(deduplicated, folder)
        exact_duplicates = (
            eligible.select("digest", F.col("doc_id").alias("high"))
            .join(deduplicated.select("digest", F.col("doc_id").alias("low")), "digest")
            .filter("low < high")
        )
        pairs = candidate_pairs(deduplicated, forest_config, folder)
        oversized_edges = oversized_node_edges(deduplicated, forest_config)
        verified_edges = verify_candidate_pairs(
            pairs, oversized_edges, deduplicated, texts, comparison_config, folder
        )

        edges = verified_edges.union(exact_duplicates.select("low", "high"))
        components = groups(edges, folder).toDF("doc_id", "component")
        component_id = F.coalesce("component", "doc_id")
        result = lookup_join(signatures, components, ["doc_id"], "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return stored(result, "components")


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by `near_duplicates` with all their columns, one per non-null id."""
    components = near_duplicates(documents, **options).dropna(subset="doc_id")
    doc_id = F.col("doc_id")
    retained = listed(
        documents, doc_id, components.filter(~F.col("kept")).select(doc_id), "left_anti"
    )
    duplicate_ids = (
        components.filter("kept")
        .groupBy(doc_id)
        .count()
        .filter("count > 1")
        .select(doc_id)
    )
    if duplicate_ids.isEmpty():
        return retained
    rank_col = temp_column_name()
    row_number = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.desc("text")))
    deduplicated = (
        listed(retained, doc_id, duplicate_ids)
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
    )
    return listed(retained, doc_id, duplicate_ids, "left_anti").union(
        deduplicated.drop(rank_col)
    )


def _compute_signatures(
    texts: DataFrame, shingle_size: int, n_symbols: int
) -> DataFrame:
    """Compute each text's `n_shingles`, MinHash `signature` and full shingle set `digest`."""
    multipliers = hash_multipliers(n_symbols)

    def minhash_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                (
                    len(shingles),
                    hashlib.sha256(shingles).digest()[:16],
                    signature(shingles, multipliers),
                )
                for shingles in shingle_sets(batch["text"], shingle_size)
            ]
            columns = [batch["doc_id"], batch["text_hash"], *map(pa.array, zip(*rows))]
            yield pa.record_batch(
                columns, [field.split()[0] for field in SIGNATURE_SCHEMA.split(",")]
            )
        release_memory()

    return texts.mapInArrow(minhash_partition, SIGNATURE_SCHEMA)
