"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import release_memory, sanitise_text
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus folder."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to a shared scratch folder that is deleted when the application exits."""
    return materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, label).discard_at_exit()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP) != "true"
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP, "false")


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def listed(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the `rows` whose `key` is in the single-column `keys`, or the rest with "left_anti".

    `keys` is broadcast if it is small enough, to avoid shuffling wide rows.
    """
    key_col = temp_column_name()
    return rows.join(broadcast_if_small(keys.toDF(key_col)), key == F.col(key_col), how)


def fit_on_sample(
    fit: Callable[[pa.Array, np.ndarray], dict],
    documents: DataFrame,
    targets: DataFrame,
    max_documents: int,
    max_bytes: int,
) -> dict:
    """Run `fit` in a single task on a deterministic sample of distinct texts and their targets.

    `targets` has `doc_id` and a `target` in [0, 1]. The sample is stratified at 0.5, and each class
    gets half of `max_documents` and `max_bytes` so that a minority class is well represented. Texts
    are never truncated; those over 1% of `max_bytes` are skipped so that none dominates the sample.
    An empty text with target 0 is always added. `fit` returns the model parameters as arrays and
    plain values.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.concat_batches(list(batches)).sort_by("turn")
        parameters = fit(sample["text"], sample["target"].to_numpy())
        release_memory()
        yield pa.record_batch({"parameters": [pickle.dumps(parameters)]})

    is_positive = F.col("target") >= 0.5
    valid_targets = targets.dropna().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    negatives, positives = (
        valid_targets.filter(in_class)
        .orderBy(F.xxhash64("doc_id"), "target")
        .limit(max_documents // 2)
        for in_class in (~is_positive, is_positive)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .filter(F.zeroifnull(F.octet_length("text")) <= max_bytes // 100)
        .groupBy(sanitise_text("text").alias("text"))
        .agg(F.avg("target").alias("target"))
        .withColumns({"turn": F.xxhash64("text"), "size": F.octet_length("text")})
    )
    with create_scratch_folder(documents.sparkSession, "sample") as folder:
        texts = materialize_to_parquet(texts, folder)
        sizes = (
            texts.select("turn", "size", is_positive)
            .orderBy("turn")
            .limit(max_documents)
        )
        remaining_bytes = [max_bytes // 2] * 2
        hash_cutoffs = [None, None]
        for text_hash, size, label in sizes.collect():
            remaining_bytes[label] -= size
            if remaining_bytes[label] >= 0:
                hash_cutoffs[label] = text_hash
        within_budget = F.col("turn") <= F.when(is_positive, hash_cutoffs[1]).otherwise(
            hash_cutoffs[0]
        )
        empty_text = folder.spark.range(0, 1, 1, 1).selectExpr(
            "'' AS text", "0D AS target"
        )
        sample = texts.filter(within_budget).unionByName(
            empty_text, allowMissingColumns=True
        )
        (result,) = (
            sample.coalesce(1).mapInArrow(fit_partition, "parameters binary").collect()
        )
    return pickle.loads(result.parameters)
