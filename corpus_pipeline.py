"""Build packed training sequences from raw documents: two filters, deduplication, then packing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from
which it may read `labels`. Every stage except the last preserves its input schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.frames import read_corpus_table, stored
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Null or empty texts and duplicates pass."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing the base or calibrated rules. Null or empty texts fail the former."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at similarity 0.8, keeping one lowest-ID row per group and all null-ID rows."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token IDs and positions in the packed sequences.

    A null or empty text produces a single EOS token.
    """
    return pack_pieces(tokenize_and_split(docs, BpeTokenizer())).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output.

    Each stage's output is written as Parquet to the cluster's shared directory and read back, so
    losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
