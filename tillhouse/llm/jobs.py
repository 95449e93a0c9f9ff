"""Job entry points that each run a corpus operator over a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BpeTokenizer, decode, encode
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.embedding_duplicates import SearchConfig, embedding_duplicates
from tillhouse.llm.frames import read_corpus_table
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.shards import shard_index, write_shards
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.urls import apply_url_rules
from tillhouse.llm.weak_labels import fit_quality, score_quality
from tillhouse.sources.scratch import create_scratch_folder

# (host, path, verdict) rules used when no rules table is given.
DEFAULT_URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def embedding_groups(
    spark: SparkSession, source_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and mark one per group as kept."""
    return embedding_duplicates(
        read_corpus_table(spark, source_dir, "embeddings"), SearchConfig(threshold)
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    bpe = BpeTokenizer(tokenizer)
    documents = read_corpus_table(spark, source_dir, "documents")
    return decode(encode(documents, bpe), bpe).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    key: str = "epoch-0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all token ids to shards in training order and return the index read back from them.

    If `folder` is omitted, the shards are temporary and are deleted when the application exits.
    """
    folder = folder or create_scratch_folder(spark, "shards").discard_at_exit().path
    documents = read_corpus_table(spark, source_dir, "documents")
    return shard_index(
        spark, write_shards(documents, BpeTokenizer(tokenizer), folder, key)
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    documents = read_corpus_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(
        documents, read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained only on heuristic weak labels."""
    documents = read_corpus_table(spark, source_dir, "documents")
    _, scorer = fit_quality(documents)
    return score_quality(documents, scorer).select("doc_id", "score", "kept")


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format every conversation as a single text, along with the spans to train on."""
    return format_conversations(read_corpus_table(spark, source_dir, "conversations"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply quality rules to every document, calibrating per-language thresholds on the labels."""
    documents, labels = (
        read_corpus_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return apply_quality_rules(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def url_verdicts(
    spark: SparkSession, source_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block every page by its URL. `rules` is the path to a Parquet rules table."""
    if rules:
        rules_df = spark.read.parquet(rules)
    else:
        rules_df = spark.createDataFrame(
            DEFAULT_URL_RULES, "host string, path string, verdict string"
        )
    pages = read_corpus_table(spark, source_dir, "pages")
    return apply_url_rules(pages, rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(
    spark: SparkSession,
    source_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into sequences and return each piece's placement and checksum."""
    documents = read_corpus_table(spark, source_dir, "documents")
    pieces = tokenize_and_split(documents, BpeTokenizer(tokenizer), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def near_duplicate_groups(
    spark: SparkSession, source_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by five-word shingle similarity and mark one per group as kept."""
    return near_duplicates(read_corpus_table(spark, source_dir, "documents"), threshold)
