"""Helpers for building small test corpora. All test texts, chat turns and URLs are synthetic."""

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.bpe import DEFAULT_TOKENIZER, BpeTokenizer

SYLLABLES = "ka lo mi ne ru sa ti vo ba de fi gu ha jo pe".split()
# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = ("zorblat", "quexwyn", "drazzik")
EDGE_CASE_TEXTS = (None, "", " \n\t", "one", "é漢\U0001f600 \x00 <|endoftext|>")


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def replace_random_words(
    rng: Random, text: str, replacement: str, count: int = 1
) -> str:
    """Replace `count` randomly chosen words in `text` with `replacement`."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), count):
        words[i] = replacement
    return " ".join(words)


def junk(rng: Random, num_words: int) -> str:
    """Generate low-quality text with excessive symbols, sometimes in all caps."""
    words = prose(rng, num_words).split()
    return rng.choice(
        ["### ".join(words), " | ".join(words), "!! ".join(words).upper()]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with a constant `lang` column.

    Use `extra_columns` to add constant columns that test for name collisions.
    """
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.withColumns(dict.fromkeys(["lang", *extra_columns], F.lit("xx")))


def labels(spark: SparkSession, rows: Iterable[tuple], label_column: str) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id long, {label_column} int")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


@cache
def vocabulary() -> BpeTokenizer:
    return BpeTokenizer()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
