"""Test text quality metrics against a Python reference, and the bound on false rejections."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, labels, prose
from tests.support.comparison import values
from tillhouse.llm import quality_rules
from tillhouse.llm.jobs import quality_verdicts
from tillhouse.llm.quality_rules import (
    CalibrationConfig,
    Rule,
    drop_low_quality,
    apply_quality_rules,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    text, find_words = text or "", re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols, is_repetitive = sum(map(text.count, "#*$%&|<>")), 100 * len(
        repeated_positions
    ) > 30 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, is_repetitive or len(words) < 20)


def test_sample_corpus_metrics_match_reference_and_low_quality_is_rejected(
    spark, data_dir
):
    corpus_dir = data_dir / "sf0.01"
    result = quality_verdicts(spark, str(corpus_dir)).toArrow()
    rows = values(pq.read_table(corpus_dir / "documents.parquet"), "doc_id", "text")
    assert values(result, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *reference_quality_metrics(text)) for n, text in rows
    ]

    labelled = result.to_pandas().merge(
        pq.read_table(corpus_dir / "labels.parquet").to_pandas()
    )
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rates[1] >= 0.99
        and pass_rates[0] <= 0.1
        and not labelled[labelled.base_failed].kept.any()
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = Random(0)
    chars = [
        "a",
        "b",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "#",
        "\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(chars, k=60)) for _ in range(100)),
        *(" ".join(rng.choices("ab", k=count)) for count in range(5, 60)),
        *(" ".join(map(str, [*range(9), *range(count)])) for count in (50, 51)),
        "x " * 9,
        prose(rng, 100_000) * 2,
    ]
    source_df = documents(
        spark, enumerate(texts), "words", "n_words", "stratum", "kept"
    )
    result = apply_quality_rules(source_df, labels(spark, [], "quality")).toArrow()
    assert values(result, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *reference_quality_metrics(t)) for n, t in enumerate(texts)
    ]
    assert set(values(result, "base_failed", "kept")) == {(True, False), (False, True)}


def test_calibrates_per_stratum_and_evaluates_null_or_duplicate_ids_per_row(spark):
    rng = Random(1)

    def make_table_text() -> str:
        return " | ".join(prose(rng, 40).split())

    labelled = [
        *((prose(rng, 40), None, 1) for _ in range(300)),
        *((junk(rng, 40), None, 0) for _ in range(40)),
        *((make_table_text(), "tables", 1) for _ in range(300)),
    ]
    unlabelled = [
        (900, make_table_text(), "tables"),
        (901, make_table_text(), None),
        (902, make_table_text(), "unlabelled"),
    ]
    duplicate_id_rows = [
        (n, text, None) for n in (None, 903, 903) for text in (prose(rng, 40), None)
    ]
    rows = [
        *((n, text, lang) for n, (text, lang, _) in enumerate(labelled)),
        *unlabelled,
        *duplicate_id_rows,
    ]
    source_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    source_df = source_df.withColumns(
        dict.fromkeys(["key", "stratum", "quality"], F.lit(0))
    )
    label_rows = [
        *((n, quality) for n, (*_, quality) in enumerate(labelled)),
        (None, 1),
        (901, None),
    ]

    filtered_df = drop_low_quality(source_df, labels(spark, label_rows * 2, "quality"))
    assert filtered_df.columns == source_df.columns
    assert values(filtered_df, "doc_id") == [
        None,
        *range(300),
        *range(340, 640),
        900,
        902,
        903,
        903,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(
        documents(spark, []), labels(spark, [(1, 1)], "quality")
    ).isEmpty()


def test_binomial_critical_values_match_exact_arithmetic(spark):
    def compute_critical_value(n: int) -> int:
        tails = accumulate(math.comb(n, k) * 19 ** (n - k) for k in range(n + 1))
        return next(
            k
            for k, tail in enumerate(tails)
            if Fraction(tail, 20**n) > Fraction(1, 100)
        )

    sample_sizes = [0, 1, 89, 90, 500, 6_000]
    trials_df = spark.createDataFrame([(n,) for n in sample_sizes], "n long")
    result = quality_rules.binomial_critical_values(trials_df, chance=0.05, doubt=0.01)
    assert values(result, "n", "k") == [
        (n, compute_critical_value(n)) for n in sample_sizes
    ]


def test_false_rejection_rate_is_bounded_when_stricter_cutoffs_would_improve_recall(
    spark,
):
    # Both signals are uniform for good documents, so their pass rate is the product of the cutoffs.
    is_good = F.col("id") < 60_000
    signals_df = spark.range(0, 90_000, 1, 4).select(
        F.col("id").alias("doc_id"),
        F.col("id").alias("text_hash"),
        (F.col("id") % 30).cast("string").alias("stratum"),
        is_good.cast("int").alias("quality"),
        F.lit(1).alias("one"),
        *(
            (1 - F.rand(ord(name)) * F.when(is_good, 1).otherwise(0.3)).alias(name)
            for name in "az"
        ),
    )
    rules = {name: Rule(name, "one", 0.7, 1.0) for name in "az"}
    cutoffs_df = quality_rules.calibrate(
        signals_df.drop("quality"), signals_df, CalibrationConfig(0.2), rules
    )
    risks = 1 - cutoffs_df.toArrow().to_pandas().groupby("stratum").cutoff.prod()
    assert len(risks) == 30 and 0.12 < risks.min() and risks.max() <= 0.2
