"""Test that each pipeline stage removes exactly the documents injected to trigger it."""

from random import Random

import numpy as np

import corpus_pipeline
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    library_ids,
    prose,
    replace_random_words,
)
from tests.support.comparison import values


def write_corpus(spark, corpus_dir, rows, label_rows) -> str:
    source_df = documents(spark, rows, "score", "kept", "length", "toxic")
    source_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    clean = {n: prose(rng, rng.randint(80, 300)) for n in range(400)}
    clean |= {400: prose(rng, 50_000), None: prose(rng, 50)}
    toxic = {
        n: replace_random_words(rng, prose(rng, 90), TOXIC_WORDS[n % 3], 2)
        for n in range(500, 560)
    }
    low_quality = {n: junk(rng, 90) for n in range(600, 660)} | dict(
        enumerate(EDGE_CASE_TEXTS, 700)
    )
    duplicates = {
        800 + n: replace_random_words(rng, clean[n], "changed", n % 2)
        for n in range(30)
    }
    rows = [*(clean | toxic | low_quality | duplicates).items(), (7, clean[7])]
    label_rows = [
        (n, int(n not in low_quality), int(n in toxic)) for n, _ in rows if n and n % 4
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, label_rows)

    stage_outputs = {}
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda docs, name: stage_outputs.setdefault(name, original_stored(docs, name)),
    )
    pieces_df = corpus_pipeline.run(spark, corpus_dir)

    expected_by_stage = {
        "toxicity": clean | low_quality | duplicates,
        "quality_rules": clean | duplicates,
        "near_duplicates": clean,
    }
    for name, expected in expected_by_stage.items():
        assert dict(values(stage_outputs[name], "doc_id", "text")) == expected
        assert (
            stage_outputs[name].schema
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
        )
    token_ids_by_doc = {doc_id: [] for doc_id in clean}
    for doc_id, _, token_bytes in values(
        pieces_df.dropna(subset="offset"), "doc_id", "piece", "token_ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in clean.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
