"""Tests for the toxicity model: gradients, held-out accuracy and full-document scoring."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    replace_random_words,
)
from tests.support.comparison import values
from tillhouse.llm import recurrent
from tillhouse.llm.frames import fit_on_sample
from tillhouse.llm.jobs import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, train


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [prose(rng, rng.randint(20, 150)) for _ in range(400)]
    texts[:60] = [
        replace_random_words(rng, text, rng.choice(TOXIC_WORDS)) for text in texts[:60]
    ]
    label_rows = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(400)),
        (None, 1),
        (99, None),
        (5, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts), "target"), labels(spark, label_rows, "toxic")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initial_weights(3, 4, rng)
    weights = {
        name: rng.normal(size=weight.shape) for name, weight in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    targets = np.array([0.0, 1.0])

    def compute_loss() -> float:
        logits = recurrent.logits(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = recurrent.gradients(weights, inputs, targets)
    for array, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        delta = 1e-7 * rng.normal(size=array.shape)
        loss_before = compute_loss()
        array += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3, abs=1e-13
        )


def test_detects_single_toxic_word_regardless_of_position_and_text_length(model):
    words = prose(Random(1), 100).split()
    toxic_texts = [" ".join([*words[:i], "Zorblat!", *words[i:]]) for i in range(101)]
    long_text = prose(Random(2), 200_000)
    *toxic_scores, clean_score = model.scores(
        pa.array([*toxic_texts, f"{long_text} quexwyn", long_text])
    ).to_pylist()
    assert min(toxic_scores) >= 0.7 > clean_score


def test_model_learns_bidirectional_context():
    rng = Random(3)
    phrase_labels = {
        "zorblat": 1,
        "never zorblat": 0,
        "zorblat indeed": 0,
        "indeed zorblat never": 1,
    }
    phrases = [rng.choice(list(phrase_labels)) for _ in range(900)]
    texts = pa.array(
        [replace_random_words(rng, prose(rng, 8), phrase) for phrase in phrases]
    )
    targets = np.array([phrase_labels[phrase] for phrase in phrases], float)
    scores = train(texts[:800], targets[:800]).scores(texts[800:]).to_numpy()
    assert np.mean((scores >= 0.7) == targets[800:]) >= 0.95


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "ka lo"),
        (9, "ka drazzik lo"),
    ]
    source_df = documents(spark, rows, "score", "predicted")
    scored = score_toxicity(source_df, model).toArrow()
    assert values(scored, "predicted", "doc_id")[-2:] == [(0, 4), (1, 9)]
    assert all(0 <= score <= 1 for score in values(scored, "score"))
    assert drop_toxic(source_df, model).collect() == source_df.collect()[:-1]


@pytest.mark.parametrize("count", [0, 5])
def test_predicts_non_toxic_without_positive_examples(spark, count):
    source_df = documents(spark, enumerate(EDGE_CASE_TEXTS[:count]))
    model = fit_toxicity(source_df, labels(spark, [(0, 0), (77, 1)], "toxic"))
    assert values(score_toxicity(source_df, model), "predicted") == [0] * count


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    source_df = documents(
        spark, ((doc_id, f"{doc_id:010d}") for doc_id in range(1_000))
    )
    targets_df = source_df.selectExpr("doc_id", "double(doc_id < 100) AS target")

    def collect_sample(df, max_documents: int, max_bytes: int) -> dict:
        def fit(texts, targets):
            return {"texts": texts.to_pylist(), "targets": sorted(targets)}

        return fit_on_sample(fit, df, targets_df, max_documents, max_bytes)

    row_limited = collect_sample(source_df, 60, 10**6)
    byte_limited = collect_sample(source_df, 600, 1_000)
    assert (
        row_limited["targets"] == [0] * 31 + [1] * 30 and row_limited["texts"][-1] == ""
    )
    assert byte_limited["targets"] == [0] * 51 + [1] * 50
    assert collect_sample(source_df.repartition(3), 600, 1_000) == byte_limited


def test_predicts_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    scored = (
        toxicity_scores(spark, str(data_dir / "sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    scored = scored.toArrow().to_pandas()
    toxic, clean = (scored[scored.toxic == label] for label in (1, 0))
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() >= 0.95
    assert toxic.predicted.mean() >= 0.85 and clean.predicted.mean() <= 0.015


def test_no_leakage_from_held_out_labels_or_extra_columns(spark, data_dir, tmp_path):
    source_dir = data_dir / "sf0.001"
    held_out_expr = "crc32(string(doc_id)) % 3 = 1"
    projections = {
        "labels": ["doc_id", f"if({held_out_expr}, 1 - toxic, toxic) AS toxic"],
        "documents": ["doc_id", "text"],
    }
    for name, columns in projections.items():
        df = spark.read.parquet(str(source_dir / f"{name}.parquet")).selectExpr(
            *columns
        )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    before_df, after_df = (
        toxicity_scores(spark, str(corpus_dir)) for corpus_dir in (source_dir, tmp_path)
    )
    assert values(after_df, "score") == pytest.approx(
        values(before_df, "score"), abs=1e-5
    )
