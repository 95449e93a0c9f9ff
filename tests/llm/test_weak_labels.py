"""Test the label model on votes of known accuracy and the quality classifier on unseen labels."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support.comparison import values
from tillhouse.llm.jobs import quality_scores
from tillhouse.llm.weak_labels import ABSTAIN, LabelModel, fit_quality, score_quality


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.random((100_000, 1)) < 0.7
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_quality_scores_agree_with_unseen_labels(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.01/labels.parquet"))
    scored_df = quality_scores(spark, str(data_dir / "sf0.01")).join(
        labels_df, "doc_id"
    )
    keep_rates = scored_df.toArrow().to_pandas().groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.1


def test_classifier_is_robust_to_edge_cases_and_heavy_duplication(spark):
    rng = Random(0)
    good_texts = [
        *(prose(rng, rng.randint(60, 400)) for _ in range(300)),
        prose(rng, 100_000),
    ]
    bad_texts = [*(junk(rng, 100) for _ in range(60)), *[junk(rng, 80)] * 500]
    rows = [
        *enumerate(good_texts + bad_texts),
        *((None, text) for text in EDGE_CASE_TEXTS),
        (0, good_texts[0]),
    ]
    source_df = documents(spark, rows, "score", "kept", "votes", "n_words", "target")
    scored = score_quality(source_df, fit_quality(source_df)[1]).toArrow()

    kept_by_text = dict(values(scored, "text", "kept"))
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in values(scored, "score")
    )
    assert all(kept_by_text[text] for text in good_texts)
    assert not any(kept_by_text[text] for text in [*bad_texts, *EDGE_CASE_TEXTS[:3]])


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_quality(empty_df)[1]).isEmpty()
