"""Scores toxicity with a bidirectional GRU and attention pooling over character and word inputs.

A word's input is the sum of its word and character n-gram embeddings, which handles
out-of-vocabulary spellings. Each text is split into overlapping windows and gets the maximum window
score, so toxic content is not diluted in long texts.

Labels are document-level, so training uses multiple-instance learning: it alternates between
selecting each text's highest-scoring window and training on those windows. Training runs in NumPy
on a bounded sample; scoring is one pass over all documents, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.adam import Adam
from tillhouse.llm.batches import (
    lengths_to_offsets,
    sliced_udf,
    concat_ranges,
    sanitise_text,
)
from tillhouse.llm.frames import fit_on_sample
from tillhouse.llm.recurrent import Weights, gradients, initial_weights, logits, sigmoid
from tillhouse.llm.word_features import (
    select_vocabulary,
    distinct_pairs,
    extract_word_features,
    split_normalized_words,
)

THRESHOLD = 0.7
WINDOW_WORDS, WINDOW_STRIDE = 48, 36
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 8
WINDOWS_PER_BATCH = 2_048

SEARCHES = 3
STEPS_PER_SEARCH = 130
BATCH_WINDOWS = 128
FOLDS, EVIDENCE_SCALE = 4, 4.0
# L1 penalty: keeps an embedding near 0 unless several texts give it consistent gradients.
EMBEDDING_PENALTY = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier's feature vocabulary, embeddings and network weights."""

    vocabulary: list[pa.Array]
    embeddings: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text's highest-scoring window."""
        words, word_ids, text_offsets = split_normalized_words(texts)
        vectors = self.word_vectors(
            *extract_word_features(words, self.vocabulary), len(words) + 1
        )
        windows, window_offsets = _build_windows(
            word_ids, text_offsets, padding=len(words)
        )
        max_logits = np.maximum.reduceat(
            self.window_logits(vectors, windows), window_offsets[:-1]
        )
        return pa.array(sigmoid(max_logits.astype(np.float64)))

    def word_vectors(
        self,
        word_ids: np.ndarray,
        features: np.ndarray,
        n_words: int,
        evidence: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute input vectors for `n_words` words. Training passes `evidence` separately."""
        sums = np.float32(
            [
                np.bincount(word_ids, column[features], n_words)
                for column in self.embeddings.T
            ]
        )
        sums[0] += EVIDENCE_SCALE * evidence
        return np.tanh(sums.T, order="C")

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        result = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            result[batch] = logits(
                self.weights, _embed_windows(vectors, windows[batch])
            )
        return result


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the labelled documents, capped at `max_documents` and `max_bytes`.

    `labels` has `doc_id` and `toxic` (1 or 0). Null ids and labels are ignored, and duplicate
    texts count once, with the mean of their labels. Without toxic examples every score is near 0.
    """
    targets = labels.select("doc_id", F.col("toxic").cast("double").alias("target"))
    n_toxic, n_labelled = targets.agg(
        F.zeroifnull(F.sum("target")), F.count("target")
    ).first()

    def fit(sample: pa.Array, sample_targets: np.ndarray) -> dict:
        return vars(
            train(sample, sample_targets, (n_toxic + 1) / (n_labelled + 2), seed)
        )

    return ToxicityModel(
        **fit_on_sample(fit, documents, targets, max_documents, max_bytes)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted` (1 if score >= `threshold`).

    A null or empty text is scored as one all-padding window, which the model has learned is
    non-toxic. Returns one row per input row; other columns pass through unless overwritten.
    """
    predicted = (F.col("score") >= threshold).cast("int")
    return documents.withColumn("score", _score(model)).withColumn(
        "predicted", predicted
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return documents.filter(_score(model) < threshold)


def train(
    texts: pa.Array, targets: np.ndarray, toxic_prior: float = 0.5, seed: int = 0
) -> ToxicityModel:
    """Fit the embeddings and the network to in-memory texts using backpropagation through time.

    Each feature's count-based evidence score is added to one component of its learned embedding,
    so a few toxic examples are enough. During training the evidence is computed out-of-fold, which
    avoids target leakage and lets the network learn how reliable it is.
    """
    rng = np.random.default_rng(seed)
    is_toxic = targets >= 0.5
    words, word_ids, text_offsets = split_normalized_words(texts)
    text_word_pairs = distinct_pairs(
        np.repeat(np.arange(len(texts)), np.diff(text_offsets)), word_ids
    )
    vocabulary, evidence = select_vocabulary(words, *text_word_pairs, is_toxic)
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % FOLDS
    fold_evidence = [
        _word_evidence(words, text_word_pairs, is_toxic, folds != n)
        for n in range(FOLDS)
    ]

    # Give each (fold, word) pair its own token id. The last id in each fold is the padding.
    token_ids, window_offsets = _build_windows(
        word_ids, text_offsets, padding=len(words)
    )
    token_ids += np.repeat(folds * (len(words) + 1), np.diff(window_offsets))[:, None]
    is_seen = np.zeros(FOLDS * (len(words) + 1), bool)
    is_seen[token_ids] = True
    seen_ids = np.flatnonzero(is_seen)
    windows = (np.cumsum(is_seen, dtype=np.int32) - 1)[token_ids]
    seen_evidence = np.concatenate(fold_evidence)[seen_ids]
    seen_word_ids = seen_ids % (len(words) + 1)
    feature_word_ids, features = extract_word_features(words, vocabulary)
    counts = np.bincount(feature_word_ids, minlength=len(words) + 1)
    starts, counts = lengths_to_offsets(counts)[seen_word_ids], counts[seen_word_ids]

    embeddings = np.zeros((len(evidence), EMBEDDING_SIZE))
    embeddings[: len(vocabulary[0])] = rng.normal(
        0, 0.1, (len(vocabulary[0]), EMBEDDING_SIZE)
    )
    weights = initial_weights(EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    model = ToxicityModel(vocabulary, embeddings, weights)
    n_steps = SEARCHES * STEPS_PER_SEARCH
    optimisers = {name: Adam(values, 0.02, n_steps) for name, values in weights.items()}
    embedding_optimiser = Adam(embeddings, 0.01, n_steps, floor=1e-3)
    class_indices = [
        indices
        for label in (False, True)
        if len(indices := np.flatnonzero(is_toxic == label))
    ]
    l1_penalty = EMBEDDING_PENALTY / min(map(len, class_indices))

    def embed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_ids = np.repeat(np.arange(len(ids)), counts[ids])
        feature_ids = features[concat_ranges(starts[ids], counts[ids])]
        return (
            model.word_vectors(row_ids, feature_ids, len(ids), seen_evidence[ids]),
            row_ids,
            feature_ids,
        )

    def train_step(batch: np.ndarray, batch_targets: np.ndarray) -> None:
        unique_ids, inverse = np.unique(batch, return_inverse=True)
        vectors, row_ids, feature_ids = embed(unique_ids)
        grads, d_inputs = gradients(
            weights, _embed_windows(vectors, inverse), np.float32(batch_targets)
        )
        for name, optimiser in optimisers.items():
            optimiser.step(grads[name])
        d_words = _sum_by_group(
            inverse.T.ravel(), d_inputs.swapaxes(1, 2), len(unique_ids)
        ) * (1 - vectors**2)
        d_embeddings = _sum_by_group(feature_ids, d_words[row_ids], len(embeddings))
        embedding_optimiser.step(d_embeddings + l1_penalty * np.sign(embeddings))

    window_scores = seen_evidence[windows].sum(axis=1)
    for search_round in range(SEARCHES):
        if search_round:
            vectors = [
                embed(ids)[0] for ids in np.array_split(np.arange(len(seen_ids)), 16)
            ]
            window_scores = model.window_logits(np.concatenate(vectors), windows)
        top_windows = windows[
            window_offsets[:-1]
            + [
                scores.argmax()
                for scores in np.split(window_scores, window_offsets[1:-1])
            ]
        ]
        for _ in range(STEPS_PER_SEARCH):
            batch = np.concatenate(
                [rng.choice(indices, BATCH_WINDOWS // 2) for indices in class_indices]
            )
            train_step(top_windows[batch], targets[batch])
    embeddings[:, 0] += EVIDENCE_SCALE * evidence
    # Training batches were class-balanced, so correct the bias for the true class prior.
    weights["output_bias"] += np.log(toxic_prior / (1 - toxic_prior))
    return model


def _word_evidence(
    words: pa.Array, text_word_pairs: tuple, is_toxic: np.ndarray, text_mask: np.ndarray
) -> np.ndarray:
    """Sum the evidence of each word's features, using only the texts selected by `text_mask`."""
    selected_pairs = (ids[text_mask[text_word_pairs[0]]] for ids in text_word_pairs)
    vocabulary, evidence = select_vocabulary(words, *selected_pairs, is_toxic)
    word_ids, features = extract_word_features(words, vocabulary)
    return np.bincount(word_ids, evidence[features], len(words) + 1)


def _score(model: ToxicityModel) -> Column:
    return sliced_udf(model.scores, "double")(sanitise_text("text"))


def _build_windows(
    word_ids: np.ndarray, text_offsets: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids of each sliding window, and the offsets delimiting each text's windows.

    The last window is aligned to the end of the text, so only texts under one window are padded.
    """
    max_starts = np.maximum(np.diff(text_offsets) - WINDOW_WORDS, 0)
    counts = 1 - (-max_starts // WINDOW_STRIDE)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
        max_starts[text_ids],
    )
    positions = (text_offsets[text_ids] + starts)[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= text_offsets[text_ids + 1, None]] = len(word_ids)
    return np.append(word_ids, np.int32(padding))[positions], lengths_to_offsets(counts)


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors.take(windows.T, axis=0).swapaxes(1, 2)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    columns = rows.reshape(-1, EMBEDDING_SIZE).T
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in columns], axis=1
    )
