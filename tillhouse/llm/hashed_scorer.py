"""Logistic regression on hashed document-level features, fitted to soft labels.

The features are the relative frequencies of words, word shapes (such as "Aa." or "a###") and
repeated word n-grams, plus a log-scale length bucket. Hashing them into a fixed number of buckets
keeps the model size independent of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.adam import Adam
from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_strings,
    mix64,
    iter_slices,
    split_words,
    hash_windows,
)
from tillhouse.llm.recurrent import sigmoid

BUCKETS = 2**18
RUN_WORDS = 4
STEPS, PENALTY = 150, 1e-5


@dataclass(frozen=True)
class HashedScorer:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, texts: pa.Array, targets: np.ndarray, corpus_mean: float
    ) -> "HashedScorer":
        """Fit the model to a sample. `corpus_mean` is the mean target over the full corpus."""
        chunks = [
            _sum_duplicate_entries(*_extract_features(texts[rows]), rows.start)
            for rows in iter_slices(texts)
        ]
        text_idx, buckets, values = map(np.concatenate, zip(*chunks))
        active_buckets, buckets = np.unique(buckets, return_inverse=True)
        sample_intercept = _logit((targets.sum() + 1) / (len(targets) + 2))
        weights = np.zeros(len(active_buckets))
        optimiser = Adam(weights, 0.5, STEPS, floor=1e-4)
        for _ in range(STEPS):
            logits = np.bincount(text_idx, weights[buckets] * values, len(targets))
            errors = (sigmoid(logits + sample_intercept) - targets) / len(targets)
            optimiser.step(
                np.bincount(buckets, errors[text_idx] * values) + PENALTY * weights
            )
        return cls(np.bincount(active_buckets, weights, BUCKETS), _logit(corpus_mean))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Predict the target for each text. Texts with no words score 0."""
        text_idx, buckets, values = _extract_features(texts)
        logits = np.bincount(text_idx, self.weights[buckets] * values, len(texts))
        has_words = np.bincount(text_idx, minlength=len(texts)) > 0
        return pa.array(sigmoid(logits + self.intercept) * has_words)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO matrix of (text indices, buckets, values). Duplicate entries are additive."""
    words, word_idx, offsets = split_words(texts)
    lengths = np.diff(offsets)
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    word_hashes = hash_strings(pc.utf8_lower(words))[word_idx]
    shape_hashes = _word_shape_hashes(words)[word_idx]

    ngram_hashes = hash_windows(word_hashes + text_idx.astype(np.uint64), RUN_WORDS)
    order = np.argsort(ngram_hashes)
    repeat_rows = text_idx[
        order[1:][ngram_hashes[order[1:]] == ngram_hashes[order[:-1]]]
    ]
    nonempty_rows = np.flatnonzero(lengths)
    feature_ids = np.concatenate(
        [np.zeros(len(repeat_rows)), 1 + 2 * np.log2(lengths[nonempty_rows])]
    )

    frequency_rows = np.concatenate([text_idx, text_idx, repeat_rows])
    hashes = np.concatenate(
        [word_hashes, shape_hashes, mix64(feature_ids.astype(np.uint64) + 1)]
    )
    values = np.concatenate([1 / lengths[frequency_rows], np.ones(len(nonempty_rows))])
    return (
        np.concatenate([frequency_rows, nonempty_rows]),
        (hashes % BUCKETS).astype(np.int64),
        values,
    )


def _word_shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of capitals, other letters or digits to one symbol."""
    byte_classes = np.arange(256, dtype=np.uint8)
    for first, last in ("09", "AZ", "az"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    data, offsets = flatten_bytes(words)
    data = byte_classes[data]
    is_run_start = data != np.roll(data, 1)
    is_run_start[offsets[:-1]] = True
    shapes = to_binary_array(
        data[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return mix64(hash_strings(shapes.dictionary))[shapes.indices.to_numpy()]


def _sum_duplicate_entries(
    text_idx: np.ndarray, buckets: np.ndarray, values: np.ndarray, row_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat_indices, inverse = np.unique(
        (text_idx + row_offset) * BUCKETS + buckets, return_inverse=True
    )
    return *np.int32(np.divmod(flat_indices, BUCKETS)), np.float32(
        np.bincount(inverse, values)
    )


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
