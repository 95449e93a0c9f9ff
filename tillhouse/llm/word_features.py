"""Word and character n-gram features and vocabulary selection for the toxicity network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_strings,
    release_memory,
    iter_slices,
    split_words,
    concat_ranges,
)

NGRAM_BYTES = (3, 5, 6, 7, 8)
# How many of the most frequent words and trigrams, respectively, are always in the vocabulary.
COMMON_FEATURE_LIMITS = (2_000, 1_000)
WORD_BYTES_PER_BATCH = 2**19
MIN_EVIDENCE = 1e-3
EM_ITERATIONS = 5
# Smoothing pseudo-count: the number of clean texts added to every feature's document frequency.
CLEAN_PRIOR = 6


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with `split_words`, lowercasing and treating ASCII punctuation as whitespace."""
    byte_map = bytes(
        c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
    ).lower()
    data, offsets = flatten_bytes(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets
    )
    words, word_ids, offsets = split_words(
        normalized.cast(pa.large_string(), safe=False)
    )
    release_memory()
    return pc.utf8_lower(words), word_ids, offsets


def extract_word_features(
    words: pa.Array, vocabulary: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indexes and their feature ids, sorted by word index."""
    kind_offsets = lengths_to_offsets([*map(len, vocabulary)])
    pairs = [np.empty((2, 0), np.int32)]
    for batch in iter_slices(words, WORD_BYTES_PER_BATCH):
        pairs_by_kind = []
        for vocab_keys, offset, (word_ids, keys) in zip(
            vocabulary, kind_offsets, _keys(words[batch])
        ):
            positions = pc.index_in(keys, vocab_keys)
            word_ids = word_ids[positions.is_valid().to_numpy(zero_copy_only=False)]
            pairs_by_kind.append(
                np.int32(
                    [word_ids + batch.start, positions.drop_null().to_numpy() + offset]
                )
            )
        unsorted_pairs = np.hstack(pairs_by_kind)
        pairs.append(unsorted_pairs[:, np.argsort(unsorted_pairs[0], kind="stable")])
    return tuple(np.hstack(pairs))


def select_vocabulary(
    words: pa.Array, text_ids: np.ndarray, word_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[list[pa.Array], np.ndarray]:
    """Select the features to embed; return their keys, grouped by kind, and their evidence weights.

    `text_ids` and `word_ids` pair each text with its distinct words. Only common features and those
    predictive of the toxic label are selected. Including every rare word would make the network
    overfit the training texts.
    """
    word_toxic_counts = np.bincount(word_ids, is_toxic[text_ids], len(words))
    word_clean_counts = np.bincount(word_ids, minlength=len(words)) - word_toxic_counts

    vocabulary, is_common, is_candidate = [], [], []
    for kind, (feature_word_ids, keys) in enumerate(_keys(words)):
        release_memory()
        keys, n_toxic, n_clean = _sum_by_key(
            keys, feature_word_ids, word_toxic_counts, word_clean_counts
        )
        candidate_mask = n_toxic >= 2 + 3 * n_clean
        common_mask = np.zeros(len(n_toxic), bool)
        if kind < len(COMMON_FEATURE_LIMITS):
            common_mask[
                np.argsort(-n_toxic - n_clean, kind="stable")[
                    : COMMON_FEATURE_LIMITS[kind]
                ]
            ] = True
        vocabulary.append(pa.array(keys[candidate_mask | common_mask]))
        is_common.append(common_mask[candidate_mask | common_mask])
        is_candidate.append(candidate_mask[candidate_mask | common_mask])

    is_candidate = np.concatenate(is_candidate)
    feature_word_ids, feature_ids = extract_word_features(words, vocabulary)
    feature_word_ids = feature_word_ids[is_candidate[feature_ids]]
    feature_ids = feature_ids[is_candidate[feature_ids]]
    counts = np.bincount(feature_word_ids, minlength=len(words))
    text_feature_ids = feature_ids[
        concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    ]
    text_ids, feature_ids = distinct_pairs(
        np.repeat(text_ids, counts[word_ids]), text_feature_ids
    )
    is_word = np.arange(len(is_candidate)) < len(vocabulary[0])
    evidence = _fit_evidence(
        text_ids, feature_ids, is_toxic, np.where(is_word, 1e-2, 1e-4)
    )

    is_selected = np.concatenate(is_common) | (evidence >= MIN_EVIDENCE)
    masks_by_kind = np.split(is_selected, np.cumsum([*map(len, vocabulary)])[:-1])
    return [
        keys.filter(mask) for keys, mask in zip(vocabulary, masks_by_kind)
    ], evidence[is_selected]


def _keys(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indexes and 64-bit keys for each feature kind: word hashes, then byte n-grams of
    each size over the space-padded words. N-grams fit in eight bytes, so they aren't hashed.
    """
    yield np.arange(len(words)), hash_strings(words)
    space = pa.scalar(" ", words.type)
    data, offsets = flatten_bytes(pc.binary_join_element_wise(space, space, words))
    lengths = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    bytes_left = np.full(len(data), 8, np.uint8)
    for count in range(1, 8):
        bytes_left[offsets[1:][lengths >= count] - count] = count
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    for size in NGRAM_BYTES:
        yield word_ids[bytes_left >= size], byte_windows[
            bytes_left >= size
        ] & np.uint64(256**size - 1)


def _sum_by_key(
    keys: np.ndarray, word_ids: np.ndarray, *word_values: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct `keys` and per-key sums of each `word_values` array. Sorts `keys` in place."""
    word_ids = word_ids[np.argsort(keys)]
    keys.sort()
    starts = np.flatnonzero(_first_occurrence_mask(keys))
    return [
        keys[starts],
        *(
            np.add.reduceat(np.float32(values)[word_ids], starts)
            for values in word_values
        ),
    ]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of 32-bit integers given as parallel arrays."""
    pairs = left.astype(np.int64) << 32 | right
    pairs.sort()
    pairs = pairs[_first_occurrence_mask(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def _fit_evidence(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
) -> np.ndarray:
    """Fit the noisy-OR model P(toxic) = 1 - exp(-sum of evidence) by EM, starting from `evidence`.

    A text explained by one feature adds little weight to features that merely co-occur with it.
    """
    doc_frequencies = np.bincount(feature_ids, minlength=len(evidence))
    text_ids, feature_ids = (
        text_ids[is_toxic[text_ids]],
        feature_ids[is_toxic[text_ids]],
    )
    for _ in range(EM_ITERATIONS):
        prob_toxic = -np.expm1(
            -np.bincount(text_ids, evidence[feature_ids], len(is_toxic)) - 0.02
        )
        expected_counts = evidence * np.bincount(
            feature_ids, 1 / prob_toxic[text_ids], len(evidence)
        )
        evidence = expected_counts / (doc_frequencies + CLEAN_PRIOR)
    return evidence
