"""Computes word shingle sets, MinHash signatures and exact intersection sizes within one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    hash_strings,
    mix64,
    iter_slices,
    split_words,
    hash_windows,
)

SHINGLES_PER_BATCH = 2_048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `width`-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than `width` words has one shingle, and a
    text with no words has none.
    """
    for rows in iter_slices(texts):
        words, word_ids, offsets = split_words(pc.ascii_lower(texts[rows]))
        hashes = hash_strings(words)[word_ids]
        shingles = hash_windows(hashes, width)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start < width:
                yield hash_windows(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]


def hash_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a permutation of well-mixed shingle hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature, keeping one byte of the minimum hash per multiplier.

    The fraction of matching bytes in two signatures approximates the sets' Jaccard similarity.
    """
    odd_hashes = shingles.astype(np.uint32)[:, None] | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), SHINGLES_PER_BATCH):
        np.minimum(
            min_hashes,
            (odd_hashes[start : start + SHINGLES_PER_BATCH] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return (min_hashes >> 1).astype(np.uint8).tobytes()


def intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets indexed by `rows` and `columns`.

    Shingles that occur only once are dropped, so results are valid only for pairs of different
    indices. The rest form a binary incidence matrix that is multiplied by its transpose, one batch
    of shingles at a time.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), [*map(len, sets)])[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, shingle_ids.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(
            *np.searchsorted(shingle_ids, [start, start + SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), shingle_ids[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return sizes
