"""A keyed pseudorandom permutation of [0, size), computed independently for each index.

A Feistel network permutes the smallest power-of-four domain that covers the size. Out-of-range
results are permuted again until they are in range (cycle walking; Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). This averages under four passes and needs no lookup table or sort.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import mix64

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A bijection on [0, `size`). Each `key` gives an unrelated permutation."""

    size: int
    key: str

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} can be permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
