"""A keyed permutation of ``range(size)`` that needs no lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

from sluiceway.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that covers ``size``.

    Out-of-range outputs are permuted again until they fall within range. This is cycle walking,
    from Black and Rogaway, "Ciphers with arbitrary finite domains" (2002), and takes fewer than
    four iterations on average.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys())

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys()[::-1])

    def _layer_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & half_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
