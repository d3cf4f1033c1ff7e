"""A log-frequency Bloom filter, partitioned into independently built slices.

See Talbot and Osborne, "Randomised language modelling for statistical machine translation" (2007).
A key seen ``c`` times is inserted once for each level from 1 to ``1 + floor(log2 c)``. A lookup
probes successive levels until the first miss, so errors are always overestimates, and their
probability decays exponentially with their size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from faultlog.llm.arrays import GOLDEN_GAMMA, mix64, hash_to_bucket

# Together these give a false positive rate of about 1 in 85 per probe.
BITS_PER_ENTRY = 10
_NUM_HASHES = 4

_MAX_LEVEL = 63


def build_slice(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build one slice's bit array, sized by entry count for a constant false positive rate."""
    levels = np.frexp(counts)[1]
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for hash_index in range(_NUM_HASHES):
            bits[hash_to_bucket(_probe_hashes(keys, level, hash_index), len(bits))] = (
                True
            )
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter(NamedTuple):
    """A contiguous range of a filter's ``n_slices`` slices, starting at ``first_slice``.

    The slices are concatenated in ``data`` and delimited by the byte ``offsets``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first_slice: int
    n_slices: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if absent. All keys must hash to the loaded slices."""
        slices = hash_to_bucket(keys, self.n_slices) - self.first_slice
        starts = 8 * self.offsets[slices]
        sizes = 8 * np.diff(self.offsets)[slices]
        levels = np.zeros(len(keys), np.uint8)
        present = np.flatnonzero(sizes)
        for level in range(_MAX_LEVEL):
            if not len(present):
                break
            for hash_index in range(_NUM_HASHES):
                hashes = _probe_hashes(keys[present], level, hash_index)
                bit_indices = starts[present] + hash_to_bucket(hashes, sizes[present])
                is_set = (
                    self.data[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
                    & 1
                )
                present = present[is_set.view(bool)]
            levels[present] += 1
        return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = 0.75 * 2.0 ** np.arange(_MAX_LEVEL + 1) - 0.5
    midpoints[0] = 0
    return midpoints[levels]


def _probe_hashes(keys: np.ndarray, level: int, hash_index: int) -> np.ndarray:
    return mix64(
        keys
        + np.uint64((level * _NUM_HASHES + hash_index + 1) * int(GOLDEN_GAMMA) % 2**64)
    )
