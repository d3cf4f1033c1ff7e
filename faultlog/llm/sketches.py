"""Shingle sets and fast similarity sketches for estimating Jaccard similarity.

See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). In each of the first ``t``
passes, every element is hashed into one of ``t`` bins; a bin keeps the minimum value from the first
pass that fills it. Each of the next ``t`` passes assigns all elements to a single bin, so no bin
stays empty. The probability that two sketches match in a bin equals the Jaccard similarity of their
sets. The match count is concentrated like that of independent MinHashes, at a cost of
``n + t log t``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from faultlog.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, hash_to_bucket
from faultlog.llm.words import extend_ngram_hashes, word_hashes

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = 32


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``n_words`` is padded to a single shingle.
    """
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingles = words
    for shift in range(1, n_words):
        shingles = extend_ngram_hashes(shingles[:-1], words[shift:])
    shingle_sets = []
    for start, end in pairwise(lengths_to_offsets(lengths + padding).tolist()):
        sorted_hashes = np.sort(shingles[start : max(start, end - n_words + 1)])
        is_first = np.ones(len(sorted_hashes), bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        shingle_sets.append(sorted_hashes[is_first])
    return shingle_sets


def compute_sketches(shingle_sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return one sketch of ``size`` values per set, stopping early for sets with no empty bins."""
    sketches = np.full((len(shingle_sets), size), _EMPTY)
    lengths = np.array([len(shingles) for shingles in shingle_sets])
    active_rows = np.flatnonzero(lengths)
    elements = np.concatenate(shingle_sets)
    seeds = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    for pass_index, seed in enumerate(seeds):
        if not len(active_rows):
            break
        hashes = mix64(elements + seed)
        bins = hash_to_bucket(hashes, size) if pass_index < size else pass_index - size
        values = hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
            pass_index << _VALUE_BITS
        )
        rows = np.repeat(active_rows, lengths[active_rows])
        np.minimum.at(sketches.ravel(), rows * size + bins, values)
        has_empty_bin = sketches[active_rows].max(axis=1) == _EMPTY
        if not has_empty_bin.all():
            elements = elements[np.repeat(has_empty_bin, lengths[active_rows])]
            active_rows = active_rows[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return each sketch's LSH band keys, computed by hashing each band's index and values."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = extend_ngram_hashes(keys, values)
    return keys.view(np.int64)
