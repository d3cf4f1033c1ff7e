"""Vectorized word hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from faultlog.llm.arrays import GOLDEN_GAMMA, sliding_uint64, flatten, mix64

_LONG_WORD_BYTES = 64


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the ASCII-lowercased words, and each text's offset into them."""
    data, offsets = flatten(texts)
    data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20))
    in_word = ~is_ascii_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_byte_ranges(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )


def extend_ngram_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with the next words' hashes to get (n+1)-gram hashes."""
    return mix64(prefixes * GOLDEN_GAMMA + words)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    chunks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64)

    def update_hashes(rows: np.ndarray | slice, offset: int) -> None:
        pad_bits = (8 * np.maximum(offset + 8 - lengths[rows], 0)).view(np.uint64)
        hashes[rows] = extend_ngram_hashes(
            hashes[rows], chunks[starts[rows] + offset] << pad_bits
        )

    update_hashes(slice(None), 0)
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        update_hashes(remaining, offset)
        remaining = remaining[lengths[remaining] > offset + 8]
    for row in remaining:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return hashes
