"""Minimizer-based splitting of texts into passages, so identical byte windows share a key.

A window's anchor is its n-gram with the smallest hash (its minimizer), which depends only on the
window's own bytes. A passage is a maximal run of windows that share one anchor, and its key is the
anchor's hash. Windows within a passage are distinct, as each has the anchor at a different offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faultlog.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix64, find_run_offsets

_BLOCK_BYTES = 1 << 15


class Passages(NamedTuple):
    """Passage ``i`` is ``data[starts[i]:ends[i]]`` and belongs to the text at index ``texts[i]``."""

    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> Passages:
        return Passages(*(column[indexer] for column in self))


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Passages:
    """Split concatenated texts into passages. Each window of a text is in exactly one passage."""
    if len(data) < window:
        return Passages(*np.empty((4, 0), np.int64))
    block_starts = range(0, len(data) - window + 1, _BLOCK_BYTES)
    block_results = [
        _find_anchor_changes(data, start, window, gram) for start in block_starts
    ]
    changes, anchors, hashes = (
        np.concatenate(column) for column in zip(*block_results, strict=True)
    )
    run_starts = find_run_offsets(anchors)[:-1]
    changes = changes[run_starts]
    hashes = hashes[run_starts]

    boundaries = np.sort(np.concatenate([changes, offsets]))
    boundaries = boundaries[find_run_offsets(boundaries)[:-1]]
    starts = boundaries[:-1]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(boundaries[1:] + window - 1, offsets[text_indices + 1])
    keys = mix64(hashes[np.searchsorted(changes, starts, "right") - 1]).view(np.int64)
    return Passages(keys, text_indices, starts, ends).select(ends - starts >= window)


def _find_anchor_changes(
    data: np.ndarray, block_start: int, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window offsets, anchor offsets and hashes at anchor changes in a cache-sized block."""
    block = data[block_start : block_start + _BLOCK_BYTES + window - 1]
    hashes = (sliding_uint64(block)[:-7] if gram >= 8 else block) * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    for step in _doubling_steps(8 if gram >= 8 else 1, gram):
        extended_hashes = hashes[:-step] * np.uint64(
            pow(int(GOLDEN_GAMMA), step, 1 << 64)
        )
        extended_hashes += hashes[step:]
        hashes = extended_hashes

    position_mask = np.uint64((1 << (_BLOCK_BYTES + window).bit_length()) - 1)
    minimizers = hashes & ~position_mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in _doubling_steps(1, window - gram + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    changes = find_run_offsets(minimizers)[:-1]
    anchors = (minimizers[changes] & position_mask).view(np.int64)
    return block_start + changes, block_start + anchors, hashes[anchors]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2
