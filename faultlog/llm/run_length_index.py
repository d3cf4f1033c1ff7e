"""A run-length compressed Burrows-Wheeler transform with suffix-array samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020), and Boucher et al., "PHONI: streamed matching statistics with
multi-genome references" (2021). One index holds many independent collections, and many patterns
are processed in lockstep, so that the work can be vectorized with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from faultlog.llm.arrays import (
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sort_with_indices,
)

# Symbols are byte values plus one; zero is reserved for the text terminator.
_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 3
_INITIAL_COMPARE_LENGTH = 8
_STEPS_PER_SWEEP = 8


class _MatchStates(NamedTuple):
    """Backward-search state for a batch of patterns, each with its current longest match.

    The match spans ``length`` bytes from ``pointer`` in the indexed text, which corresponds to
    suffix-array ``row``. The pattern begins at ``start``, and its first ``n_left`` bytes are
    still unprocessed.
    """

    row: np.ndarray
    pointer: np.ndarray
    length: np.ndarray
    collection_letter: np.ndarray
    start: np.ndarray
    n_left: np.ndarray

    def select(self, indexer: np.ndarray) -> _MatchStates:
        return _MatchStates(*(column[indexer] for column in self))


class RunLengthIndex:
    """An index of short ``texts``, grouped by the zero-based collection ids in ``collections``."""

    def __init__(self, texts: pa.Array, collections: np.ndarray):
        data, offsets = flatten(texts)
        self._symbols = np.insert(data + np.uint16(1), offsets[1:], 0)
        collection_ids = np.repeat(collections.astype(np.int64), np.diff(offsets) + 1)
        suffix_array = build_suffix_array(self._symbols, collection_ids)
        bwt = collection_ids << _SYMBOL_BITS | self._symbols[suffix_array - 1]

        self._heads = find_run_offsets(bwt)
        self._letters = bwt[self._heads[:-1]]
        self._first_samples = suffix_array[self._heads[:-1]]
        self._last_samples = suffix_array[self._heads[1:] - 1]

        letters, self._runs_by_letter = sort_with_indices(self._letters)
        self._sorted_runs = letters << 32 | self._runs_by_letter
        self._jumps = -self._heads[:-1]
        run_lengths = np.diff(self._heads)[self._runs_by_letter]
        self._jumps[self._runs_by_letter] += lengths_to_offsets(run_lengths)[:-1]

        is_head = np.zeros(len(bwt) // 64 * 64 + 64, bool)
        is_head[self._heads] = True
        self._head_bits = np.packbits(is_head, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._head_bits)) - 1

    @property
    def n_runs(self) -> int:
        return len(self._letters)

    def matching_statistics(
        self, patterns: pa.Array, collections: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        """Return the longest match length starting at each pattern byte, within its collection.

        Each pattern is scanned backwards, stopping early once it can no longer produce a match of
        ``min_length``. Unprocessed positions are reported as 0.
        """
        data, offsets = flatten(patterns)
        symbols = data + np.uint16(1)
        sizes = np.diff(offsets)
        width = max(int(sizes.max(initial=0)), _INITIAL_COMPARE_LENGTH) + 1
        text_windows, pattern_windows = (
            sliding_window_view(np.pad(values, (0, width)), width)
            for values in (self._symbols, symbols)
        )
        letters = collections.astype(np.int64) << _SYMBOL_BITS
        runs = self._runs_by_letter[np.searchsorted(self._sorted_runs, letters << 32)]
        empty_match = (
            self._heads[runs],
            self._first_samples[runs],
            np.zeros(len(runs), np.int64),
        )
        states = _MatchStates(*empty_match, letters, offsets[:-1], sizes).select(
            sizes > 0
        )

        statistics = np.zeros(len(data), np.int32)
        while len(states.row):
            for _ in range(_STEPS_PER_SWEEP):
                states.n_left[:] -= 1
                positions = states.start + states.n_left
                self._extend(
                    states, states.collection_letter + symbols[positions], text_windows
                )
                statistics[positions] = states.length
                if not states.n_left.all():
                    states = states.select(states.n_left > 0)

            # Skip further LF steps if the unprocessed prefix equals the text preceding the match.
            _, pointer, length, _, start, n_left = states
            text_start = np.maximum(pointer - n_left, 0)
            lcp = _common_prefix_lengths(
                text_windows, text_start, pattern_windows, start, pointer - text_start
            )
            is_done = lcp == n_left
            done = states.select(is_done)
            bounds = lengths_to_offsets(n_left[is_done])
            state_indices = offsets_to_parent_indices(bounds)
            steps = np.arange(bounds[-1]) - bounds[state_indices]
            statistics[done.start[state_indices] + steps] = (done.length + done.n_left)[
                state_indices
            ] - steps
            states = states.select(~is_done & (length + n_left >= min_length))
        return statistics

    def _extend(
        self, states: _MatchStates, letters: np.ndarray, text_windows: np.ndarray
    ) -> None:
        """Extend each match left by LF mapping, from the best run boundary on a mismatch."""
        rows, pointers, lengths, *_ = states
        runs = self._run_of(rows)
        can_extend = self._letters[runs] == letters
        if len(mismatched := np.flatnonzero(~can_extend)):
            best_lcp = np.full(len(mismatched), -1)
            pointer = pointers[mismatched]
            limit = lengths[mismatched]
            for indices, run, row, sample in self._nearest_runs(
                letters[mismatched], runs[mismatched]
            ):
                lcp = _common_prefix_lengths(
                    text_windows, pointer[indices], text_windows, sample, limit[indices]
                )
                improved = np.flatnonzero(lcp > best_lcp[indices])
                best_lcp[indices[improved]], updated = (
                    lcp[improved],
                    mismatched[indices[improved]],
                )
                runs[updated], rows[updated], pointers[updated] = (
                    run[improved],
                    row[improved],
                    sample[improved],
                )
            can_extend[mismatched], lengths[mismatched] = best_lcp >= 0, np.maximum(
                best_lcp, 0
            )
        rows += self._jumps[runs] * can_extend
        pointers -= can_extend
        lengths += can_extend

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(prefix_bits)

    def _nearest_runs(
        self, letters: np.ndarray, runs: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """For each letter, find the end of its previous run and the start of its next run."""
        insertion_points = np.searchsorted(self._sorted_runs, letters << 32 | runs)
        prev_runs = self._runs_by_letter[insertion_points - 1]
        next_runs = self._runs_by_letter[np.minimum(insertion_points, self.n_runs - 1)]
        has_prev = np.flatnonzero(self._letters[prev_runs] == letters)
        has_next = np.flatnonzero(self._letters[next_runs] == letters)
        prev_runs = prev_runs[has_prev]
        next_runs = next_runs[has_next]
        return [
            (
                has_prev,
                prev_runs,
                self._heads[prev_runs + 1] - 1,
                self._last_samples[prev_runs],
            ),
            (
                has_next,
                next_runs,
                self._heads[next_runs],
                self._first_samples[next_runs],
            ),
        ]


def build_suffix_array(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort the suffixes within each collection by prefix doubling, re-sorting only tied ones."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _INITIAL_PREFIX_LENGTH))
    keys = collection_ids.copy()
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    text_ends = np.flatnonzero(symbols == 0)
    suffix_ends = np.repeat(text_ends.astype(np.int32), np.diff(text_ends, prepend=-1))
    for n_past_end in range(1, _INITIAL_PREFIX_LENGTH):
        near_end = text_ends - (_INITIAL_PREFIX_LENGTH - 1 - n_past_end)
        keys[near_end[near_end >= 0]] &= -1 << n_past_end * _SYMBOL_BITS

    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = np.arange(size)
    tied = np.arange(size)
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(rows):
        keys, order = sort_with_indices(keys)
        tied = tied[order]
        suffix_array[rows] = tied
        # Each text terminator is treated as unique and sorts by position.
        is_group_start = suffix_ends[tied] < tied + prefix_length
        is_group_start[0] = True
        is_group_start[1:] |= keys[1:] != keys[:-1]
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[still_tied], tied[still_tied]
        keys = (
            np.cumsum(is_group_start[still_tied]) * size + ranks[tied + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length at each pair of offsets, capped at ``limits``.

    Most pairs mismatch early, so a short prefix is compared first.
    """

    def find_first_mismatch(pairs: np.ndarray | slice, width: int) -> np.ndarray:
        mismatches = (
            left[left_starts[pairs], :width] != right[right_starts[pairs], :width]
        )
        mismatches[:, -1] = True
        return mismatches.argmax(axis=1)

    lengths = find_first_mismatch(slice(None), _INITIAL_COMPARE_LENGTH)
    unresolved = np.flatnonzero(
        (lengths == _INITIAL_COMPARE_LENGTH - 1) & (limits >= _INITIAL_COMPARE_LENGTH)
    )
    if len(unresolved):
        lengths[unresolved] = find_first_mismatch(
            unresolved, limits[unresolved].max() + 1
        )
    return np.minimum(lengths, limits)
