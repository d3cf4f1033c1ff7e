"""Re-Pair grammar compression of one shard of token ids.

See Larsson and Moffat, "Off-line dictionary-based compression" (2000). The original algorithm
replaces one pair at a time. Here each pass replaces every occurrence of a pair that is more
frequent than the two pairs it overlaps, which matches the original replacement order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from faultlog.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_run_offsets,
    sort_with_indices,
)


class Grammar(NamedTuple):
    """Re-Pair rules and the compressed sequence.

    Symbol ``n_terminals + i`` expands to ``left[i]`` then ``right[i]``, ``lengths[i]`` ids in total.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only rules that overlap the range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        is_full_range = start == 0 and stop == offsets[-1]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            if not is_full_range:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= self.n_terminals
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[positions[terminal_indices]] = symbols[terminal_indices]
            rules = symbols[rule_indices] - self.n_terminals
            positions = positions[rule_indices]
            left_symbols = self.left[rules]
            symbols = np.concatenate([left_symbols, self.right[rules]])
            positions = np.concatenate([positions, positions + sizes[left_symbols]])
        return ids


def compress(ids: np.ndarray, min_count: int) -> Grammar:
    """Replace pairs with new symbols until no pair can be replaced ``min_count`` times in a pass.

    A rule is no more frequent than the pairs it contains, so no rule can span an infrequent pair.
    Symbols between two infrequent pairs are therefore final and are skipped in later passes.
    """
    output = ids.astype(np.int32)
    n_terminals = int(output.max(initial=0)) + 1
    sizes = np.ones(n_terminals, np.int64)
    rules = [np.empty((2, 0), np.int64)]
    sequence = output.copy()
    source_indices = np.arange(len(ids), dtype=np.int32)
    can_pair = source_indices < len(ids) - 1
    while True:
        pairs, counts, positions = _find_frequent_pairs(
            sequence, can_pair, len(sizes), min_count
        )
        candidates = np.flatnonzero(
            _select_non_overlapping_pairs(len(sequence), pairs, counts, positions)
        )
        n_candidates = np.diff(np.searchsorted(candidates, lengths_to_offsets(counts)))
        selected = n_candidates >= min_count
        if not selected.any():
            return Grammar(
                n_terminals, *np.hstack(rules), sizes[n_terminals:], output[output >= 0]
            )
        replaced = positions[candidates[np.repeat(selected, n_candidates)]]
        left, right = np.divmod(pairs[selected], len(sizes))
        symbols = np.repeat(
            len(sizes) + np.arange(len(left), dtype=np.int32), n_candidates[selected]
        )
        rules.append(np.stack([left, right]))
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])

        # Write the new symbol at the pair's second position so it inherits the right neighbor.
        sequence[replaced + 1] = output[source_indices[replaced + 1]] = symbols
        output[source_indices[replaced]] = -1
        can_pair = np.zeros(len(sequence), bool)
        can_pair[positions] = True
        is_active = can_pair | np.roll(can_pair, 1)
        is_active[replaced] = False
        active = np.flatnonzero(is_active)
        sequence = sequence[active]
        source_indices = source_indices[active]
        can_pair = can_pair[active]


def _find_frequent_pairs(
    sequence: np.ndarray, can_pair: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent pairs, their counts, and their positions grouped by pair."""
    positions = np.flatnonzero(can_pair)
    pairs, sort_order = sort_with_indices(
        sequence[positions] * np.int64(n_symbols) + sequence[1:][positions]
    )
    run_offsets = find_run_offsets(pairs)
    counts = np.diff(run_offsets)
    is_frequent = counts >= min_count
    frequent = np.flatnonzero(is_frequent)
    occurrences = sort_order[np.repeat(is_frequent, counts)]
    return pairs[run_offsets[frequent]], counts[frequent], positions[occurrences]


def _select_non_overlapping_pairs(
    length: int, pairs: np.ndarray, counts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences whose pair is more frequent than both overlapping pairs.

    Ties are broken by hash, so that long repeats shrink geometrically. Within a run of identical
    symbols, even positions take priority.
    """
    tiebreakers = (mix64(pairs.view(np.uint64)) >> 40).view(np.int64)
    priority = np.zeros(length + 2, np.int64)
    priority[1:][positions] = np.repeat(counts << 25 | tiebreakers << 1, counts) | (
        ~positions & 1
    )
    current = priority[1:-1]
    return ((current > priority[:-2]) & (current > priority[2:]))[positions]
