"""Exact top-k Jaccard similarity search without materializing candidate pairs.

The number of pairs that share an item grows with the product of both input sizes, so pairs are
never shuffled or stored. Queries and candidates are hash-partitioned into blocks, and each pair of
blocks (a tile) is one unit of work. Within a tile, an inverted index computes the intersection
sizes, and only each query's top matches are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlog.runtime.scratch import materialize

_TILE_KEY = _QUERY_BLOCK, _CANDIDATE_BLOCK = "_query_block", "_candidate_block"
_TILES_PER_CORE = 2


def most_similar_sets(
    queries: DataFrame,
    candidates: DataFrame,
    items_col: str,
    k: int,
    ties: Sequence[tuple[str, str]],
    block_items: int = 1_000_000,
) -> DataFrame:
    """Find each query's top ``k`` candidates per block, a superset of its global top ``k``.

    Returns the other columns of both sides and ``similarity``, for the caller to rank. Disjoint
    sets never match.

    Args:
        queries: The distinct sets to find matches for, with their identifying columns.
        candidates: The distinct sets to search. ``items_col`` must be the only column name shared
            with ``queries``.
        items_col: The column that holds each set, as an array without duplicates or nulls.
        k: The number of matches per query.
        ties: Tie-breakers for equally similar candidates: column names, each paired with
            ``"ascending"`` or ``"descending"``. Nulls sort first.
        block_items: The approximate maximum number of items a task holds from each side. Does not
            affect the global top ``k``.
    """
    queries = materialize(queries)
    candidates = materialize(candidates)
    n_blocks = {
        _QUERY_BLOCK: _count_blocks(queries, items_col, block_items),
        _CANDIDATE_BLOCK: _count_blocks(candidates, items_col, block_items),
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated = df.select(
            "*",
            F.pmod(F.xxhash64(items_col), F.lit(n_blocks[block_col]))
            .cast("int")
            .alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))).alias(
                other_block_col
            ),
        )
        # Set the partition count explicitly: a tile costs far more than its byte size suggests.
        return replicated.repartition(math.prod(n_blocks.values()), *_TILE_KEY).groupBy(
            *_TILE_KEY
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block.drop_columns(_TILE_KEY),
            candidate_block.drop_columns(_TILE_KEY),
            items_col,
            k,
            ties,
        )

    passthrough_schema = StructType(
        [*queries.drop(items_col).schema, *candidates.drop(items_col).schema]
    )
    tiles = group_by_tile(queries, _QUERY_BLOCK, _CANDIDATE_BLOCK).cogroup(
        group_by_tile(candidates, _CANDIDATE_BLOCK, _QUERY_BLOCK)
    )
    return tiles.applyInArrow(search, passthrough_schema.add("similarity", "double"))


def _count_blocks(df: DataFrame, items_col: str, block_items: int) -> int:
    """Return a block count that uses all cores, increased only if blocks would be too large."""
    n_items = df.select(F.sum(F.array_size(items_col))).first()[0] or 0
    n_tiles = _TILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(math.sqrt(n_tiles), n_items / block_items))


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    items_col: str,
    k: int,
    ties: Sequence[tuple[str, str]],
) -> pa.Table:
    candidates = candidates.sort_by(list(ties), null_placement="at_start")
    index = _InvertedIndex(candidates[items_col].combine_chunks())
    query_sets = queries[items_col].combine_chunks()
    codes = index.encode(query_sets.flatten())

    match_indices = np.full((len(query_sets), min(k, len(candidates))), -1)
    similarities = np.zeros(match_indices.shape)
    for row, (start, end) in enumerate(pairwise([0, *np.cumsum(_sizes(query_sets))])):
        top_k, similarity = index.best(codes[start:end], k)
        match_indices[row, : len(top_k)], similarities[row, : len(top_k)] = (
            top_k,
            similarity,
        )

    match_positions = np.nonzero(match_indices >= 0)
    query_rows = queries.drop_columns(items_col).take(match_positions[0])
    candidate_rows = candidates.drop_columns(items_col).take(
        match_indices[match_positions]
    )
    return pa.table(
        [*query_rows.columns, *candidate_rows.columns, similarities[match_positions]],
        names=[*query_rows.column_names, *candidate_rows.column_names, "similarity"],
    )


def _sizes(sets: pa.ListArray) -> np.ndarray:
    return sets.value_lengths().fill_null(0).to_numpy()


class _InvertedIndex:
    """Maps each item in a block to a posting list of sets, sorted by set size, then row order."""

    def __init__(self, sets: pa.ListArray):
        self._rows = np.argsort(_sizes(sets), kind="stable")
        self._sizes = _sizes(sets)[self._rows]
        encoded = sets.take(self._rows).flatten().dictionary_encode()
        self._items = encoded.dictionary
        codes = encoded.indices.to_numpy()
        set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), self._sizes)
        end_offsets = np.cumsum(np.bincount(codes))
        self._holders = np.split(
            set_ids[np.argsort(codes, kind="stable")], end_offsets[:-1]
        )

    def encode(self, items: pa.Array) -> np.ndarray:
        """Return each item's dictionary code, or -1 if it is not in the index."""
        return pc.index_in(items, self._items).fill_null(-1).to_numpy()

    def best(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their similarities for an encoded query set.

        Ties are broken by row order.
        """
        postings = sorted((self._holders[code] for code in codes[codes >= 0]), key=len)
        if not postings:
            return np.empty(0, int), np.empty(0)
        # Of the sets sharing just one item, only a list's first k can reach the top k. So instead of
        # scanning the rest of the longest list, binary-search it for the other lists' candidates.
        *shorter, longest = postings
        set_ids, n_shared = np.unique(
            np.concatenate([*shorter, longest[:k]]), return_counts=True
        )
        if len(tail := longest[k:]):
            n_shared += (
                tail.take(np.searchsorted(tail, set_ids), mode="clip") == set_ids
            )

        similarity = n_shared / (len(codes) + self._sizes[set_ids] - n_shared)
        kth = -min(k, len(set_ids))
        meets_cutoff = similarity >= np.partition(similarity, kth)[kth]
        row_indices = self._rows[set_ids[meets_cutoff]]
        similarity = similarity[meets_cutoff]
        top_k = np.lexsort((row_indices, -similarity))[:k]
        return row_indices[top_k], similarity[top_k]
