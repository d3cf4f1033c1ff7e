"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Candidates and
queries are hash-partitioned into blocks, and each pair of blocks is searched independently. Each
dimension is a sorted list, scanned in the direction given by the sign of the query's component.
Unread values lie between the last value read and the end of the list, which gives lower and upper
bounds on every score. A query terminates when no candidate outside its top k has an upper bound
that reaches the k-th best lower bound. Spark then merges the per-block results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlog.runtime.sizing import get_shuffle_partitions

# Scan depths, as fractions of the list length, at which the stopping condition is checked.
_DEPTHS = (1 / 16, 1 / 2, 15 / 16, 1)
_QUERIES_PER_BATCH = 128

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) to (``vec_id``, ``vector``) with ``floor(scale * x)``.

    Drops rows with a null id or vector, and vectors that contain a null or non-finite value or
    are large enough for a score to overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return valid_df.select(F.col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidate_block_size: int = 8_192,
    query_block_size: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches by id are excluded,
    ties are broken by ascending ``vec_id``, and all candidates are returned if there are fewer
    than ``k``. Shorter vectors are zero-padded. Rows are deduplicated, and different query vectors
    with the same id share a ranking. Extra columns are ignored. The result is empty if either
    input is empty.
    """
    queries, candidates = (
        df.select("vec_id", "vector") for df in (queries, candidates)
    )
    n_blocks = max(1, math.ceil(candidates.count() / candidate_block_size))
    n_query_blocks = max(1, math.ceil(queries.count() / query_block_size))

    def assign_blocks(
        df: DataFrame, key: str, n: int, other_key: str, n_other: int
    ) -> DataFrame:
        return df.distinct().select(
            "*",
            F.lit(df is queries).alias("is_query"),
            F.pmod(F.hash("vec_id", "vector"), F.lit(n)).alias(key),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other_key),
        )

    cells = assign_blocks(
        candidates, "block", n_blocks, "query_block", n_query_blocks
    ).unionByName(
        assign_blocks(queries, "query_block", n_query_blocks, "block", n_blocks)
    )
    # Fix the partition count, because cells are far more compute-heavy than their size suggests.
    cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "block", "query_block"
    )
    local_top_k = cells.groupBy("block", "query_block").applyInArrow(
        lambda cell: _search_cell(cell, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class SortedLists:
    """Per-dimension sorted lists for one block, stored as value bounds at each scan depth."""

    def __init__(self, vectors: np.ndarray, dtype: type):
        size = len(vectors)
        # Negative weights scan in reverse order, which is the sort order of the negated values.
        values = np.hstack([vectors, -vectors]).T
        order = np.argsort(-values, axis=1, kind="stable")
        lists = np.take_along_axis(values, order, axis=1).astype(dtype)
        self._bounds = {}
        for depth in sorted({math.ceil(fraction * size) for fraction in _DEPTHS}):
            lower, upper = (
                np.repeat(lists[:, [end]], size, axis=1) for end in (-1, depth - 1)
            )
            for bound in (lower, upper):
                np.put_along_axis(bound, order[:, :depth], lists[:, :depth], axis=1)
            self._bounds[depth] = lower, upper
        self._dtype, self._size = dtype, size

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scan depth. Ties go to the lower index."""
        k = min(k, self._size)
        weights = np.maximum(np.hstack([queries, -queries]), 0).astype(self._dtype)
        top_k = np.empty((len(queries), k), np.int64)
        depths = np.empty(len(queries), np.int64)
        active = np.arange(len(queries))
        for depth, (lower, upper) in self._bounds.items():
            min_scores = weights[active] @ lower
            threshold = np.partition(min_scores, -k, axis=1)[:, [-k]]
            is_done = np.ones(len(active), bool)
            if depth < self._size:
                candidate_mask = weights[active] @ upper >= threshold
                is_done = np.array(
                    [np.count_nonzero(row) == k for row in candidate_mask], bool
                )
            for row in np.flatnonzero(is_done):
                candidates = np.flatnonzero(min_scores[row] >= threshold[row])
                by_score = np.argsort(-min_scores[row, candidates], kind="stable")
                top_k[active[row]], depths[active[row]] = (
                    candidates[by_score[:k]],
                    depth,
                )
            active = active[~is_done]
        return top_k, depths


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Return the top matches and exact scores for one (candidate block, query block) pair."""
    cell = cell.sort_by("vec_id")
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    matrix = _to_matrix(cell["vector"].combine_chunks())
    query_ids = ids[is_query]
    queries = matrix[is_query]
    vec_ids = ids[~is_query]
    vectors = matrix[~is_query]
    results = [np.empty((3, 0), np.int64)]
    if len(vectors) and len(queries):
        lists = SortedLists(vectors, _exact_dtype(matrix))
        n_self = np.searchsorted(vec_ids, query_ids, "right") - np.searchsorted(
            vec_ids, query_ids
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            top_k, _ = lists.best(queries[batch], k + n_self[batch].max())
            scores = np.einsum("qd,qkd->qk", queries[batch], vectors[top_k])
            rows = np.stack(
                np.broadcast_arrays(query_ids[batch, None], vec_ids[top_k], scores)
            )
            results.append(rows[:, rows[0] != rows[1]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_dtype(matrix: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound exactly."""
    max_score = sum(value**2 for value in np.abs(matrix).max(axis=0).tolist())
    return (
        np.float32 if max_score < 2**24 else np.float64 if max_score < 2**53 else object
    )
