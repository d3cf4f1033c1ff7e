"""Check that top-k search matches brute force and terminates early when score bounds allow."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlog.llm.top_k import SortedLists, quantize, top_inner_products
from tests.support import frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan],
    [math.inf, 0.0],
    [-math.inf],
    [1e30],
]


@pytest.mark.parametrize(("scale", "k"), [(0.03, 7), (1e3, 500), (1e7, 3)])
def test_results_match_brute_force(spark, scale, k):
    rng = random.Random(k)
    vectors = [[rng.uniform(-scale, scale) for _ in range(5)] for _ in range(120)]
    vectors += [vectors[0]] * 30 + [[0.0] * 5, [], [scale]]
    rows = [
        *enumerate(vectors + INVALID_EMBEDDINGS),
        (5, vectors[5]),
        (None, vectors[5]),
    ]
    valid_df = quantize(frame(spark, EMBEDDINGS_SCHEMA, rows)).withColumn(
        "block", F.lit("clash")
    )
    top_k_df = top_inner_products(
        valid_df.filter("vec_id % 5 = 0"), valid_df, k, 40, 10
    )

    quantized = [
        [math.floor(64 * x) for x in vector] + [0] * (5 - len(vector))
        for vector in vectors
    ]
    expected = []
    for query_id in range(0, len(quantized), 5):
        candidate_ids = (i for i in range(len(quantized)) if i != query_id)
        neg_scores = sorted(
            (-math.sumprod(quantized[query_id], quantized[i]), i) for i in candidate_ids
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(neg_scores[:k], 1)
        ]
    assert sorted(map(tuple, top_k_df.collect())) == expected


def test_scan_stops_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 5, (1_600, 3))
    vectors[[7, 70]] = [[90, -90, 0], [80, -80, 0]]
    top_indices, scan_depths = SortedLists(vectors, np.float32).best(
        np.array([[2, -1, 0], [0, 0, 0]]), 2
    )
    assert top_indices.tolist() == [[7, 70], [0, 1]]
    assert scan_depths.tolist() == [100, 1_600]


def test_empty_input_on_either_side_returns_no_rows(spark):
    non_empty_df, empty_df = (
        quantize(frame(spark, EMBEDDINGS_SCHEMA, rows)) for rows in ([(1, [1.0])], [])
    )
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()
