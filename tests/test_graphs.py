"""Test that graph algorithms return the same results regardless of partitioning."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from faultlog.operators.components import connected_components
from faultlog.operators.page_rank import page_rank
from faultlog.runtime.session import configured
from tests.support import assert_same_rows, frame

WEIGHTED_EDGES_SCHEMA = "src string, dst string, weight bigint"


@pytest.mark.parametrize("edges_at_once", ["1", "10000"])
def test_long_chain_forms_single_connected_component(spark, edges_at_once):
    chain = random.Random(0).sample([f"n{number:02}" for number in range(14)], 14)
    edges = frame(
        spark, "src string, dst string", [*pairwise(chain), ("z", "Z"), ("Z", "é")]
    )
    expected = [(node, "n00") for node in chain] + [(node, "Z") for node in "zZé"]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        assert_same_rows(connected_components(edges), expected)


def test_page_rank_handles_cycle_dangling_node_and_isolated_node(spark):
    nodes = frame(spark, "node string", zip("abcd"))
    edges = frame(
        spark, WEIGHTED_EDGES_SCHEMA, [("a", "b", 1), ("b", "a", 1), ("b", "c", 99)]
    )
    mass_a = (1 + 0.85 * 0.01) / (1 - 0.85 * 0.85 * 0.01)
    mass_b = 1 + 0.85 * mass_a
    masses = [mass_a, mass_b, 1 + 0.85 * 0.99 * mass_b, 1]
    expected = [
        (node, mass / sum(masses)) for node, mass in zip("abcd", masses, strict=True)
    ]
    assert_same_rows(page_rank(nodes, edges), expected)


def test_page_rank_across_multiple_blocks_matches_exact_solution(spark):
    rng, n_nodes = np.random.default_rng(0), 60
    weights = rng.integers(1, 9, (n_nodes, n_nodes)) * (
        rng.random((n_nodes, n_nodes)) < 0.4
    )
    weights[:5] = 0
    nodes = frame(spark, "node string", zip(map(str, range(n_nodes))))
    edges = [
        (str(src), str(dst), weights[src, dst]) for src, dst in np.argwhere(weights)
    ]
    ranks = page_rank(
        nodes, frame(spark, WEIGHTED_EDGES_SCHEMA, edges), block_edges=300
    )

    weights[:5] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )
    assert_same_rows(
        ranks, [(str(node), score) for node, score in enumerate(scores.tolist())]
    )
