"""Weighted PageRank by block iteration.

Nodes are hash-partitioned once into blocks with a bounded number of edges. In each iteration, a
task propagates its block's incoming score until it converges locally, so only cross-block flow
needs another iteration. The remaining score is redistributed uniformly over all nodes. This keeps
the total constant, so convergence follows the graph's mixing rate, not just the damping factor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    block_edges: int = 1_000_000,
) -> DataFrame:
    """Add the PageRank ``score`` to each ``node``, given edges (``src``, ``dst``, ``weight``).

    Random jumps and dangling nodes both distribute their score uniformly. Iteration stops when the
    total absolute change in cross-block flow is at most ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transition_prob = (damping * F.col("weight") / F.col("total")).alias("share")
    n_nodes = max(nodes.count(), 1)
    n_blocks = max(math.ceil(edges.count() / block_edges), 1)

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(n_blocks)).alias("block")

    transitions = join_lookup(edges, out_weights, ["src"]).select(
        get_block_id("src"), "src", "dst", transition_prob
    )
    transitions = transitions.repartition(n_blocks, "block").persist()
    state = nodes.selectExpr("node", "0D AS flow")
    cross_block_flow = 0.0
    delta = math.inf
    while delta > tolerance:
        inflow = (F.col("flow") + (1 - cross_block_flow) / n_nodes).alias("supply")
        inflows = state.select(get_block_id("node"), "node", "flow", inflow)
        blocks = inflows.repartition(n_blocks, "block").groupBy("block")
        block_results = blocks.cogroup(transitions.groupBy("block")).applyInArrow(
            lambda block_inflows, out_edges: _solve_block(
                block_inflows, out_edges, tolerance
            ),
            "node string, score double, flow double, old_flow double",
        )
        sum_exprs = (F.sum(name).alias(name) for name in block_results.columns[1:])
        state = materialize(block_results.groupBy("node").agg(*sum_exprs))
        flow_stats = state.selectExpr("sum(flow)", "sum(abs(flow - old_flow))").first()
        cross_block_flow, delta = (value or 0.0 for value in flow_stats)
    transitions.unpersist()
    total_score = state.agg(F.sum("score")).scalar()
    return nodes.join(
        state.select("node", (F.col("score") / total_score).alias("score")), "node"
    )


def _solve_block(inflows: pa.Table, edges: pa.Table, tolerance: float) -> pa.Table:
    """Compute one block's scores and its outgoing flow to nodes in other blocks."""
    n_local = inflows.num_rows
    node_ids = pc.unique(
        pa.chunked_array([*inflows["node"].chunks, *edges["dst"].chunks])
    )
    src, dst = (
        pc.index_in(edges[endpoint], node_ids).to_numpy() for endpoint in ("src", "dst")
    )
    transition_prob = edges["share"].to_numpy()
    residual = inflows["supply"].to_numpy()
    scores = np.pad(residual, (0, len(node_ids) - n_local))
    threshold = tolerance * residual.min() / 100
    while residual.sum() > threshold:
        contributions = np.bincount(dst, transition_prob * residual[src], len(node_ids))
        scores = scores + contributions
        residual = contributions[:n_local]
    is_local = np.arange(len(node_ids)) < n_local
    old_flow = np.pad(inflows["flow"].to_numpy(), (0, len(node_ids) - n_local))
    columns = {
        "score": scores * is_local,
        "flow": scores * ~is_local,
        "old_flow": old_flow,
    }
    return pa.table({"node": node_ids, **columns})
