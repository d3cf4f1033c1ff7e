"""Connected components using task-local contraction and distributed large-star/small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Links always point from
a node to one with a smaller ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.operators.lookup import splittable_aggregate
from faultlog.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in the undirected edges (``src``, ``dst``).

    A component is identified by its smallest node ID. The input must not contain self-loops.
    """
    edges = edges.select("src", "dst")
    links = materialize(
        edges.hint("rebalance", "dst").mapInArrow(_contract_edges, edges.schema)
    )
    while not _is_star_forest(links):
        adjacency = links.union(links.select("dst", "src"))
        minima = splittable_aggregate(
            adjacency, ["src"], F.min(F.least("src", "dst")).alias("hub")
        )
        large_star = adjacency.filter("dst > src").join(minima, "src")
        links = materialize(large_star.selectExpr("dst AS src", "hub AS dst"))

        minima = splittable_aggregate(links, ["src"], F.min("dst").alias("hub"))
        small_star = links.join(minima, "src").selectExpr("dst AS src", "hub AS dst")
        links = materialize(small_star.union(minima).filter("src != dst").distinct())
    roots = links.select("dst").distinct().select("dst", "dst")
    return links.union(roots).toDF("node", "component")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node in an in-memory edge list to the smallest node in its component."""
    node_ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    labels = np.arange(len(node_ids))
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    is_leaf = labels != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[labels[is_leaf]]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        yield pa.record_batch(
            list(find_local_components(*endpoints)), schema=batch.schema
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has multiple outgoing links, or both incoming and outgoing links."""
    by_node = links.selectExpr("stack(2, src, 1, dst, 0) AS (node, points)").groupBy(
        "node"
    )
    return (
        by_node.agg(F.expr("sum(points) + 1 - min(points) AS n"))
        .filter("n > 1")
        .isEmpty()
    )
