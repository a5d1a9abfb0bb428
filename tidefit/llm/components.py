"""Connected components for graphs of any size, without collecting any node's neighbours in a single task.

Each task first contracts a bounded partition of the edges into stars. With a single partition, that is the result.
Otherwise a large-star and a small-star step (Kiveris et al., 2014) merge across partitions, and the process repeats.
Those steps use aggregations, which combine map-side before the shuffle, and joins, whose hot keys Spark splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.sources.storage import Materializer

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, store: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list; ``root`` is its component's minimum."""
    edges = store(edges.toDF("node", "root"))
    while True:
        n_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        edges = store(
            edges.repartition(n_partitions).mapInArrow(
                _compute_local_components, edges.schema
            )
        )
        if n_partitions == 1:
            return edges
        edges = store(_small_star(store(_large_star(edges, store)), store))
        if _is_star_forest(edges):
            return edges


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = node_indices.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(roots, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        pending_edges = roots[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _find_min_neighbours(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each node's smallest neighbour. Every edge must point from a ``node`` to a smaller ``root``.

    The result is materialized because Spark doesn't split hot keys in a join that directly follows an aggregation.
    """
    return store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, store: Materializer) -> DataFrame:
    root_min_neighbours = _find_min_neighbours(edges, store).withColumnRenamed(
        "node", "root"
    )
    return edges.join(root_min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, store: Materializer) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges, store), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no ``node`` has multiple roots or also appears as a ``root``."""
    roles = edges.selectExpr(
        "inline(array(struct(node AS id, true AS is_node), struct(root AS id, false AS is_node)))"
    )
    return (
        roles.groupBy("id")
        .agg(F.expr("count_if(is_node) + int(any(NOT is_node)) AS n"))
        .filter("n > 1")
        .isEmpty()
    )
