"""Connected components, using union-find within a task and graph contraction across the cluster."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.scaling.joins import salted_join
from spendlens.session import materialize_to_parquet

_MAX_PENDING_EDGES = 1 << 20


def find_local_roots(num_nodes: int, edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. num_nodes - 1``. Each edge batch has shape ``(2, n)``."""
    roots = np.arange(num_nodes)
    pending = []
    num_pending_edges = 0
    for batch in edge_batches:
        pending.append(batch)
        num_pending_edges += batch.shape[1]
        if num_pending_edges >= _MAX_PENDING_EDGES:
            roots = _union_edges(roots, np.hstack(pending))
            pending = []
            num_pending_edges = 0
    return _union_edges(roots, np.hstack(pending)) if pending else roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an edge list (``source``, ``target``) of long node ids.

    A component is identified by one of its nodes. Each iteration maps every node to the lowest-ranked of itself and
    its neighbours, then contracts the edges. Ranking by id collapses a star in one iteration; every third iteration
    ranks by hash, which shortens long chains by a constant factor, so the iteration count is logarithmic for any graph.
    """
    history: list[DataFrame] = []
    edges = materialize_to_parquet(edges.select("source", "target").distinct())
    while not history or not edges.isEmpty():
        assignments = materialize_to_parquet(_assign_components(edges, len(history)))
        history.append(assignments)
        edges = materialize_to_parquet(_contract_edges(edges, assignments))
    components = history.pop()
    for assignments in reversed(history):
        final_lookup = components.selectExpr("node AS component", "component AS final")
        joined = salted_join(assignments, final_lookup, "component", "left")
        components = materialize_to_parquet(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _assign_components(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        rank = f"xxhash64({node_col}, {iteration})" if iteration % 3 == 2 else node_col
        return f"named_struct('rank', {rank}, 'node', {node_col})"

    min_endpoint_expr = f"least({rank_expr('source')}, {rank_expr('target')}) AS first"
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node", min_endpoint_expr
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    source_mapped = salted_join(
        edges.selectExpr("source AS node", "target"), assignments, "node"
    )
    mapped = salted_join(
        source_mapped.selectExpr("target AS node", "component AS other"),
        assignments,
        "node",
    )
    canonical_edges = mapped.selectExpr(
        "least(component, other) AS source", "greatest(component, other) AS target"
    )
    return canonical_edges.filter("source != target").distinct()
