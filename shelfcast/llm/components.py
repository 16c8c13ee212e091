"""Distributed connected components for graphs too large for a single task or machine."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfcast.errors import JobError
from shelfcast.llm.batches import Batches, estimate_num_partitions
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import stage

EDGE_SCHEMA = "node long, parent long"

_MAX_BUFFERED_EDGES = 2_000_000
_EDGES_PER_TASK = _MAX_BUFFERED_EDGES // 2
_MAX_ITERATIONS = 200


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def contract_to_stars(edge_chunks: Iterable[np.ndarray]) -> Batches:
    """Contract edges, given as arrays of shape (2, n), into star graphs with the same connectivity.

    Edges are buffered and contracted in batches to bound memory use. Within a batch, each node's
    parent becomes the smallest node id reachable from it.
    """
    buffer, num_buffered = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest reachable node id.

    Each edge has a ``node`` and a smaller ``parent``. Two steps alternate until every component is
    a star: edges are partitioned by node and contracted locally, then each edge's parent is
    replaced by that parent's smallest parent (pointer jumping). Neither step adds edges, and a task
    emits only a few edges per node regardless of its degree, which avoids hot keys in the shuffle.
    """
    edges = stage(edges, "links")
    num_partitions = estimate_num_partitions(edges, edges.count(), _EDGES_PER_TASK)
    for _ in range(_MAX_ITERATIONS):
        edges = stage(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            ),
            "links",
        )
        nodes = stage(_summarize_neighbours(edges), "nodes")
        if nodes.filter("parents > 1 OR (parents = 1 AND has_children)").isEmpty():
            return nodes.selectExpr("node", "coalesce(lowest, node) AS component")
        internal_nodes = nodes.filter("parents > 0 AND has_children").selectExpr(
            "node AS parent", "lowest"
        )
        edges = join_lookup(edges, internal_nodes, ["parent"], "left")
        edges = edges.selectExpr("node", "coalesce(lowest, parent) AS parent")
    raise JobError(f"components were still merging after {_MAX_ITERATIONS} passes")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component`` and ``component_id``.

    ``component_id`` is the minimum ``first_id`` in the component. ``nodes`` has one row per node,
    each representing a group of exact duplicates.
    """
    members = connected_components(edges).join(nodes.select("node", "first_id"), "node")
    members = stage(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(
        members.drop("first_id"), stage(component_ids, "firsts"), ["component"]
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    parents = nodes[
        find_component_roots(*node_indices.reshape(edges.shape), len(nodes))
    ]
    is_child = parents != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _contract_partition(batches: Batches) -> Batches:
    return contract_to_stars(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent, distinct parent count (capped at 2) and ``has_children``."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, bigint(NULL)) AS (node, parent)"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        expr("coalesce(1 + int(min(parent) < max(parent)), 0) AS parents"),
        expr("bool_or(parent IS NULL) AS has_children"),
    )
