"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.batches import Batches, coalesce_batches, map_batches
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize

EDGE_SCHEMA = "node bigint, other bigint"

_EDGES_PER_BATCH = 500_000


class UnionFind:
    """Union-find over a task's local nodes, addressed by their indices in the sorted `nodes` array."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its tree's smallest node: the fewest edges that connect them."""
        is_child = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            [self._nodes[is_child], self._nodes[self._roots[is_child]]],
            ["node", "other"],
        )


def _reduce_to_stars(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(nodes)
        union_find.unite(*indices.reshape(endpoints.shape))
        yield union_find.stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for (node, other) edges, where root is the smallest node in the component.

    Roots have no row of their own. Edges are directed from the larger node to the smaller. Each iteration
    applies pointer jumping, which halves long paths, and then reduces each partition's edges to stars. Edges
    are partitioned by their larger endpoint, so the hub of a huge component is spread across all tasks. Every
    iteration is materialized.
    """
    directed = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(directed.where("node <> other").distinct(), "links")
    while True:
        parent_aggs = exprs("min(other) AS root", "min(other) < max(other) AS is_torn")
        parents = materialize(edges.groupBy("node").agg(*parent_aggs), "parents")
        two_hop = lookup(edges, parents.selectExpr("node AS other", "root"), ["other"])
        if (
            parents.where("is_torn").isEmpty()
            and two_hop.where("root IS NOT NULL").isEmpty()
        ):
            return parents.select("node", "root")
        compressed = two_hop.selectExpr("node", "coalesce(root, other) AS other")
        partitioned = compressed.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            map_batches(partitioned, _reduce_to_stars, EDGE_SCHEMA), "links"
        )
