"""Distributed connected components over an edge list, without collecting a whole component into one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from platemart.llm.batches import rebatch_by_key
from platemart.sources.workspace import materialize

_LINKS_PER_TASK = 1 << 18


class UnionFind:
    """Union-find over the nodes in a single task. Reduces any number of edges to at most one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._names, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._names))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the ``nodes`` array passed to the constructor."""
        left = self._slots[left]
        right = self._slots[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the root (the smallest node of the component) for each input position."""
        return self._names[self._roots[self._slots]]

    def stars(self) -> dict[str, np.ndarray]:
        """Return star edges: each non-root ``node`` with its component's smallest node as ``parent``."""
        parents = self._names[self._roots]
        is_non_root = parents != self._names
        return {"node": self._names[is_non_root], "parent": parents[is_non_root]}


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union the parents of each node. ``moved`` flags whether any parent in the batch changed."""
    for edges in rebatch_by_key(batches, "node"):
        nodes = edges["node"].to_numpy()
        parents = edges["parent"].to_numpy()
        union_find = UnionFind(np.concatenate([nodes, parents]))
        row_indices = np.arange(len(nodes))
        union_find.link(row_indices, row_indices + len(nodes))
        changed = (
            edges["jumped"].to_numpy().any()
            or (union_find.roots()[row_indices] != parents).any()
        )
        star_edges = union_find.stars()
        yield pa.record_batch(
            {**star_edges, "moved": np.full(len(star_edges["node"]), changed)}
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges, with ``parent < node``, to one edge per node, to its component's minimum.

    Each iteration points every node at its grandparent (pointer jumping) and unions its remaining parents, so the
    number of iterations is polylogarithmic. Edges are partitioned by child node, which spreads a component of any
    size across all tasks. Aggregates are materialized before joining, because only then can adaptive query execution
    split the partition of a skewed parent key.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        grandparents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        compressed = edges.join(materialize(grandparents), "parent", "left").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS jumped",
        )
        merged = compressed.repartition("node").sortWithinPartitions("node")
        merged = merged.mapInArrow(
            _merge_parents, "node long, parent long, moved boolean"
        )
        observation = Observation()
        merged = merged.observe(
            observation, count_if("moved").alias("moved"), count("*").alias("links")
        )
        edges = materialize(merged.drop("moved"))
        edges = edges.coalesce(
            max(parallelism, observation.get["links"] // _LINKS_PER_TASK)
        )
        if not observation.get["moved"]:
            return edges


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over each node's component. ``nodes`` must have one row per ``node``.

    Both inputs are read more than once and should be materialized.
    """
    with_roots = nodes.join(
        find_connected_components(edges), "node", "left"
    ).withColumn("parent", coalesce("parent", "node"))
    minima = materialize(with_roots.groupBy("parent").agg(F.min(column).alias(column)))
    return with_roots.drop(column).join(minima, "parent").drop("parent")
