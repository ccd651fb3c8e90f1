"""Connected components by iterative graph contraction.

In each iteration every node takes its smallest neighbour as its parent, and the edges are rewritten
to connect the parents, which leaves far fewer. Edges are processed only by aggregations and salted
joins, so nodes can have any degree. Every iteration is checkpointed to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from pairgate.llm.frames import LookupTable
from pairgate.sources.storage import materialize

# Once contraction leaves at most this many edges, finish with union-find in a single task.
TASK_LINKS = 100_000


class ConnectedComponents:
    """Connected components of a two-column edge list, each identified by its smallest node ID."""

    def __init__(self, links: DataFrame) -> None:
        edges = _normalize_edges(links)
        self._roots = _resolve_roots(edges, _build_parent_lookup(edges))

    @property
    def links(self) -> DataFrame:
        """A minimal edge list with the same components, linking each non-root node to its root."""
        return self._roots.table

    def label(self, rows: DataFrame, node: str, name: str) -> DataFrame:
        """Add the component ID of ``node`` as ``name``. An isolated node is its own component."""
        return _replace_with_parent(rows.withColumn(name, col(node)), name, self._roots)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with in-memory union-find and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    ordered = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return materialize(ordered.filter("high > low").distinct())


def _build_parent_lookup(edges: DataFrame) -> LookupTable:
    parents = (
        edges.toDF("node", "hook").groupBy("node").agg(F.min("hook").alias("hook"))
    )
    return LookupTable(materialize(parents))


def _replace_with_parent(rows: DataFrame, name: str, parents: LookupTable) -> DataFrame:
    return (
        parents.onto(rows, name, "left")
        .withColumn(name, coalesce("hook", name))
        .drop("hook")
    )


def _resolve_roots(edges: DataFrame, parents: LookupTable) -> LookupTable:
    """Map each non-root node to its root, the smallest node in its component."""
    contracted = _normalize_edges(
        _replace_with_parent(
            _replace_with_parent(edges, "high", parents), "low", parents
        )
    )
    if not (edge_count := contracted.count()):
        return parents
    if edge_count <= TASK_LINKS:
        parent_roots = LookupTable(
            materialize(
                contracted.coalesce(1).mapInArrow(
                    _local_union_find, "node long, hook long"
                )
            )
        )
    else:
        parent_roots = _resolve_roots(
            contracted, _compress_paths(_build_parent_lookup(contracted))
        )
    node_roots = _replace_with_parent(
        parents.table.toDF("node", "root"), "root", parent_roots
    )
    return _build_parent_lookup(
        node_roots.select("node", "root").union(parent_roots.table)
    )


def _compress_paths(parents: LookupTable) -> LookupTable:
    """Point each node at its root by pointer jumping, which halves path lengths in each pass."""
    while True:
        joined = materialize(
            parents.onto(parents.table.toDF("node", "via"), "via", "left")
        )
        if not joined.filter("hook IS NOT NULL").count():
            return parents
        parents = LookupTable(
            joined.select("node", coalesce("hook", "via").alias("hook"))
        )


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["high"], edges["low"]]), return_inverse=True
    )
    roots = nodes[merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    yield pa.record_batch({"node": nodes, "hook": roots}).filter(nodes != roots)
