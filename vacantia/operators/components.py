"""Compute connected components by contracting the graph until it fits in a single chunk.

Each task processes its edges in bounded chunks, labelling every local component with one of its
nodes. When a node gets different labels in different chunks, those labels are linked, forming a
smaller graph that is solved recursively. Labels are chosen by a hash reseeded at each level, which
shrinks any graph by a constant factor, so the recursion depth is logarithmic (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.relational import join_lookup
from vacantia.runtime.partitioning import rebalance
from vacantia.runtime.scratch import materialize
from vacantia.schemas import build_schema

_EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame, near: str | None = None) -> DataFrame:
    """Return one row per ``node`` in edges ``(a, b)``, with a representative node as ``component``.

    ``near`` is an optional partitioning column whose value connected edges tend to share.
    Co-locating those edges reduces the recursion depth. Skewed keys are still split across tasks.
    """
    return _compute_components(edges, near, level=0)


def _compute_components(edges: DataFrame, near: str | None, level: int) -> DataFrame:
    edges = materialize(edges, "edges")
    if edges.count() <= _EDGES_AT_ONCE:
        return _label_components_by_partition(edges.coalesce(1), level).toDF(
            "node", "component"
        )
    local_labels = _label_components_by_partition(
        _repartition_and_sort(edges, near) if near else _partition_edges_by_node(edges),
        level,
    )
    node_labels = local_labels.groupBy("node").agg(F.min("name").alias("component"))
    contracted_edges = (
        join_lookup(local_labels, node_labels, ["node"], "inner")
        .filter(F.col("name") != F.col("component"))
        .select(F.col("name").alias("a"), F.col("component").alias("b"))
        .distinct()
    )
    merged_labels = _compute_components(contracted_edges, None, level + 1).toDF(
        "component", "merged"
    )
    return join_lookup(node_labels, merged_labels, ["component"]).select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _label_components_by_partition(edges: DataFrame, level: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    ranks = (
        F.xxhash64(F.lit(level), column).alias(f"{column}_rank") for column in "ab"
    )
    labels = edges.select("a", "b", *ranks).mapInArrow(
        _label_local_components, build_schema(node=node_type, name=node_type)
    )
    return materialize(labels, "components")


def _partition_edges_by_node(edges: DataFrame) -> DataFrame:
    """Replicate each edge to both endpoints' partitions to co-locate a node's neighbours."""
    return _repartition_and_sort(
        edges.select("a", "b", F.explode(F.array("a", "b")).alias("end")), "end"
    )


def _repartition_and_sort(edges: DataFrame, column: str) -> DataFrame:
    return rebalance(edges, column).sortWithinPartitions(column)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_AT_ONCE:
            yield _label_components(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _label_components(buffer)


def _label_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Label each node in a chunk of edges with the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate(
        [batch[f"{column}_rank"] for column in "ab" for batch in batches]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "name": nodes.take(_min_reachable_nodes(src, dst, len(nodes)))}
    )


def _min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index reachable from each node, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
