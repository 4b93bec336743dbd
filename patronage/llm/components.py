"""Distributed connected components for graphs too large for a single machine.

Each task first contracts its local edges. The remaining edges are merged with the alternating
large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which never increase the number of edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.llm import tasks

_EDGE_BYTES = 16
_SYMMETRIC_EDGES_EXPR = "stack(2, high, low, low, high) AS (node, neighbour)"


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges as columns ``a`` and ``b``.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = pairs.filter("a <> b").select(
        *aliased_columns(high="greatest(a, b)", low="least(a, b)")
    )
    edges = tasks.checkpoint(edges)
    buckets = (
        edges.count() * _EDGE_BYTES // tasks.get_chunk_bytes(pairs.sparkSession) + 1
    )
    # Partition by both endpoints to avoid skew from high-degree nodes and to colocate duplicates.
    bucket = F.pmod(F.xxhash64("high", "low"), buckets)
    while True:
        partitioned = tasks.repartition_by_bucket(
            edges.withColumn("bucket", bucket), buckets
        ).drop("bucket")
        edges = tasks.checkpoint_to_parquet(
            tasks.map_chunks(partitioned, _contract_edges, "high long, low long")
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _contract_edges(chunk: pa.RecordBatch) -> tasks.Columns:
    """Replace a chunk's edges with one edge from each node to the smallest in its local component."""
    endpoints = np.concatenate([chunk["high"].to_numpy(), chunk["low"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    node_indices = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[node_indices])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return {"high": nodes[is_child], "low": nodes[parent[is_child]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy("node")
    degrees = by_node.agg(*aliased_columns(degree="count(*)", lowest="min(neighbour)"))
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = tasks.with_group_aggregates(
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR),
        "node",
        "neighbour",
        lowest="min(least(node, neighbour))",
    )
    return neighbourhoods.filter("neighbour > node").select(
        *aliased_columns(high="neighbour", low="lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = tasks.with_group_aggregates(
        edges, "high", "low", lowest="min(low)"
    )
    return neighbourhoods.select(
        *aliased_columns(high="if(low = lowest, high, low)", low="lowest")
    )
