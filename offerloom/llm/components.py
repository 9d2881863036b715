"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
rooted at its smallest node. After each iteration, every task also merges the edges in its own
partition, which greatly reduces the iteration count. Each step is checkpointed to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from offerloom.operators.keyed import lookup_join
from offerloom.session import materialize


def connected_components(
    input_edges: DataFrame, merge_batch_size: int = 1_000_000
) -> DataFrame:
    """Return ``node, root`` for each non-root node; a root is the smallest node in its component.

    ``input_edges`` has two bigint columns. Tasks merge about ``merge_batch_size`` edges at a time.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    while True:
        edges = edges.where("node <> parent").distinct()
        edges = materialize(
            edges.mapInArrow(
                lambda batches: _merge(batches, merge_batch_size), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges.distinct().withColumnRenamed("parent", "root")
        edges = _small_star(materialize(_large_star(edges)))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents_df = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents_df, ["parent"])
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_parents(edges), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    parent_self_loops = edges.select(col("parent").alias("node"), "parent")
    by_node = edges.unionByName(parent_self_loops).groupBy("node")
    return (
        by_node.agg((F.min("parent") < F.max("parent")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _merge(
    batches: Iterator[pa.RecordBatch], merge_batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= merge_batch_size:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        left, right = root[left], root[right]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})
