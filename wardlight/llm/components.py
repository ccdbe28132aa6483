"""Distributed connected components for graphs that need not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
)

from wardlight.llm.runtime import Batches, Store, batch_by_weight, map_batches

LINK_SCHEMA = "node long, other long, links long"


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the edges (``nodes[left]``, ``nodes[right]``) to one ``LINK_SCHEMA`` row per node.

    ``other`` is the first node in the node's component, and ``links`` is the sum of its neighbours'
    ``copies``. Pass ``nodes`` sorted, so that the centre of a star is never the source of its edges.
    """
    num_nodes = len(nodes)
    link_counts = np.bincount(left, copies[right], num_nodes) + np.bincount(
        right, copies[left], num_nodes
    )
    columns = {
        "node": nodes,
        "other": nodes[_find_roots(num_nodes, left, right)],
        "links": link_counts.astype(int),
    }
    return pa.table({name: column[link_counts > 0] for name, column in columns.items()})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each partition's edges into stars rooted at each local component's smallest node."""

    def contract_partition(batches: Batches) -> Iterator[dict]:
        for chunk in batch_by_weight(batches, len, 2 * edges_per_task):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, (left, right) = np.unique(endpoints, return_inverse=True)
            roots = nodes[_find_roots(len(nodes), left, right)]
            yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return map_batches(
        edges.repartition(num_partitions, "node"),
        contract_partition,
        "node long, root long",
    )


def connected_components(
    links: DataFrame, store: Store, edges_per_task: int = 2**19
) -> DataFrame:
    """Map each non-root node in ``links`` (node, other) to ``root``, its component's smallest node.

    Edges point from the larger node to the smaller. Partition-local contraction alternates with
    pointer jumping, which replaces each edge's target with that target's smallest parent, so long
    paths shrink geometrically. Edges are partitioned by source, so the centre of a large star only
    appears as a skewed join key, which Spark can split.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    edges = links.filter(col("node") != col("other")).select(*endpoints)
    while True:
        contracted = store(_contract_edges(edges, edges_per_task))
        min_parents = contracted.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        joined = store(contracted.join(min_parents, "root", "left"))
        num_extra_parents = count("*") - count_distinct("node")
        if not joined.agg(num_extra_parents + count("onward")).first()[0]:
            return contracted
        edges = joined.select("node", coalesce("onward", "root").alias("root"))


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``root`` column to ``nodes``. An isolated node is its own root."""
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_leaders(nodes: DataFrame, components: DataFrame, store: Store) -> DataFrame:
    """Replace each node's ``leader`` with the minimum ``leader`` in its component."""
    nodes_with_roots = store(with_roots(nodes, components))
    leaders = store(
        nodes_with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return nodes_with_roots.drop("leader").join(leaders, "root").drop("root")


def with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, the degree of each copy of a node, including links to its other ``copies``."""
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return (
        nodes.join(totals, "node", "left").withColumn("n_links", n_links).drop("links")
    )
