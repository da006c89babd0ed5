"""Connected components for graphs of any size or shape, labelled by their minimum node ID.

Each iteration contracts the edges of each partition into star graphs, then points every node to its
grandparent. This follows the alternating algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), with local contraction replacing the small-star step. The edges of a
high-degree node never have to be collected in a single task.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from propensity.llm.skew import salted_join
from propensity.sources.storage import stored

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, checkpoint_dir: str, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, parent)`` edges where each parent is the minimum node of its component.

    Root nodes have no row of their own. Each iteration is materialised in ``checkpoint_dir``.
    ``edges`` is read more than once, so the caller should materialise it too.
    """
    n_partitions = max(1, ceil(edges.count() / edges_per_task))
    while True:
        partitioned_edges = edges.repartitionByRange(n_partitions, "node", "parent")
        star_edges = stored(
            partitioned_edges.mapInArrow(_contract_block, EDGE_SCHEMA), checkpoint_dir
        )
        node_stats = stored(_aggregate_node_stats(star_edges), checkpoint_dir)
        if _find_shared_nodes(node_stats).isEmpty():
            return star_edges
        edges = stored(_compress_paths(star_edges, node_stats), checkpoint_dir)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce a graph to one edge from each non-root node to the minimum node of its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    is_leaf = nodes[root] != nodes
    return pa.table({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield from to_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()


def _aggregate_node_stats(star_edges: DataFrame) -> DataFrame:
    """Compute each node's minimum parent (``lowest``, null if none) and parent and child counts."""
    parent_nodes = star_edges.select(
        col("parent").alias("node"), lit(None).alias("parent")
    )
    return (
        star_edges.unionByName(parent_nodes)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            count("parent").alias("n_parents"),
            count_if(isnull("parent")).alias("n_children"),
        )
    )


def _find_shared_nodes(node_stats: DataFrame) -> DataFrame:
    """Return the nodes that still belong to more than one star graph."""
    is_shared = col("n_parents") + col("n_children") > 1
    return node_stats.where(col("lowest").isNotNull() & is_shared)


def _compress_paths(star_edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    parents = node_stats.where(col("n_children") > 0).withColumnRenamed(
        "node", "parent"
    )
    return salted_join(star_edges, parents, "parent", "n_children").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )
