"""Cluster near duplicates into connected components without shuffling every edge of a dense cluster."""

import numpy as np
from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate, lookup_join
from hoopmart.operators.graphs import find_connected_components
from hoopmart.runtime import materialize_as_table


def compute_spanning_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a spanning forest that links each non-root node to its component's minimum node."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``component``) and ``least_id`` (``component_id``).

    Each edge connects ``node`` to ``other``. ``nodes_df`` is read twice, so materialize it first.
    """
    components_df = find_connected_components(edges_df, "node", "other").selectExpr(
        "id AS node", "group_id"
    )
    members_df = lookup_join(
        components_df, nodes_df.select("node", "least_id"), ["node"], "inner"
    )
    labels_df = lookup_join(
        components_df,
        aggregate(members_df, ["group_id"], "min(least_id) AS label"),
        ["group_id"],
        "inner",
    )
    labelled_df = lookup_join(nodes_df, labels_df, ["node"]).selectExpr(
        "node",
        "coalesce(group_id, node) AS component",
        "coalesce(label, least_id) AS component_id",
    )
    # Materializing forces a new shuffle in the next join, so Spark can split partitions skewed by heavily duplicated nodes.
    return materialize_as_table(labelled_df)
