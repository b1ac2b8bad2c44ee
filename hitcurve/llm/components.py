"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from hitcurve.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. ``input_edges`` has two id columns.

    The iteration count grows with the logarithm of the longest path, and each iteration is materialized to the shared
    directory. Adjacency lists are never collected: high-degree nodes only feed a min aggregation and joins that Spark
    can split to handle skew.
    """
    edges = materialize(_canonicalize_edges(input_edges), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), "links")
    return edges


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges within one task to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root][is_non_root]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id (``node``) to the smaller (``root``), dropping self-loops and duplicates."""
    cols = edges.columns
    return (
        edges.select(greatest(*cols).alias("node"), least(*cols).alias("root"))
        .filter("node > root")
        .distinct()
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return _canonicalize_edges(
        edges.join(min_neighbours, "node").select(
            explode(array("node", "root")).alias("end"), "smallest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: each node has only one root, and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("side") == 0).alias("has_root")
    )
    return degrees.filter("has_root and links > 1").count() == 0
