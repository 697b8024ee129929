"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs O(log^2 n) iterations regardless of graph diameter, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from millrace.operators.joins import join_lookup
from millrace.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of node IDs.

    Returns:
        ``node`` and ``component`` (the minimum ID in its component) for each non-isolated node.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("other", "other").distinct()
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least(F.min("other"), col("node")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("larger")
    )
    joined = join_lookup(
        reversed_edges, _find_min_neighbours(_symmetrize_edges(edges)), ["node"]
    )
    return joined.select("larger", "least").toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"])
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined.select(source, "least").toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()
