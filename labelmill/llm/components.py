"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step connects a node's neighbours to the minimum node in its neighbourhood. The edge count
never grows, and a path of any length converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, given edges to a smaller ``other``.

    The minimum node itself has no output row. Edges are materialized at each step to truncate
    lineage.
    """
    edges = materialize(edges.select("node", "other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return true if every node with a smaller neighbour has degree 1."""
    nodes = _min_neighbours(_symmetrize_edges(edges))
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("count") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("count")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("larger")
    )
    joined_df = skew_join(
        reversed_edges, _min_neighbours(edges).drop("count"), "node", "left"
    )
    min_node = F.coalesce("smallest", "node")
    return joined_df.select(F.col("larger").alias("node"), min_node.alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = skew_join(edges, _min_neighbours(edges).drop("count"), "node")
    node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("other")
    ).distinct()
