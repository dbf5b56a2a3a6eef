"""Connected components by alternating large-star and small-star steps.

See R. Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.frames import broadcast_or_salted_join, materialise


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return materialise(ordered.filter(F.col("node") != F.col("root")).distinct())


def roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges = _normalise_edges(edges)
    is_large_star = False
    node = F.col("node")
    neighbour = F.col("root")
    min_node = F.col("lowest")
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        node_stats = materialise(
            symmetric_edges.groupBy("node").agg(
                F.min(F.least(node, neighbour)).alias("lowest"),
                F.count("*").alias("degree"),
            )
        )
        # Converged to a star forest once every node with a smaller neighbour has degree 1.
        if not node_stats.filter((min_node < node) & (F.col("degree") > 1)).count():
            return edges
        if is_large_star:
            larger = broadcast_or_salted_join(
                symmetric_edges.filter(neighbour > node),
                node_stats,
                "node",
                "degree",
                neighbour,
            )
            edges = _normalise_edges(larger.select(neighbour, min_node))
        else:
            smaller = broadcast_or_salted_join(
                edges, node_stats, "node", "degree", neighbour
            )
            relinked = (
                F.when(neighbour == min_node, node).otherwise(neighbour).alias("moved")
            )
            edges = _normalise_edges(smaller.select(relinked, min_node))
        is_large_star = not is_large_star
