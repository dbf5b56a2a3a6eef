"""Group sessions that replay the same payloads into campaigns.

Campaigns are the connected components of the shared-payload graph. They are found by alternating
the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which never increase the edge count and converge quickly even on long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.functions.text import compact_key, is_missing_header
from reqsift.operators import metrics
from reqsift.operators.salting import with_group_values
from reqsift.sources.workspace import materialize

# Shorter payloads can match by chance.
MIN_PAYLOAD_LENGTH = 20


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_values(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("lowest")
    )
    return neighbours.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_group_values(
        edges, "node", "parent", F.min("parent").alias("lowest")
    )
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return smaller_neighbours.select(
        node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if(F.col("other") < F.col("node")).alias("lower"),
        )
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("neighbours") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``parent`` to point at the component's minimum."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def find_campaigns(
    requests: DataFrame, min_length: int = MIN_PAYLOAD_LENGTH
) -> DataFrame:
    """Return each attack cookie with its ``campaign`` (smallest member cookie) and its size."""
    attacks = requests.filter(
        (F.col("label") == metrics.ATTACK) & ~is_missing_header("cookie")
    )
    session_payloads = materialize(
        attacks.select(
            "cookie", F.explode(F.array("query_string", "body")).alias("payload")
        )
        .filter(F.length("payload") >= min_length)
        .select(
            F.col("cookie").alias("node"),
            compact_key(F.col("payload")).alias("payload"),
        )
        .distinct()
    )
    # Connect each session to the payload's minimum session to avoid generating all pairs.
    edges = with_group_values(
        session_payloads, "payload", "node", F.min("node").alias("parent")
    )
    components = connected_components(
        edges.filter(F.col("node") != F.col("parent")).drop("payload")
    )
    members = (
        components.union(session_payloads.select("node", F.col("node").alias("parent")))
        .groupBy(F.col("node").alias("cookie"))
        .agg(F.min("parent").alias("campaign"))
    )
    members_with_size = with_group_values(
        members, "campaign", "cookie", F.count("*").alias("campaign_size")
    )
    return members_with_size.select("cookie", "campaign", "campaign_size")
