"""Approximate nearest neighbour search by inner product, using beam search on an NN-descent graph.

See W. Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (WWW 2011). There is one graph per embedding dimension, with one node per distinct vector.
Each build pass runs a local join around every node that gained a neighbour, comparing new and old
neighbours to update their lists. Each search hop expands the nodes newly added to the query beams.

A pass shuffles a vector once per edge to an updated node. A hop scans the whole stored graph but
shuffles only the queries and the adjacency lists of hubs, which are salted to mitigate skew. A task
holds only a subset of the neighbourhoods, and every step is materialised to shared storage.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reqsift.llm import neighbour_lists
from reqsift.llm.frames import (
    MAX_HOT_KEYS,
    MAX_SALTS,
    ROWS_PER_SALT,
    is_broadcastable,
    broadcast_or_salted_join,
    map_batches,
    materialise,
    checkpoint_by_key,
)
from reqsift.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    MATCHES_SCHEMA,
    CANDIDATES_SCHEMA,
)
from reqsift.operators.ranking import top_per_group
from reqsift.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Each neighbour list is initialised from two random groups of about this many nodes.
INITIAL_GROUP_SIZE = 384
ENTRY_POOL_SIZE = 1_024
# Approximate size of each query block and row block in an exact search.
SCAN_BYTES = 8 << 20


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings for a graph with ``degree`` neighbours per node.

    The build stops once a pass updates at most a ``min_change`` fraction of all neighbour list
    entries, or after ``max_passes``.
    """

    degree: int = 32
    min_change: float = 0.1
    max_passes: int = 12


@dataclass(frozen=True)
class SearchSettings:
    """Beam search settings. A query starts at ``entries`` nodes and keeps its top ``beam`` nodes.

    It converges when a hop leaves the top ``shortlist`` unchanged; the whole beam is then ranked.
    Recall is measured against brute force on at most ``probes`` queries. While it is below
    ``min_recall``, all queries continue with double the beam width, up to ``max_beam``. If recall
    is still too low, all queries fall back to an exact search.
    """

    beam: int = 128
    shortlist: int = 40
    entries: int = 16
    probes: int = 256
    min_recall: float = 0.92
    max_beam: int = 4_096


@dataclass(frozen=True)
class Graph:
    """The indexed ``rows`` of one dimension, and their distinct vectors as linked ``nodes``."""

    rows: DataFrame
    nodes: DataFrame
    entry_pool: list[int]
    dimensions: int


def _inner_product(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = _inner_product("embedding", "embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(
        F.isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_rows.withColumn("node", F.xxhash64("embedding"))


def _encode_embedding(dimensions: int) -> Column:
    @F.arrow_udf("binary")
    def encode_points(vectors: pa.Array) -> pa.Array:
        return neighbour_lists.encode_points(vectors, dimensions)

    return encode_points("embedding").alias("point")


def _init_neighbour_lists(rows: DataFrame, dimensions: int) -> DataFrame:
    return rows.dropDuplicates(["node"]).select(
        "node",
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<double>").alias("scores"),
        _encode_embedding(dimensions),
        F.lit(-math.inf).alias("floor"),
    )


def _merge_candidates(
    knn_lists: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    rows = knn_lists.select(*candidates.columns, "point").unionByName(
        candidates, allowMissingColumns=True
    )
    ordered = rows.repartition("node").sortWithinPartitions("node", F.isnull("point"))
    return materialise(
        map_batches(
            ordered, partial(neighbour_lists.merge, size=size), NEIGHBOUR_LISTS_SCHEMA
        )
    )


def _nearest_reverse_neighbours(knn_lists: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` nearest reverse neighbours of each ``listed`` node.

    NN-descent uses this cap to bound the cost of hubs. Tasks apply the limit before the shuffle.
    """
    entries = F.inline(F.arrays_zip("neighbours", "scores")).alias("listed", "score")
    is_new = F.array_contains("fresh", F.col("listed")).alias("is_new")
    edges = knn_lists.select("node", "fresh", entries).select(
        "node", "listed", "score", is_new
    )
    return top_per_group(edges, ["listed"], [F.desc("score"), "node"], limit)


def _local_neighbourhoods(
    knn_lists: DataFrame, degree: int, broadcast_points: bool
) -> DataFrame:
    """Return the forward and reverse neighbours of every ``pivot`` that has a new edge.

    These feed the NN-descent local join: any two neighbours of a pivot are two hops apart. Set
    ``broadcast_points`` when the vectors are small enough for a broadcast join.
    """
    endpoints = F.explode(
        F.array(F.array("node", "listed"), F.array("listed", "node"))
    ).alias("ends")
    pivot = F.col("ends")[0].alias("pivot")
    node = F.col("ends")[1].alias("node")
    edges = (
        _nearest_reverse_neighbours(knn_lists, 2 * degree)
        .select(endpoints, "is_new")
        .select(pivot, node, "is_new")
    )
    by_pivot = edges.repartition("pivot")
    members = by_pivot.groupBy("pivot", "node").agg(F.max("is_new").alias("is_new"))
    has_new_edge = F.max("is_new").over(Window.partitionBy("pivot"))
    changed = (
        members.withColumn("has_news", has_new_edge).filter("has_news").drop("has_news")
    )
    points = knn_lists.select("node", "point", "floor")
    return changed.join(F.broadcast(points) if broadcast_points else points, "node")


def build_graphs(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> list[Graph]:
    """Build k-NN graphs from ``vec_id`` and ``embedding``. Duplicate vectors share a node.

    The inner product requires equal dimensions, so each dimension gets its own graph. Rows are
    dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Other columns are ignored.
    """
    rows = materialise(_filter_valid_vectors(vectors))
    embedding_size = F.size("embedding")
    node_counts = sorted(
        rows.groupBy(embedding_size).agg(F.count_distinct("node")).collect()
    )
    return [
        _build_graph(rows.filter(embedding_size == size), size, count, settings)
        for size, count in node_counts
    ]


def _build_graph(
    rows: DataFrame, dimensions: int, count: int, settings: GraphSettings
) -> Graph:
    def refine_neighbours(knn_lists: DataFrame, groups: DataFrame) -> DataFrame:
        ordered = groups.repartition("pivot").sortWithinPartitions("pivot", "node")
        local_join = partial(neighbour_lists.introduce, degree=settings.degree)
        return _merge_candidates(
            knn_lists,
            map_batches(ordered, local_join, CANDIDATES_SCHEMA),
            settings.degree,
        )

    knn_lists = materialise(_init_neighbour_lists(rows, dimensions))
    num_groups = max(1, round(count / INITIAL_GROUP_SIZE))
    group_ids = [
        2 * F.pmod(F.xxhash64(F.lit(seed), "node"), num_groups) + seed
        for seed in (0, 1)
    ]
    pivot = F.explode(F.array(*group_ids)).alias("pivot")
    is_new = F.lit(True).alias("is_new")
    knn_lists = refine_neighbours(
        knn_lists, knn_lists.select(pivot, "node", "point", "floor", is_new)
    )
    broadcast_points = is_broadcastable(knn_lists.select("node", "point", "floor"))
    for _ in range(settings.max_passes):
        knn_lists = refine_neighbours(
            knn_lists,
            _local_neighbourhoods(knn_lists, settings.degree, broadcast_points),
        )
        num_updates = knn_lists.agg(F.sum(F.size("fresh"))).first()[0]
        if num_updates <= settings.min_change * count * settings.degree:
            break
    entry_pool = [
        row.node
        for row in knn_lists.select("node").orderBy("node").take(ENTRY_POOL_SIZE)
    ]
    return Graph(
        rows, _build_adjacency(knn_lists, settings.degree), entry_pool, dimensions
    )


def _build_adjacency(knn_lists: DataFrame, degree: int) -> DataFrame:
    """Collect the vectors of each node, its neighbours and its nearest reverse neighbours."""
    forward_edges = knn_lists.select(
        "node", F.explode(F.array_append("neighbours", F.col("node")))
    )
    reverse_edges = _nearest_reverse_neighbours(knn_lists, degree).select(
        "listed", "node"
    )
    edges = materialise(
        forward_edges.union(reverse_edges).toDF("source", "node").distinct()
    )
    targets = materialise(
        edges.groupBy("node").count().join(knn_lists.select("node", "point"), "node")
    )
    links = broadcast_or_salted_join(edges, targets, "node", "count", "source")
    source_links = links.select("source", F.struct("node", "point")).toDF(
        "node", "link"
    )
    grouped = source_links.repartition("node").groupBy("node")
    return checkpoint_by_key(grouped.agg(F.collect_list("link").alias("links")), "node")


def _join_visitors(nodes: DataFrame, visits: DataFrame, *key: str) -> DataFrame:
    grouped = visits.repartition(*key).groupBy(visits.drop("visitor").columns)
    visitors = grouped.agg(F.collect_list("visitor").alias("visitors"))
    return nodes.join(visitors.hint("merge"), list(key)).select("links", "visitors")


def _frontier_links(
    nodes: DataFrame, active_beams: DataFrame, num_active: int
) -> DataFrame:
    """Return the ``links`` of each frontier node with the queries expanding it (``visitors``).

    Queries are shuffled to the stored nodes. Only hubs (hot keys) are replicated, once per salt.
    """
    visitor = F.struct("node", "point", "floor").alias("visitor")
    visits = active_beams.select(visitor, F.explode("fresh").alias("node"))
    hot_key_counts = (
        visits.groupBy("node").count().filter(F.col("count") > ROWS_PER_SALT)
    )
    hot_keys = num_active > ROWS_PER_SALT and hot_key_counts.orderBy(
        F.desc("count"), "node"
    ).take(MAX_HOT_KEYS)
    if not hot_keys:
        return _join_visitors(nodes, visits, "node")
    hubs = F.broadcast(
        create_literal_table(nodes.sparkSession, hot_keys, hot_key_counts.schema)
    )
    num_buckets = F.ceil(F.col("count") / ROWS_PER_SALT)
    bucket = F.pmod("visitor.node", num_buckets)
    num_salts = F.least(num_buckets, F.lit(MAX_SALTS))
    salted_nodes = nodes.join(hubs, "node").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_visits = visits.join(hubs, "node").withColumns(
        {"party": bucket, "salt": bucket % num_salts}
    )
    non_hub_links = _join_visitors(
        nodes, visits.join(hubs, "node", "left_anti"), "node"
    )
    return non_hub_links.union(
        _join_visitors(salted_nodes, salted_visits, "node", "salt")
    )


def _beam_search(
    graph: Graph, beams: DataFrame, width: int, shortlist: int, num_entries: int
) -> DataFrame:
    """Run beam search from each query's current beam, sampled entry nodes and own node."""
    entry_pool = F.split(F.lit(",".join(map(str, graph.entry_pool))), ",").cast(
        "array<long>"
    )
    entry_nodes = F.transform(
        F.sequence(F.lit(1), F.lit(num_entries)),
        lambda seed: F.get(
            entry_pool, F.pmod(F.hash(seed, "node"), F.size(entry_pool))
        ),
    )
    initial_state = {
        "fresh": F.array_distinct(F.concat(F.array("node"), entry_nodes, "neighbours")),
        "floor": F.lit(-math.inf),
        "best_fresh_place": F.lit(0),
    }
    beams = beams.withColumns(initial_state)
    while num_active := (
        active_beams := beams.filter(F.col("best_fresh_place") < shortlist)
    ).count():
        candidates = map_batches(
            _frontier_links(graph.nodes, active_beams, num_active),
            neighbour_lists.expand,
            CANDIDATES_SCHEMA,
        )
        beams = _merge_candidates(beams, candidates, width)
    return beams


def _best(matches: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` ids per ``query``, keeping the highest score for each id."""
    scored = matches.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    return top_per_group(scored, ["query"], [F.desc("score"), "vec_id"], size)


def _expand_beam_matches(beams: DataFrame, rows: DataFrame) -> DataFrame:
    """Resolve beam nodes to vector ids. The join handles skew, as a hub may be in every beam."""
    entries = F.inline(F.arrays_zip("neighbours", "scores"))
    matches = beams.select("node", entries).toDF("query", "node", "score")
    ids = rows.groupBy("node").agg(F.collect_list("vec_id").alias("ids"))
    nodes = materialise(matches.groupBy("node").count().join(ids, "node"))
    matches_with_ids = broadcast_or_salted_join(
        matches, nodes, "node", "count", "query"
    )
    return matches_with_ids.select("query", F.explode("ids").alias("vec_id"), "score")


def _exact_top_k_by_scan(points: DataFrame, queries: pa.Table, size: int) -> DataFrame:
    """Find the exact top matches in a single scan. The queries must fit in one task's memory."""
    scan = partial(
        neighbour_lists.scan, queries=pa.concat_batches(queries.to_batches()), size=size
    )
    return _best(map_batches(points, scan, MATCHES_SCHEMA).repartition("query"), size)


def _exact_top_k_by_blocks(
    points: DataFrame, beams: DataFrame, dimensions: int, size: int
) -> DataFrame:
    """Find the exact top matches for any number of queries with a block nested loop join."""

    def compare_blocks(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({})
        query_batch = pa.concat_batches(queries.to_batches())
        return pa.Table.from_batches(
            neighbour_lists.scan(rows.to_batches(), query_batch, size)
        )

    sides = {"query_block": (beams, "node"), "row_block": (points, "vec_id")}
    blocks_per_row = 8 * (dimensions + 2 * size) / SCAN_BYTES
    block_counts = {
        name: math.ceil(df.count() * blocks_per_row) for name, (df, _) in sides.items()
    }

    def group_by_block_pair(block_col: str, other_block_col: str) -> GroupedData:
        df, key = sides[block_col]
        other_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(block_counts[other_block_col] - 1))
        )
        block_keys = F.pmod(F.xxhash64(key), block_counts[block_col]).alias(
            block_col
        ), other_block_ids.alias(other_block_col)
        return df.select(key, "point", *block_keys).groupBy(*sides)

    block_pairs = group_by_block_pair(*sides).cogroup(
        group_by_block_pair(*reversed(sides))
    )
    return materialise(
        _best(block_pairs.applyInArrow(compare_blocks, MATCHES_SCHEMA), size)
    )


def _probe_result_scores(
    top_matches: DataFrame, probes: pa.Table, k: int
) -> list[list[float]]:
    """Return each probe query's top ``k`` scores in descending order, excluding self-matches."""
    nodes = probes["node"].to_pylist()
    ids = probes["vec_id"].to_pylist()
    matches = F.sort_array(F.collect_list(F.struct("position", "vec_id", "score")))
    matches_by_query = dict(
        top_matches.filter(F.col("query").isin(nodes))
        .groupBy("query")
        .agg(matches)
        .collect()
    )
    return [
        [
            match.score
            for match in matches_by_query.get(node, [])
            if match.vec_id != probe_id
        ][:k]
        for node, probe_id in zip(nodes, ids, strict=True)
    ]


def _recall(approx_scores: list[list[float]], exact_scores: list[list[float]]) -> float:
    """Compute recall by score, so that ids with tied scores are interchangeable."""
    pairs = zip(approx_scores, exact_scores, strict=True)
    return sum(score >= exact[-1] for approx, exact in pairs for score in approx) / sum(
        map(len, exact_scores)
    )


def search(
    graphs: Sequence[Graph],
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have the same columns and validity rules as the indexed rows. ``score`` is the inner
    product of the original vectors in double precision, and ties go to the smaller id. Candidates
    are all rows of the query's dimension, excluding those with its own id. Repeated ids are
    deduplicated, keeping the highest score. A query without candidates produces no rows.
    """
    queries, embedding_size = materialise(_filter_valid_vectors(queries)), F.size(
        "embedding"
    )
    query_dimensions = {
        row[0] for row in queries.select(embedding_size).distinct().collect()
    }
    results = [
        _search(graph, queries.filter(embedding_size == graph.dimensions), k, settings)
        for graph in graphs
        if graph.dimensions in query_dimensions
    ]
    if not results:
        return create_literal_table(queries.sparkSession, [], RESULT_SCHEMA)
    top_matches = _best(reduce(DataFrame.union, results), k)
    return top_matches.selectExpr(
        "query AS query_id", "position AS rank", "vec_id", "score"
    )


def _search(
    graph: Graph, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    beams = materialise(_init_neighbour_lists(queries, graph.dimensions))
    # Only the k smallest ids of a duplicated vector can rank; keep one extra for a self-match.
    distinct_rows = graph.rows.dropDuplicates(["node", "vec_id"])
    rows = materialise(top_per_group(distinct_rows, ["node"], ["vec_id"], k + 1))
    points = rows.select("vec_id", _encode_embedding(graph.dimensions))

    sampled_queries = queries.orderBy(F.xxhash64("vec_id", "node")).limit(
        settings.probes
    )
    probes = sampled_queries.select(
        "node", "vec_id", _encode_embedding(graph.dimensions)
    ).toArrow()
    exact_scores = _probe_result_scores(
        _exact_top_k_by_scan(points, probes, k + 1), probes, k
    )
    shortlist = max(settings.shortlist, 2 * k)
    width, scale = max(settings.beam, shortlist), 1
    while True:
        beams = _beam_search(
            graph, beams, scale * width, scale * shortlist, scale * settings.entries
        )
        top_matches = materialise(
            _best(_expand_beam_matches(beams, rows).repartition("query"), k + 1)
        )
        recall = (
            _recall(_probe_result_scores(top_matches, probes, k), exact_scores)
            if any(exact_scores)
            else 1.0
        )
        meets_min_recall = recall >= settings.min_recall
        level = logging.INFO if meets_min_recall else logging.WARNING
        logger.log(level, "A beam of %d has a recall of %.3f", scale * width, recall)
        scale *= 2
        if meets_min_recall or scale * width > settings.max_beam:
            break
    if not meets_min_recall:
        logger.warning(
            "The widest beam is not enough, so all queries are compared with all rows"
        )
        top_matches = _exact_top_k_by_blocks(points, beams, graph.dimensions, k + 1)
    return _build_query_results(top_matches, queries)


def _build_query_results(top_matches: DataFrame, queries: DataFrame) -> DataFrame:
    """Join matches to query ids and drop self-matches. Any number of ids may share a vector."""
    query_ids = queries.select(
        F.col("node").alias("query"), F.col("vec_id").alias("asker")
    ).distinct()
    match_lists = top_matches.groupBy("query").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("best")
    )
    vector_matches = materialise(
        query_ids.groupBy("query").count().join(match_lists, "query")
    )
    query_matches = broadcast_or_salted_join(
        query_ids, vector_matches, "query", "count", "asker"
    )
    results = query_matches.select(F.col("asker").alias("query"), F.inline("best"))
    return results.filter(F.col("vec_id") != F.col("query"))
