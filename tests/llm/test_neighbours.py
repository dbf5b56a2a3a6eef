"""Tests for graph-based nearest neighbour search against brute-force k-NN."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqsift.llm import frames, jobs, neighbours
from reqsift.llm.neighbours import GraphSettings, SearchSettings
from tests.comparing import sum_plan_metric, collect_sorted_tuples
from tests.llm.corpus import write_data_folder, make_df, with_clashing_columns

INF, NAN = float("inf"), float("nan")


def brute_force_knn(rows, queries, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    results = []
    for query_id, vector in sorted(queries):
        scores = (matrix * np.array(vector, np.float32)).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return results


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (row[3], scores[row[0], row[2]]) for row in actual if (row[0], row[2]) in scores
    ]
    assert len(actual) == len(expected) and np.allclose(
        *zip(*hits, strict=True), rtol=1e-12
    )
    return len(hits) / len(expected)


def test_recall_with_clusters_duplicates_and_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(2_500, 24)) * rng.lognormal(0, 0.4, (2_500, 1))
    clustered = rng.normal(np.repeat(rng.normal(size=(10, 24)), 100, axis=0), 0.1)
    vectors = rng.permutation(np.vstack([scattered, clustered, [scattered[0]] * 1_500]))
    rows = list(enumerate(vectors.tolist()))
    graphs = neighbours.build_graphs(
        make_df(spark, rows, "embeddings"), GraphSettings(degree=16)
    )
    assert graphs[0].nodes.count() == 3_500
    queries = rows[::20] + list(enumerate(rng.normal(size=(50, 24)).tolist(), 10_000))
    actual = neighbours.search(
        graphs, make_df(spark, queries, "embeddings"), 20, SearchSettings(64)
    )
    actual = collect_sorted_tuples(actual)
    expected = brute_force_knn(rows, queries, 20)
    assert recall(actual[:-1_000], expected[:-1_000]) >= 0.9
    assert recall(actual[-1_000:], expected[-1_000:]) >= 0.9


def test_beam_widens_until_target_recall_is_met(spark, caplog):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(3_000, 48)).tolist()))
    coarse_settings = GraphSettings(8, max_passes=1)
    graphs = neighbours.build_graphs(
        make_df(spark, rows, "embeddings"), coarse_settings
    )
    queries_df = make_df(spark, rows[::20], "embeddings")
    result_df = neighbours.search(
        graphs, queries_df, 10, SearchSettings(beam=48, shortlist=20)
    )
    assert "A beam of 48 has a recall of" in caplog.text
    assert (
        recall(collect_sorted_tuples(result_df), brute_force_knn(rows, rows[::20], 10))
        >= 0.9
    )


def test_falls_back_to_exact_search_when_max_beam_is_insufficient(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SCAN_BYTES", 10_000, raising=False)
    # Small integer components produce many tied scores. Some vectors and ids are duplicated.
    vectors = (
        np.random.default_rng(4).integers(-1, 2, (1_000, 32)).astype(float).tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 30))
    halved_rows = [(vec_id, [x / 2 for x in vector]) for vec_id, vector in rows[::3]]
    vectors_df = make_df(spark, rows + halved_rows, "embeddings")
    graphs = neighbours.build_graphs(vectors_df, GraphSettings(2, max_passes=0))
    settings = SearchSettings(beam=20, shortlist=20, max_beam=20)
    actual = collect_sorted_tuples(
        neighbours.search(
            graphs, make_df(spark, rows[::20], "embeddings"), 10, settings
        )
    )
    expected = brute_force_knn(rows, rows[::20], 10)
    assert recall(actual, expected) == 1 and actual == expected


def test_recall_with_a_third_of_vectors_in_one_tight_cluster(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(rng.normal(size=64), 0.008, (600, 64))
    vectors = np.vstack([cluster, rng.normal(size=(1_200, 64))])
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    graphs = neighbours.build_graphs(make_df(spark, rows, "embeddings"))
    actual = collect_sorted_tuples(
        neighbours.search(graphs, make_df(spark, rows[::20], "embeddings"), 20)
    )
    expected = brute_force_knn(rows, rows[::20], 20)
    assert recall(actual[:600], expected[:600]) >= 0.99
    assert recall(actual[600:], expected[600:]) >= 0.92


def test_distinguishes_doubles_that_are_equal_in_float32(spark):
    rows = [(n, [1 + n * 1e-12, 1.0]) for n in range(300)]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = neighbours.search(
        neighbours.build_graphs(vectors_df), vectors_df.filter("vec_id = 0"), 5
    )
    assert [row[2] for row in collect_sorted_tuples(result_df)] == [
        299,
        298,
        297,
        296,
        295,
    ]


def test_ranks_small_input_exactly_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (20, [-1, 2]),
        (3, [1, 0]),
        (2, [1, 0]),
        (7, [1, 5]),
        (-20, [3e38, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [NAN, 1], [INF, 1], [1, 2, 3]]
    rows = [*valid_rows, valid_rows[0], valid_rows[2], (None, [9, 9])]
    rows += [(40 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors_df = with_clashing_columns(
        make_df(spark, rows, "embeddings"), "score", "rank", "point"
    )
    graphs = neighbours.build_graphs(vectors_df)
    result_df = neighbours.search(graphs, vectors_df.filter("vec_id % 20 = 0"), 20)
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        valid_rows, [row for row in valid_rows if row[0] % 20 == 0], 20
    )


def test_searches_only_vectors_of_same_dimension(spark, tmp_path):
    rows_2d = [(1, [1, 0]), (2, [0, 1]), (40, [1, 2])]
    rows_3d = [(0, [1, 2, 3]), (20, [1, 0, 1])]
    result_df = jobs.find_neighbours(
        spark, write_data_folder(tmp_path, embeddings=rows_2d + rows_3d)
    )
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        rows_3d, rows_3d, 20
    ) + brute_force_knn(rows_2d, rows_2d[2:], 20)


def test_hub_nodes_and_duplicate_query_vectors_do_not_skew_partitions(
    spark, session_options, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    session_options({"spark.sql.adaptive.enabled": "false"})
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = spark.range(1, 20_001)
    beams_df = ids_df.selectExpr(
        "id AS node", "array(0L) AS neighbours", "array(1D) AS scores"
    )
    hub_df = spark.range(1).selectExpr(
        "id AS node", "id AS query", "id AS vec_id", "1D AS score"
    )
    queries_df = ids_df.selectExpr("0L AS node", "id AS vec_id")
    for joined_df in (
        neighbours._expand_beam_matches(beams_df, hub_df),
        neighbours._build_query_results(hub_df, queries_df),
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize(
    "fresh", ["array(id)", "array(id, 0L)"], ids=["no hub", "a hub"]
)
def test_hop_shuffles_frontier_but_not_graph(spark, fresh):
    nodes_df = frames.checkpoint_by_key(
        spark.range(20_000).selectExpr("id AS node", "id AS links"), "node"
    )
    columns = "id AS node", "0 AS point", "0 AS floor", f"{fresh} AS fresh"
    links_df = neighbours._frontier_links(
        nodes_df, spark.range(1, 1_001).selectExpr(*columns), 1_000
    )
    assert sum_plan_metric(links_df, "Exchange", "shuffleRecordsWritten") < 2_100
    batch_sizes = [len(row.visitors) for row in links_df.collect()]
    assert (
        sum(batch_sizes) == 1_000 * (1 + fresh.count(","))
        and max(batch_sizes) <= frames.ROWS_PER_SALT
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, tmp_path, rows):
    assert (
        jobs.find_neighbours(
            spark, write_data_folder(tmp_path, embeddings=rows)
        ).collect()
        == []
    )
