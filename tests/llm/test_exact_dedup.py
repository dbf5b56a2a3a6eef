"""Tests for exact deduplication, checked against reference SQL and expected rows."""

import random

import pytest
from pyspark.sql import functions as F

from reqsift.llm import exact_dedup, jobs, jobs_sql
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    with_clashing_columns,
)


def test_sample_documents_match_reference_sql(spark, sample_data):
    groups = jobs.find_exact_copies(spark, sample_data)
    assert_matches_sql(groups, jobs_sql.EXACT_DUPLICATES_SQL, sample_data)


def test_groups_duplicates_across_batches_and_partitions(
    spark, tmp_path, session_options
):
    session_options(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    shared_prefix_texts = ["x" * 70_000 + suffix for suffix in ("a", "b", "b", "b ")]
    texts = (
        ["hot"] * 200
        + EDGE_CASE_TEXTS * 2
        + shared_prefix_texts
        + [f"text {n % 90}" for n in range(300)]
    )
    random.Random(1).shuffle(texts)
    data_dir = write_data_folder(tmp_path, documents=list(enumerate(texts, -50)))
    assert_matches_sql(
        jobs.find_exact_copies(spark, data_dir), jobs_sql.EXACT_DUPLICATES_SQL, data_dir
    )


def test_skewed_group_is_spread_across_partitions(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', hex(id)) AS text"
    )
    marked = exact_dedup.mark_exact_duplicates(
        docs, columns=[F.spark_partition_id().alias("task")]
    )
    assert max(row["count"] for row in marked.groupBy("task").count().collect()) < 1_200


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch, session_options
):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(
        F, "xxhash64", lambda content: F.length(content).cast("long") * 0
    )
    docs = make_df(spark, [(n, "x" * 60 + str(n % 5)) for n in range(100)])
    assert collect_sorted_tuples(
        exact_dedup.drop_exact_duplicates(docs).select("doc_id")
    ) == [(n,) for n in range(5)]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (2, ""),
    ]
    marked = exact_dedup.mark_exact_duplicates(
        with_clashing_columns(make_df(spark, rows), "kept", "content")
    )
    deduplicated = marked.filter("kept").select(
        "text", "doc_id", "keep_id", "group_size"
    )
    assert collect_sorted_tuples(deduplicated) == [
        ("", 2, 2, 2),
        ("a", 1, 1, 3),
        ("b", 1, 1, 1),
        ("c", None, None, 2),
    ]
    assert [row.content for row in marked.collect()] == ["own content"] * len(rows)


def test_deduplicates_on_normalised_text_without_modifying_rows(spark):
    docs = make_df(spark, [(1, "A  b\n"), (2, "a b"), (3, "ab")])
    docs = with_clashing_columns(docs, *exact_dedup.RESULT_COLUMNS, "digest", "lead")
    deduplicated = exact_dedup.drop_exact_duplicates(
        docs, "largest", exact_dedup.fold_case_and_space
    )
    assert deduplicated.columns == docs.columns and collect_sorted_tuples(
        deduplicated
    ) == collect_sorted_tuples(docs.filter("doc_id > 1"))


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert exact_dedup.mark_exact_duplicates(make_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="'smallest' or 'largest'"):
        exact_dedup.mark_exact_duplicates(make_df(spark, []), keep="first")
