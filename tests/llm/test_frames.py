"""Tests for the helpers shared by the corpus operators."""

import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import arrays, frames
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_df


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_group(batches, "key")
    ]
    assert sum(rebatched, []) == keys and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_held_out_split_uses_crc32_of_doc_id(spark):
    docs = make_df(spark, [(None,), *zip(range(-20, 50))])
    expected = [(n,) for n in range(-20, 50) if zlib.crc32(str(n).encode()) % 5 == 0]
    assert (
        collect_sorted_tuples(docs.filter(frames.is_held_out()).select("doc_id"))
        == expected
    )


def test_samples_are_bounded_and_independent_of_order_and_partitioning(spark):
    rows = [(n, f"text {n}", "common" if n > 2 else "rare") for n in range(900)] + [
        (1, "x", None)
    ]
    sample, counts = frames.sample_per_label(make_df(spark, rows), "lang", 20)
    repartitioned_sample, _ = frames.sample_per_label(
        make_df(spark, rows[::-1]).repartition(5), "lang", 20
    )
    assert counts == {"common": 897, "rare": 3} and collect_sorted_tuples(
        sample
    ) == collect_sorted_tuples(repartitioned_sample)
    assert collect_sorted_tuples(sample.groupBy("label").count()) == [
        ("common", 20),
        ("rare", 3),
    ]


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    key_counts = df.groupBy("key").count()
    salted, _ = frames.salt_hot_keys(df, key_counts, "key", "count", "id")
    assert (
        max(row["count"] for row in salted.groupBy("key", "_salt").count().collect())
        < 200
    )
    joined = frames.salted_join(df, key_counts, "key", "count", "id")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(key_counts, "key")
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(3)
    for _ in range(3):
        df = frames.materialise(df.join(df, "id"))
        bytes_on_disk = sum(
            Path(urlparse(file).path).stat().st_size for file in df.inputFiles()
        )
        assert (
            int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            == bytes_on_disk
        )
    assert collect_sorted_tuples(df) == [(0,), (1,), (2,)]


def test_checkpointing_uses_session_config_and_preserves_session_state(
    spark, session_options
):
    session_options({"spark.sql.shuffle.partitions": "3"})
    original_conf = spark.conf.getAll
    checkpointed = frames.checkpoint_by_key(frames.materialise(spark.range(50)), "id")
    assert checkpointed.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        checkpointed.rdd.getNumPartitions() == 3
        and spark.catalog.listTables("global_temp") == []
    )
    assert collect_sorted_tuples(checkpointed) == list(zip(range(50)))


def test_sums_matrices_across_partitions(spark):
    def compute_batch_matrix(batch):
        return np.array([[len(batch), 0], [0, 0], [0, batch["id"].to_numpy().sum()]])

    total = frames.sum_matrices(
        spark.range(10, numPartitions=12), compute_batch_matrix, (3, 2)
    )
    assert total.tolist() == [[10, 0], [0, 0], [0, 45]]
