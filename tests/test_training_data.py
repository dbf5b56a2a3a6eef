"""Tests for train/test splitting, feature scaling and order statistics."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqsift.operators import feature_stats, ranking, scaling, splitting
from reqsift.plans import engine, features, training_data
from reqsift.sources.schemas import FEATURES
from tests.comparing import assert_same_rows, report, collect_sorted_tuples
from tests.traffic import add_rows, make_df, make_edge_case_tables


def make_labelled_ids(spark, normal_count, attack_count):
    ids = spark.range(normal_count + attack_count)
    return ids.select(
        ids.id.alias("request_id"), (ids.id >= normal_count).cast("int").alias("label")
    )


def held_out(df, **options) -> set[tuple]:
    return set(
        collect_sorted_tuples(
            splitting.select_split(splitting.stratified(df, **options), "test")
        )
    )


@pytest.mark.parametrize(
    ("normal", "attack", "share", "expected"),
    [
        (0, 0, 0.2, {}),
        (2, 3, 0.2, {1: 1}),
        (12, 0, 0.2, {0: 2}),
        (7, 9, 1.0, {0: 7, 1: 9}),
        (7, 9, 0.0, {}),
        (100_002, 50_003, 0.2, {0: 20_000, 1: 10_001}),
        (40_001, 10, 0.35, {0: 14_000, 1: 4}),
    ],
)
def test_split_rounds_holdout_size_per_label(spark, normal, attack, share, expected):
    test_rows = held_out(make_labelled_ids(spark, normal, attack), share=share)
    assert Counter(label for _, label in test_rows) == expected


def test_split_matches_hash_order_regardless_of_partitioning(spark):
    df = make_labelled_ids(spark, 30_000, 0)
    id_hash = F.xxhash64(F.lit(42).cast("long"), "request_id")
    expected = set(collect_sorted_tuples(df.orderBy(id_hash).limit(6_000)))
    assert held_out(df) == held_out(df.repartition(3)) == expected
    assert len(held_out(df, seed=43) & expected) == pytest.approx(1_200, rel=0.15)
    decile_counts = Counter(request_id // 3_000 for request_id, _ in expected)
    assert list(decile_counts.values()) == pytest.approx([600] * 10, rel=0.15)


def test_split_rejects_duplicate_ids_and_out_of_range_share(spark):
    df = make_labelled_ids(spark, 10, 0)
    with pytest.raises(ValueError, match="not unique"):
        splitting.stratified(df.withColumn("request_id", F.lit(1)))
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.stratified(df, share=20)


def test_prepare_train_test_fits_scaler_on_training_rows_only(
    spark, odd_data, tmp_path
):
    def to_pandas_by_id(df):
        return df.toArrow().to_pandas().set_index("request_id").sort_index()

    prepared = to_pandas_by_id(
        training_data.prepare_train_test(spark, odd_data, tmp_path)
    )
    assert prepared.split.equals(
        to_pandas_by_id(training_data.stratified_split(spark, odd_data)).split
    )
    feature_matrix = to_pandas_by_id(features.build_feature_matrix(spark, odd_data))
    unscaled = feature_matrix.loc[prepared.index, list(FEATURES)]
    train = unscaled[prepared.split == "train"]
    expected = (unscaled - train.mean()) / train.std(ddof=0).where(
        train.nunique() > 1, 1
    )
    np.testing.assert_allclose(prepared[list(FEATURES)], expected, atol=1e-9)

    assert report(tmp_path, "feature_names") == list(FEATURES)
    test_row_count = (prepared.split == "test").sum()
    assert report(tmp_path, "splits")["test"]["row_count"] == test_row_count
    assert engine.score_requests(spark, tmp_path).count() == test_row_count


def test_constant_feature_scales_to_exactly_zero(spark, tmp_path):
    rows = [{"request_id": n, "label": 0, "url_path": "/abcdef"} for n in range(1_000)]
    prepared_df = training_data.prepare_train_test(
        spark, add_rows(tmp_path, parsed_requests=rows)
    )
    assert collect_sorted_tuples(prepared_df.select(*FEATURES).distinct()) == [
        (0.0,) * len(FEATURES)
    ]


@pytest.mark.parametrize(
    "entries",
    [[], [(0.0, 0.0)], [(float("nan"), 1.0)], [(None, 1.0)], [(0.0, 1.0), (1.0, 1.0)]],
)
def test_invalid_scaler_raises_with_feature_name(spark, entries):
    rows = [{"feature": name, "mean": 0.0, "scale": 1.0} for name in FEATURES[1:]]
    rows += [
        {"feature": FEATURES[0], "mean": mean, "scale": scale}
        for mean, scale in entries
    ]
    with pytest.raises(ValueError, match=f"for: {FEATURES[0]}$"):
        scaling.load(make_df(spark, "saved_scaler", rows))


def test_scaler_update_is_incremental_and_idempotent(spark, odd_data, tmp_path):
    def update_scaler(dir_name, rows, batch_number):
        data_dir = add_rows(tmp_path / dir_name, parsed_requests=rows)
        return training_data.incremental_scaler_update(
            spark, data_dir, tmp_path / "out", (), batch_number
        )

    requests = make_edge_case_tables()["parsed_requests"]
    update_scaler("first", requests[:100], 1)
    update_scaler("second", requests[100:], 2)
    replayed_df = update_scaler("again", requests[100:], 2)
    assert {row.row_count for row in replayed_df.collect()} == {len(requests)}
    full_fit_df = training_data.fit_scaler(spark, odd_data).drop("position")
    assert_same_rows(replayed_df.select(full_fit_df.columns), full_fit_df)
    with pytest.raises(ValueError, match="out of turn"):
        update_scaler("gap", [], 4)


@pytest.mark.parametrize("rows_at_first", [0, 5])
def test_scaler_update_rejects_replayed_batch_with_new_rows(
    spark, tmp_path, rows_at_first
):
    def append_and_update_scaler(rows):
        data_dir = add_rows(tmp_path, parsed_requests=rows)
        return collect_sorted_tuples(
            training_data.incremental_scaler_update(spark, data_dir, tmp_path / "out")
        )

    requests = make_edge_case_tables()["parsed_requests"]
    assert append_and_update_scaler(
        requests[:rows_at_first]
    ) == append_and_update_scaler([])
    with pytest.raises(ValueError, match="has changed since it was counted"):
        append_and_update_scaler(requests[5:10])


def test_order_statistics_are_exact_across_range_partitions(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    values = [rng.choice([0.25, rng.gauss(0, 1)]) for _ in range(3_000)]
    df = spark.createDataFrame(
        [("all", value) for value in values], "group string, x double"
    )
    histogram_df = df.groupBy("group", "x").count()
    running_totals_df = ranking.with_running_totals(
        histogram_df, ["group"], "x", ["count"]
    )
    sorted_values = sorted(values)
    assert collect_sorted_tuples(
        running_totals_df.select("x", "count_below", "count_total")
    ) == [
        (value, sorted_values.index(value), len(values))
        for value in sorted(set(values))
    ]
    for percent in (0, 37, 95, 100):
        actual = feature_stats.exact_percentiles(df, ["x"], percent).first().percentile
        assert actual == pytest.approx(np.percentile(values, percent), rel=1e-12)
