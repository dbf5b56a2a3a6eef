"""Tests for UpsertTable, using a dictionary as the reference model."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.plans import capture, capture_sql
from reqsift.sources import upserts
from reqsift.sources.key_ranges import build_range_filter
from reqsift.sources.upserts import UpsertTable
from reqsift.sources.versions import VersionedFolders
from tests.comparing import assert_matches_sql, sum_plan_metric, collect_sorted_tuples
from tests.traffic import add_rows, make_edge_case_tables

TABLE_SCHEMA = "key long, version long, value string"


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL(TABLE_SCHEMA)
    return UpsertTable(
        spark, str(tmp_path), schema, ["key"], "version", recall=["value"]
    )


@pytest.fixture
def frequent_compactions(monkeypatch):
    monkeypatch.setattr(upserts, "FOLDERS_PER_COMPACTION", 2)


def get_scanned_folders(table) -> set[str]:
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_merge_keeps_highest_version_across_compactions(
    spark, table, frequent_compactions
):
    rng, expected = random.Random(1), {}
    assert table.read().isEmpty()
    for step in range(6):
        key_versions = [
            (rng.randrange(20), rng.randrange(9)) for _ in range(0 if step == 3 else 15)
        ]
        batch = [
            (key, version, f"{key}.{version}" if version % 2 else None)
            for key, version in key_versions
        ]
        table.merge(spark.createDataFrame(batch, TABLE_SCHEMA))
        for row in batch:
            expected[row[0]] = max(row, expected.get(row[0], row))
        assert collect_sorted_tuples(table.read()) == sorted(expected.values())
    assert get_scanned_folders(table) == {
        "compaction-000000004",
        "compaction-000000006",
    }


def test_incomplete_compaction_is_ignored(spark, table, frequent_compactions, tmp_path):
    def merge(version):
        table.merge(
            spark.createDataFrame(
                [(0, version, "all"), (version, 0, "own")], TABLE_SCHEMA
            )
        )

    merge(1)
    merge(2)
    (tmp_path / "compaction-000000002/_SUCCESS").unlink()
    assert get_scanned_folders(table) == {"merge-000000001", "merge-000000002"}
    merge(3)
    merge(4)
    assert get_scanned_folders(table) == {"compaction-000000004"}
    assert collect_sorted_tuples(table.read()) == [
        (0, 4, "all"),
        *[(key, 0, "own") for key in (1, 2, 3, 4)],
    ]


def test_merge_writes_only_changed_rows(spark, table):
    table.merge(spark.createDataFrame([(1, 1, "old"), (2, 5, "kept")], TABLE_SCHEMA))
    batch_df = spark.createDataFrame(
        [(1, 2, "new"), (2, 4, "stale"), (3, 1, "added")], TABLE_SCHEMA
    )
    table.merge(batch_df)
    table.merge(batch_df)
    assert collect_sorted_tuples(table.changes(2)) == [
        (1, 2, "new", (1, "old")),
        (3, 1, "added", None),
    ]
    assert table.changes(3).isEmpty()


def test_incomplete_merge_leaves_table_unchanged(spark, table, tmp_path):
    table.merge(spark.createDataFrame([(1, 1, "old")], TABLE_SCHEMA))
    batch_df = spark.createDataFrame([(1, 2, "new")], TABLE_SCHEMA)
    with pytest.raises(PySparkException):
        table.merge(
            batch_df.withColumn("value", F.raise_error("stopped").cast("string"))
        )
    table.merge(batch_df)
    (tmp_path / "merge-000000002/_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [(1, 1, "old")]
    table.merge(batch_df)
    assert collect_sorted_tuples(table.read()) == [(1, 2, "new")]


def test_merge_scans_only_affected_key_ranges(
    spark, table, monkeypatch, session_options
):
    small_page_options = {"parquet.page.row.count.limit": "100"}
    session_options(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", **small_page_options}
    )
    table.merge(
        spark.range(50_000).selectExpr("id AS key", "1L AS version", "'old' AS value")
    )

    original_write = VersionedFolders.write
    scanned_row_counts = []

    def write_with_scan_metrics(folders, version, df):
        scanned_row_counts.append(sum_plan_metric(df, "Scan parquet", "numOutputRows"))
        original_write(folders, version, df)

    monkeypatch.setattr(VersionedFolders, "write", write_with_scan_metrics)
    table.merge(
        spark.createDataFrame(
            [(3, 2, "new"), (49_998, 2, "new"), (60_000, 1, "")], TABLE_SCHEMA
        )
    )
    assert 0 < scanned_row_counts[0] < 2_000
    assert sum_plan_metric(table.read(), "Exchange", "shuffleRecordsWritten") < 10
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        ("", 1),
        ("new", 2),
        ("old", 49_998),
    ]


@pytest.mark.parametrize(
    "keys", [[], [7], [-(2**63), 2**63 - 2, 2**63 - 1], range(0, 9_000, 9)]
)
def test_range_filter_matches_all_keys(spark, keys):
    df = spark.createDataFrame(zip(keys), "key long")
    assert df.filter(build_range_filter(df, "key")).count() == len(keys)


def test_upsert_handles_out_of_order_and_replayed_deliveries(spark, odd_data, tmp_path):
    rows = sorted(
        make_edge_case_tables()["raw_requests"], key=lambda row: row["delivered_at"]
    )
    for batch_number, batch in enumerate([rows[400:], rows[:400], rows[300:500]]):
        data_dir = add_rows(tmp_path / str(batch_number), raw_requests=batch)
        stored_df = capture.upsert_cleaned_requests(
            spark, data_dir, tmp_path / "out", boundaries=()
        )
    assert_matches_sql(stored_df, capture_sql.CURRENT_REQUESTS, odd_data)
