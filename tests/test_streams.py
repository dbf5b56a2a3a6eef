"""Tests that streaming results are correct across batch boundaries, arrival orders and restarts."""

import random

import pytest
from reqsift.streaming import intake, monitoring
from reqsift.streaming.runner import TriggerConfig
from tests.comparing import report, collect_sorted_tuples
from tests.traffic import (
    add_rows,
    at,
    make_delivery,
    make_edge_case_tables,
    make_signature,
)

STREAMED_TABLES = ("raw_requests", "parsed_requests", "capture_lines")
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class IncrementalSource:
    """A source directory that receives the edge-case traffic in three shuffled batches."""

    def __init__(self, folder):
        tables = make_edge_case_tables()
        self.folder = folder
        self.data = add_rows(
            folder,
            **{k: rows for k, rows in tables.items() if k not in STREAMED_TABLES},
        )
        shuffled = {
            k: random.Random(1).sample(tables[k], len(tables[k]))
            for k in STREAMED_TABLES
        }
        self.parts = [
            {k: rows[start::3] for k, rows in shuffled.items()} for start in range(3)
        ]

    def deliver(self, num_batches: int) -> str:
        for _ in range(num_batches):
            add_rows(self.folder, **self.parts.pop())
        return self.data


def delete_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_per_file_counts_match_written_rows_after_replay(spark, tmp_path):
    source = IncrementalSource(tmp_path / "in")
    output_dir = tmp_path / "out"
    intake.stream_ingest_captures(spark, source.deliver(1), output_dir)
    delete_last_commit(output_dir)
    file_counts_df = intake.stream_ingest_captures(spark, source.deliver(2), output_dir)
    for table, count_col in {
        "captures": "ok_count",
        "quarantine": "rejected_count",
    }.items():
        written_counts_df = (
            spark.read.parquet(str(output_dir / f"{table}.parquet"))
            .groupBy("file_name")
            .count()
        )
        assert collect_sorted_tuples(written_counts_df) == collect_sorted_tuples(
            file_counts_df.select("file_name", count_col)
        )


def test_label_correction_retracts_previous_count(spark, tmp_path):
    def ingest_and_get_confusion(row):
        data_dir = add_rows(tmp_path, raw_requests=[row])
        monitoring.stream_running_confusion(spark, data_dir, tmp_path / "out")
        current_metrics = report(tmp_path / "out", "current_metrics")
        return [current_metrics[key] for key in ("tn", "fp", "fn", "tp")]

    add_rows(tmp_path, site_signatures=[make_signature(1, "evil")])
    assert ingest_and_get_confusion(
        make_delivery(1, 5, url="evil", classification=0)
    ) == [0, 1, 0, 0]
    assert ingest_and_get_confusion(
        make_delivery(1, 9, url="evil", classification=1)
    ) == [0, 0, 0, 1]
    assert ingest_and_get_confusion(
        make_delivery(1, 7, url="fine", classification=0)
    ) == [0, 0, 0, 1]
    assert ingest_and_get_confusion(
        make_delivery(1, 10, url="evil", classification=None)
    ) == [0, 0, 0, 0]


def test_hourly_counts_handle_late_data_and_redeliveries_without_state_store(
    spark, tmp_path
):
    def ingest_and_get_counts(*rows):
        data_dir = add_rows(tmp_path, raw_requests=list(rows))
        counts_df = monitoring.stream_hourly_alert_counts(
            spark, data_dir, tmp_path / "out"
        )
        return [row[2:] for row in collect_sorted_tuples(counts_df)]

    add_rows(tmp_path, site_signatures=[make_signature(1, "evil")])
    week_minutes = 7 * 24 * 60
    assert ingest_and_get_counts(make_delivery(1), make_delivery(2, url="evil")) == [
        (2, 1)
    ]
    assert ingest_and_get_counts(
        make_delivery(3, week_minutes, captured_at=at(week_minutes))
    ) == [(2, 1), (1, 0)]
    assert ingest_and_get_counts(
        make_delivery(4, week_minutes), make_delivery(2, week_minutes)
    ) == [(3, 1), (1, 0)]
    delete_last_commit(tmp_path / "out")
    assert ingest_and_get_counts(make_delivery(1, week_minutes, url="evil")) == [
        (3, 2),
        (1, 0),
    ]
    assert not list(tmp_path.glob("out/checkpoints/*/state"))


def test_late_alert_moves_block_timestamp_earlier(spark, tmp_path):
    def ingest_and_get_block_times(*minutes):
        rows = [
            make_delivery(m, url="evil", cookie="c", captured_at=at(m)) for m in minutes
        ]
        data_dir = add_rows(tmp_path, raw_requests=rows)
        blocklist_df = monitoring.stream_session_blocklist(
            spark, data_dir, tmp_path / "out"
        )
        return blocklist_df.toArrow()["blocked_at"].to_pylist()

    add_rows(tmp_path, site_signatures=[make_signature(1, "evil")])
    assert ingest_and_get_block_times(4, 8, 9, 11, 15, 15) == []
    assert ingest_and_get_block_times(18) == [at(18)]
    assert ingest_and_get_block_times(40, 41, 42, 43, 44) == [at(18)]
    assert ingest_and_get_block_times(1) == [at(11)]
