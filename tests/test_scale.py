"""Tests for query plan properties that matter at scale but are not apparent on small datasets."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from reqsift.operators import triage
from reqsift.operators.deliveries import latest_deliveries
from reqsift.operators.signatures import alerted_requests
from reqsift.plans import engine, features, signatures, site_rules, training_data
from reqsift.sources import workspace
from reqsift.sources.tables import read_table

PER_REQUEST_JOBS = [
    features.percent_decode_requests,
    features.body_features,
    training_data.apply_saved_scaler,
    training_data.stratified_split,
    signatures.signature_matches_v2,
    signatures.decode_until_stable,
    engine.verdict_summaries,
    engine.rule_match_audit,
    site_rules.score_with_rule_sets,
    site_rules.rule_change_impact,
]


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize("job", PER_REQUEST_JOBS, ids=lambda job: job.__name__)
def test_per_request_job_uses_single_scan_without_shuffle_or_row_udf(
    spark, small_data, job
):
    result_df = job(spark, small_data)
    assert len(get_scanned_columns(result_df)) == 1
    assert not re.search("Exchange|BatchEvalPython", plan(result_df))


def test_feature_scaling_uses_single_arrow_eval(spark, small_data):
    assert (
        plan(training_data.apply_saved_scaler(spark, small_data)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_alert_matching_uses_single_arrow_eval(spark, small_data):
    alerted_df = alerted_requests(read_table(spark, small_data, "parsed_requests"), 2)
    assert plan(alerted_df).count(") ArrowEvalPython") == 1


def test_scans_prune_unused_columns(spark, small_data):
    assert get_scanned_columns(features.url_features(spark, small_data)) == [
        {"request_id", "url_path"}
    ]
    assert get_scanned_columns(
        engine.score_active_categories(spark, small_data, ["Scanner"])
    ) == [{"request_id", "url_has_risky_ext", "method_suspicious"}]


def test_backfill_pushes_down_date_filter_and_prunes_text_columns(spark, small_data):
    report_df = triage.daily_site_report(
        read_table(spark, small_data, "raw_requests"), ["2025-03-07"]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(captured_at", plan(report_df)
    )
    assert get_scanned_columns(report_df)[1] == {
        "request_id",
        "captured_at",
        "delivered_at",
    }


def test_deliveries_are_partially_deduplicated_before_shuffle(spark, small_data):
    latest_df = latest_deliveries(read_table(spark, small_data, "raw_requests"), "url")
    assert re.search(r"(?s)\) WindowGroupLimit.*Partial.*\) Exchange", plan(latest_df))


def make_fake_cluster_session(settings: dict):
    """Return a fake cluster session and a list that records checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context), checkpoint_dirs


def test_cluster_temp_path_uses_shared_checkpoint_dir():
    session, checkpoint_dirs = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_temp_path(session).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_temp_path_does_not_fall_back_to_local_dir():
    session, _ = make_fake_cluster_session({})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(session)
