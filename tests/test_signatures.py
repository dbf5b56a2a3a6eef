"""Tests for the built-in signatures, using manually verified synthetic requests."""

import pytest

from reqsift.operators.signatures import patterns
from reqsift.plans import signatures
from reqsift.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.traffic import add_rows

REQUESTS = [
    {"label": 1, "query_string": "user=a' OR 1=1", "body": "<script>"},
    {"label": 1, "body": "%3Csvg"},
    {"label": 1, "body": "%253Csvg"},
    {"label": 1, "url_path": "/../secret"},
    {"label": 0, "query_string": "id=7"},
    {"label": 0, "query_string": "id=7&page=2"},
    {"label": None, "body": "#"},
]


@pytest.fixture
def data(tmp_path):
    rows = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(REQUESTS)
    ]
    return add_rows(tmp_path / "in", parsed_requests=rows)


@pytest.mark.parametrize(
    ("job", "version", "cells"),
    [
        (signatures.evaluate_signatures_v1, 1, (2, 0, 3, 1)),
        (signatures.evaluate_signatures_v2, 2, (1, 1, 1, 3)),
    ],
)
def test_evaluation_writes_confusion_matrix_and_class_report(
    spark, data, tmp_path, job, version, cells
):
    job(spark, data, tmp_path)
    assert (
        tuple(read_table(spark, tmp_path, f"confusion_v{version}").first())[:4] == cells
    )
    report_df = read_table(spark, tmp_path, f"class_report_v{version}")
    attack_row = report_df.filter("entry = 'attack'").first()
    assert (attack_row.support, attack_row.recall) == (4, cells[3] / 4)


def test_emits_one_alert_per_matching_pattern(spark, data):
    alerted_df = signatures.signature_alerts_v1(spark, data).filter("predicted = 1")
    assert collect_sorted_tuples(alerted_df.select("request_id", "alerts")) == [
        (0, ["SQL Injection", "SQL Injection", "XSS"]),
        (6, ["SQL Injection"]),
    ]


def test_repeated_decoding_detects_double_encoded_payload_missed_by_v2(spark, data):
    double_encoded_df = signatures.decode_until_stable(spark, data).filter(
        "request_id = 2"
    )
    assert collect_sorted_tuples(double_encoded_df) == [(2, 2, "? <svg", 2)]


def test_rejects_unknown_signature_version():
    with pytest.raises(ValueError, match="Unknown signature version 3"):
        patterns(3)
