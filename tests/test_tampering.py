"""Tests for parameter tampering detection on synthetic requests with manually derived findings."""

import pytest

from reqsift.operators import tampering
from reqsift.plans.signatures import parameter_tampering_scan
from reqsift.plans.signatures_sql import TAMPERED_PARAMETERS
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.traffic import add_rows, make_delivery


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(tampering, "MAX_BROADCAST_BYTES", -1)


def make_deliveries(*paths):
    return [
        make_delivery(n, url=f"http://shop.test{path} HTTP/1.1")
        for n, path in enumerate(paths)
    ]


def requests(path, *payloads):
    return [
        {"request_id": n, "url_path": path, "query_string": query, "body": body}
        for n, (query, body) in enumerate(payloads)
    ]


def test_tampering_findings_for_boundary_cases(spark, tmp_path, either_join):
    baseline_rows = make_deliveries(
        *["/buy?id=1&n=1"] * 94, "/buy?id=1&n=x&rare=1", *["/buy?id=x&n=x"] * 5
    )
    request_rows = requests(
        "/buy?ignored",
        ("id=7&n=x&rare=2&flag", None),
        ("id=7", "id="),
        ("ID=7&ID=8&=1", ""),
        (None, "id=7\n&rare=٣"),
        ("id=1=2", None),
        (None, None),
    )
    data_dir = add_rows(
        tmp_path, raw_requests=baseline_rows, parsed_requests=request_rows
    )
    assert collect_sorted_tuples(parameter_tampering_scan(spark, data_dir)) == [
        (1, "id", "/buy", "not_numeric", 100, 100),
        (2, "", "/buy", "unexpected", 100, 0),
        (2, "ID", "/buy", "unexpected", 100, 0),
        (3, "id", "/buy", "not_numeric", 100, 100),
        (3, "rare", "/buy", "not_numeric", 100, 1),
        (4, "id", "/buy", "not_numeric", 100, 100),
    ]


def test_baseline_deduplicates_requests_and_excludes_relabeled_attacks(spark, tmp_path):
    baseline_rows = make_deliveries(*[""] * 20)
    output_dir = str(tmp_path / "out")
    data_dir = add_rows(
        tmp_path,
        raw_requests=baseline_rows * 2,
        parsed_requests=requests(None, ("a=1", "")),
    )
    expected = [(0, "a", "", "unexpected", 20, 0)]
    assert (
        collect_sorted_tuples(parameter_tampering_scan(spark, data_dir, output_dir))
        == expected
    )
    add_rows(
        tmp_path,
        raw_requests=[
            make_delivery(0, 5, url=baseline_rows[0]["url"], classification=1)
        ],
    )
    assert collect_sorted_tuples(parameter_tampering_scan(spark, data_dir)) == []
    assert (
        collect_sorted_tuples(
            parameter_tampering_scan(spark, data_dir, baseline_dir=output_dir)
        )
        == expected
    )


def test_broadcast_and_salted_joins_match_sql_on_sample_data(
    spark, sample_data, either_join
):
    findings_df = parameter_tampering_scan(spark, sample_data)
    assert {row.finding for row in findings_df.collect()} == {
        "unexpected",
        "not_numeric",
    }
    assert_matches_sql(findings_df, TAMPERED_PARAMETERS, sample_data)
