"""Tests for site signatures, sessions, campaigns and the daily report, using synthetic traffic."""

import random
from datetime import date

import pytest

from reqsift.operators import campaigns, site_signatures
from reqsift.plans import sites
from reqsift.sources.tables import read_tables
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.traffic import add_rows, at, make_delivery, make_df, make_signature

EVIL_SIGNATURES = [make_signature(1, "evil")]
ONE_MICROSECOND = 1 / 60e6


@pytest.mark.parametrize(
    "search", [site_signatures.with_flag, site_signatures.with_hits]
)
def test_signature_matches_are_independent_of_page_size(spark, odd_data, search):
    tables = read_tables(spark, odd_data, "raw_requests", "site_signatures")
    assert_same_rows(search(*tables, page_size=2), search(*tables))


def test_scans_only_latest_delivery(spark, tmp_path):
    rows = [make_delivery(1, 0, url="evil"), make_delivery(1, 1)]
    rows += [make_delivery(2, 0), make_delivery(2, 1, content="evil")]
    data_dir = add_rows(tmp_path, raw_requests=rows, site_signatures=EVIL_SIGNATURES)
    assert collect_sorted_tuples(sites.site_signature_scan(spark, data_dir)) == [
        (2, 1, "Test", False, True)
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_burst(spark, tmp_path):
    minutes = [0, 0, 30, 59, 89 + ONE_MICROSECOND, 200]
    rows = [
        make_delivery(
            index, url="evil", cookie="c", host="aAbBcC"[index], captured_at=at(minute)
        )
        for index, minute in enumerate(minutes)
    ]
    data_dir = add_rows(tmp_path, raw_requests=rows, site_signatures=EVIL_SIGNATURES)
    bursts = (
        sites.session_attack_bursts(spark, data_dir).orderBy("started_at").collect()
    )
    assert [(row.flagged_count, row.attacked_hosts) for row in bursts] == [
        (4, 2),
        (1, 1),
        (1, 1),
    ]


def test_rerun_overwrites_only_requested_date_partition(spark, tmp_path):
    def append_and_run_report(first_id, **options):
        rows = [
            make_delivery(first_id),
            make_delivery(first_id + 1, captured_at=at(60)),
        ]
        data_dir = add_rows(tmp_path, raw_requests=rows)
        report_df = sites.host_daily_detection_report(
            spark, data_dir, tmp_path / "out", **options
        )
        return collect_sorted_tuples(report_df.select("capture_date", "request_count"))

    assert append_and_run_report(1) == [(date(2025, 3, 7), 1), (date(2025, 3, 8), 1)]
    assert append_and_run_report(3, dates=["2025-03-08"]) == [
        (date(2025, 3, 7), 1),
        (date(2025, 3, 8), 2),
    ]


@pytest.mark.parametrize(("dates", "on_the_eighth"), [((), 2), (["2025-03-07"], 1)])
def test_rerun_clears_date_partition_emptied_by_redelivery(
    spark, tmp_path, dates, on_the_eighth
):
    data_dir = add_rows(
        tmp_path, raw_requests=[make_delivery(1), make_delivery(2, captured_at=at(60))]
    )
    sites.host_daily_detection_report(spark, data_dir, tmp_path / "out")
    add_rows(tmp_path, raw_requests=[make_delivery(1, 5, captured_at=at(60))])
    report_df = sites.host_daily_detection_report(
        spark, data_dir, tmp_path / "out", dates
    )
    counts_df = report_df.select("capture_date", "request_count")
    assert collect_sorted_tuples(counts_df) == [(date(2025, 3, 8), on_the_eighth)]


def test_date_filter_uses_capture_date_of_latest_delivery(spark, tmp_path):
    rows = [
        make_delivery(1),
        make_delivery(2),
        make_delivery(3),
        make_delivery(4, captured_at=at(60)),
    ]
    rows += [
        make_delivery(1, 1, captured_at=at(60)),
        make_delivery(2, 1, captured_at=None),
        make_delivery(4, 1),
    ]
    data_dir = add_rows(tmp_path, raw_requests=rows)
    report_df = sites.host_daily_detection_report(spark, data_dir, dates=["2025-03-07"])
    assert collect_sorted_tuples(report_df.select("capture_date", "request_count")) == [
        (date(2025, 3, 7), 2)
    ]


def make_session_payload_pairs(shape: str) -> list[tuple[int, int]]:
    """Return the (session, payload) edges of a graph with the given shape."""
    rng = random.Random(3)
    sessions = rng.sample(range(1_000), 300)
    return {
        "chain": [
            (s, index + offset) for index, s in enumerate(sessions) for offset in (0, 1)
        ],
        "one payload": [(session, 0) for session in sessions],
        "one busy session": [(sender, s) for s in sessions for sender in (500, s)],
        "sparse": [(rng.choice(sessions), rng.randrange(300)) for _ in range(400)],
    }[shape]


@pytest.mark.parametrize(
    "shape", ["chain", "one payload", "one busy session", "sparse"]
)
def test_campaigns_match_reference_connected_components(spark, shape):
    edges = [
        (f"session-{session}", f"{payload:020d}")
        for session, payload in make_session_payload_pairs(shape)
    ]
    components = []
    for edge in map(set, edges):
        overlapping = [group for group in components if group & edge]
        components = [group for group in components if group not in overlapping] + [
            edge.union(*overlapping)
        ]
    cookie_groups = [
        sorted(node for node in group if node.startswith("session"))
        for group in components
    ]
    expected = sorted(
        (cookie, group[0], len(group)) for group in cookie_groups for cookie in group
    )

    rows = [
        {
            "request_id": n,
            "label": 1,
            "cookie": cookie,
            ["body", "query_string"][n % 2]: payload,
        }
        for n, (cookie, payload) in enumerate(edges)
    ]
    assert (
        collect_sorted_tuples(
            campaigns.find_campaigns(make_df(spark, "parsed_requests", rows))
        )
        == expected
    )
