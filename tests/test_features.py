"""Tests for feature extraction on synthetic requests with manually verified values."""

import pytest

from reqsift.operators.features import feature_matrix
from reqsift.plans.features import build_feature_matrix
from reqsift.sources.schemas import FEATURES
from tests.comparing import report
from tests.traffic import add_rows, make_df

CASES = [
    (
        {"url_path": "/a.PHP"},
        {"url_has_risky_ext": 1, "url_length": 6, "url_entropy": 2.2516},
    ),
    ({"url_path": "/a.php\n"}, {"url_has_risky_ext": 1}),
    ({"url_path": "/a.php\r"}, {"url_has_risky_ext": 0}),
    (
        {"url_path": "/a.php?x=%2541"},
        {"url_has_risky_ext": 0, "url_has_double_encoding": 1},
    ),
    ({"url_path": "🌰é"}, {"url_length": 2, "url_entropy": 1.0}),
    ({"query_string": "a=%27&b"}, {"query_has_sqli": 1, "query_num_special": 1}),
    ({"query_string": "%2527&&"}, {"query_has_sqli": 0, "query_num_params": 3}),
    ({"query_string": "color=100%"}, {"query_has_sqli": 0, "query_has_encoding": 0}),
    (
        {"body": "'%28%22"},
        {"body_num_special": 2, "body_num_quotes": 1, "body_num_brackets": 0},
    ),
    (
        {"body": "x" * 100_000 + "%3CScript"},
        {"body_has_xss": 1, "body_length": 100_009},
    ),
    ({"body": "\xa0", "method": "POST"}, {"body_is_empty": 0, "post_empty_body": 1}),
    ({"body": "x", "method": " get"}, {"method_get": 1, "get_with_body": 0}),
    (
        {"body": "x", "method": "GET"},
        {"get_with_body": 1, "content_length_mismatch": 1},
    ),
    ({"method": "PROPFIND"}, {"method_suspicious": 0}),
    ({"cookie": "none"}, {"cookie_is_present": 0, "cookie_length": 4}),
    ({"cookie": "a=%27"}, {"cookie_is_present": 1, "cookie_has_sqli": 0}),
]


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [
        {"request_id": request_id, **request}
        for request_id, (request, _) in enumerate(CASES)
    ]
    return (
        feature_matrix(make_df(spark, "parsed_requests", rows))
        .orderBy("request_id")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_extracts_expected_features(matrix, number):
    _, expected = CASES[number]
    assert {name: matrix[number][name] for name in expected} == expected


def test_all_null_request_is_written_without_null_features(spark, tmp_path):
    data_dir = add_rows(tmp_path, parsed_requests=[{"request_id": 1}])
    build_feature_matrix(spark, data_dir, tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out/feature_matrix.parquet"))
    assert output_df.columns == ["request_id", *FEATURES, "label"]
    row = output_df.first()
    assert {name for name in FEATURES if row[name] != 0} == {
        "query_is_empty",
        "body_is_empty",
        "method_suspicious",
        "content_type_is_none",
    }
    assert report(tmp_path / "out", "feature_matrix") == {
        "row_count": 1,
        "normal_rows": 0,
        "attack_rows": 0,
        "incomplete_rows": 0,
    }
