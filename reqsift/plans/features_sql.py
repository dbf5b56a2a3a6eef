"""DuckDB reference queries for the feature jobs."""

from reqsift.plans.features import REPORTED_FLAGS
from reqsift.plans.shared_sql import (
    FEATURE_NAMES,
    decoded,
    feature_matrix,
    unpivot_features_sql,
    listed,
)
from reqsift.sources.schemas import FEATURE_GROUPS

_MATRIX = feature_matrix("parsed_requests")


def _feature_group_query(group: str) -> str:
    return f"SELECT request_id, {', '.join(FEATURE_GROUPS[group])} FROM {_MATRIX}"


DECODED_PAYLOADS = f"""
SELECT request_id, {decoded("query_string")} AS query_decoded, {decoded("body")} AS body_decoded
FROM parsed_requests"""

URL_FEATURES = _feature_group_query("url")
QUERY_FEATURES = _feature_group_query("query")
BODY_FEATURES = _feature_group_query("body")
METHOD_FEATURES = _feature_group_query("method")
HEADER_FEATURES = _feature_group_query("header")
FEATURE_MATRIX = f"SELECT * FROM {_MATRIX}"

MEANS_BY_CLASS = f"""
SELECT feature, avg(value) FILTER (label = 0) AS normal_mean,
    avg(value) FILTER (label = 1) AS attack_mean
FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(_MATRIX)} USING (feature) GROUP BY feature"""

FLAG_TOTALS = f"""
SELECT feature AS flag, count(*) FILTER (value = 1) AS row_count,
    count(*) FILTER (value = 1 AND label = 0) AS normal_rows,
    count(*) FILTER (value = 1 AND label = 1) AS attack_rows
FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(_MATRIX)} USING (feature)
WHERE feature IN ({listed(REPORTED_FLAGS)}) GROUP BY feature"""
