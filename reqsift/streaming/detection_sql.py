"""DuckDB reference queries for the expected output of the detection streams."""

from reqsift.plans import end_to_end_sql
from reqsift.plans.shared_sql import pattern_matches_sql

SIGNATURE_ALERTS = f"""
SELECT request_id, sum(patterns)::INT AS pattern_count, list(category ORDER BY place) AS categories
FROM (
    SELECT request_id, category, count(*) AS patterns, min(pattern_no) AS place
    FROM {pattern_matches_sql("parsed_requests")} WHERE hit_v2 GROUP BY request_id, category)
GROUP BY request_id"""

LATEST_VERDICTS = end_to_end_sql.LATEST_VERDICTS
