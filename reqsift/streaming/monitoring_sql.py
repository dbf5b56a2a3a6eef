"""DuckDB reference queries for the expected output of the monitoring streams."""

from reqsift.plans.shared_sql import (
    HAS_SESSION,
    LATEST_DELIVERIES,
    CLASSIFICATION_METRICS,
    site_signature_flags_sql,
)

HOURLY_COUNTS = f"""
SELECT coalesce(lower(host), 'unknown') AS host,
    to_timestamp(floor(epoch_us(captured_at) / 3600e6) * 3600) AS hour_start,
    count(DISTINCT request_id) AS request_count,
    count(DISTINCT request_id) FILTER (flagged) AS flagged_count
FROM {site_signature_flags_sql("raw_requests")} WHERE captured_at IS NOT NULL GROUP BY 1, 2"""

SITE_SIGNATURE_QUALITY = f"""
SELECT {CLASSIFICATION_METRICS}
FROM (SELECT classification AS label, flagged AS alarm FROM {site_signature_flags_sql(LATEST_DELIVERIES)})"""

BLOCKLIST = f"""
WITH alerts AS (
    SELECT DISTINCT cookie, request_id, captured_at FROM {site_signature_flags_sql("raw_requests")}
    WHERE flagged AND {HAS_SESSION} AND captured_at IS NOT NULL
), trips AS (
    FROM alerts QUALIFY count(*) OVER (
        PARTITION BY cookie ORDER BY epoch_us(captured_at) RANGE 10 * 60 * 1000000 PRECEDING) >= 5)
SELECT cookie, min(captured_at) AS blocked_at FROM trips GROUP BY cookie"""
