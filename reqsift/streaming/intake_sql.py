"""DuckDB reference queries for the expected output of the ingestion streams."""

from reqsift.plans.capture_sql import INGESTED_LINES
from reqsift.plans.shared_sql import cleaned_requests_sql

FILE_COUNTS = f"""
SELECT file_name, count(*) AS record_count, count(*) FILTER (status = 'ok') AS ok_count,
    count(*) FILTER (status NOT IN ('ok', 'header')) AS rejected_count,
    count(*) FILTER (classification = 1) AS attack_count
FROM capture_lines JOIN ({INGESTED_LINES}) USING (line_id) GROUP BY file_name"""

CLEANED_DELIVERIES = f"SELECT DISTINCT * FROM {cleaned_requests_sql('raw_requests', 'request_id, delivered_at')}"
