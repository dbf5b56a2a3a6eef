"""DuckDB reference queries for the end-to-end pipelines that do not use a random split."""

from reqsift.plans.capture_sql import INGESTED_LINES
from reqsift.plans.shared_sql import (
    LATEST_DELIVERIES,
    cleaned_requests_sql,
    feature_matrix,
    scaled_features_sql,
    signature_flags_sql,
    verdicts,
)
from reqsift.sources.schemas import FEATURES

LATEST_VERDICTS = f"SELECT * FROM {verdicts(scaled_features_sql(feature_matrix(cleaned_requests_sql(LATEST_DELIVERIES))))}"

UPLOAD_VERDICTS = f"""
WITH good AS (
    SELECT *, line_id AS request_id FROM ({INGESTED_LINES}) JOIN capture_lines USING (line_id)
    WHERE status = 'ok'
), requests AS MATERIALIZED (FROM {cleaned_requests_sql("good", "request_id, file_name")})
SELECT request_id, file_name, matrix.label, v1::INT AS v1, v2::INT AS v2, {", ".join(FEATURES)}
FROM {feature_matrix("requests", "request_id, file_name")} AS matrix
JOIN {signature_flags_sql("requests")} USING (request_id)"""
