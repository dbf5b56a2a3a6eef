"""DuckDB reference queries for the built-in signature jobs."""

from reqsift.plans.shared_sql import (
    LATEST_DELIVERIES,
    PATTERNS,
    CLASSIFICATION_METRICS,
    REQUEST_TEXT,
    class_counts,
    class_report,
    cleaned_requests_sql,
    decoded,
    feature_matrix,
    has_attack_tokens,
    pattern_matches_sql,
    pattern_match_array_sql,
    scaled_features_sql,
    signature_flags_sql,
    verdicts,
)

_MATCHES = pattern_matches_sql("parsed_requests")
_FLAGS = signature_flags_sql("parsed_requests")

V1_QUALITY = (
    f"SELECT {CLASSIFICATION_METRICS} FROM (SELECT label, v1 AS alarm FROM {_FLAGS})"
)
V2_QUALITY = (
    f"SELECT {CLASSIFICATION_METRICS} FROM (SELECT label, v2 AS alarm FROM {_FLAGS})"
)

CLASS_REPORTS = " UNION ALL ".join(
    f"SELECT {v} AS version, * FROM ({class_report(f'(SELECT *, v{v} AS alarm FROM {_FLAGS})')})"
    for v in (1, 2)
)

V1_ALERTS = f"""
SELECT request_id, coalesce(list(category ORDER BY pattern_no) FILTER (hit_v1), []) AS alerts,
    bool_or(hit_v1)::INT AS predicted
FROM {_MATCHES} GROUP BY request_id"""

V2_MATCHES = f"""
SELECT request_id, pattern_no, category, on_raw, on_decoded FROM {_MATCHES} WHERE hit_v2"""

CATEGORY_TOTALS = f"""
WITH entries AS (FROM {PATTERNS} JOIN (SELECT unnest([1, 2]) AS version) ON since <= version)
SELECT version, entries.category, count(*) FILTER (if(version = 1, hit_v1, hit_v2)) AS alert_count,
    count(DISTINCT request_id) FILTER (if(version = 1, hit_v1, hit_v2)) AS request_count
FROM entries LEFT JOIN {_MATCHES} USING (pattern_no) GROUP BY version, entries.category"""

PATTERN_REPORT = f"""
WITH hits AS (
    SELECT pattern_no, label, count(*) OVER (PARTITION BY request_id) = 1 AS alone
    FROM {_MATCHES} WHERE hit_v2)
SELECT pattern_no, category,
    count(*) FILTER (label = 0) AS normal_hits, count(*) FILTER (label = 1) AS attack_hits,
    count(*) FILTER (alone AND label = 0) AS sole_normal_hits,
    count(*) FILTER (alone AND label = 1) AS sole_attack_hits
FROM {PATTERNS} LEFT JOIN hits USING (pattern_no) GROUP BY pattern_no, category"""

VERSION_GAINS = f"""
WITH judged AS (
    SELECT label, CASE WHEN bool_or(hit_v1) THEN 'v1' WHEN bool_or(on_raw) THEN 'new_pattern'
        WHEN bool_or(on_decoded) THEN 'decoding' ELSE 'unflagged' END AS outcome
    FROM {_MATCHES} GROUP BY request_id, label)
SELECT outcome, {class_counts()}
FROM (SELECT unnest(['v1', 'new_pattern', 'decoding', 'unflagged']) AS outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

FULLY_DECODED = f"""
WITH RECURSIVE stages AS (
    SELECT request_id, 0 AS passes, {REQUEST_TEXT} AS text FROM parsed_requests
    UNION ALL
    SELECT request_id, passes + 1, {decoded("text")} FROM stages
    WHERE regexp_matches(text, '%[0-9a-fA-F][0-9a-fA-F]'))
SELECT request_id, max(passes) AS rounds, arg_max(text, passes) AS decoded_text,
    min(passes) FILTER (list_bool_or({pattern_match_array_sql("text")})) AS first_hit_round
FROM stages GROUP BY request_id"""

ATTACKED_PARAMETERS = f"""
WITH pieces AS (
    SELECT 'query' AS source, unnest(string_split(query_string, '&')) AS pair FROM parsed_requests
    UNION ALL SELECT 'body', unnest(string_split(body, '&')) FROM parsed_requests
), parameters AS (
    SELECT source, split_part(pair, '=', 1) AS param,
        {decoded("substr(pair, strpos(pair, '=') + 1)")} AS value
    FROM pieces WHERE contains(pair, '='))
SELECT source, param, count(*) AS value_count,
    count(*) FILTER ({has_attack_tokens("value", "sqli")}) AS sqli_count,
    count(*) FILTER ({has_attack_tokens("value", "xss")}) AS xss_count,
    count(*) FILTER ({has_attack_tokens("value", "traversal")}) AS traversal_count
FROM parameters GROUP BY source, param HAVING sqli_count + xss_count + traversal_count > 0"""

TAMPERED_PARAMETERS = f"""
WITH requests AS (
    SELECT *, split_part(coalesce(url_path, ''), '?', 1) AS endpoint FROM (
        SELECT true AS is_baseline, request_id, url_path, query_string, body
        FROM {cleaned_requests_sql(LATEST_DELIVERIES)} WHERE label = 0
        UNION ALL SELECT false, request_id, url_path, query_string, body FROM parsed_requests)
), sent AS (
    SELECT is_baseline, request_id, endpoint, split_part(pair, '=', 1) AS param,
        bool_and(regexp_full_match(substr(pair, strpos(pair, '=') + 1), '[0-9]+')) AS is_number
    FROM (
        SELECT *, unnest(string_split(concat(query_string, '&', body), '&')) AS pair FROM requests)
    WHERE contains(pair, '=') GROUP BY ALL
), endpoints AS (
    SELECT endpoint, count(*) AS endpoint_requests FROM requests WHERE is_baseline GROUP BY ALL
), habits AS (
    SELECT endpoint, param, count(*) AS senders, count(*) FILTER (is_number) AS numbers
    FROM sent WHERE is_baseline GROUP BY ALL)
SELECT request_id, param, endpoint,
    CASE WHEN 100 * coalesce(senders, 0) < endpoint_requests THEN 'unexpected'
        WHEN 100 * numbers >= 95 * senders AND NOT is_number THEN 'not_numeric' END AS finding,
    endpoint_requests, coalesce(senders, 0) AS param_requests
FROM sent JOIN endpoints USING (endpoint) LEFT JOIN habits USING (endpoint, param)
WHERE NOT is_baseline AND endpoint_requests >= 20 AND finding IS NOT NULL"""

ERROR_PRONE_ENDPOINTS = f"""
WITH judged AS (
    SELECT split_part(coalesce(url_path, ''), '?', 1) AS endpoint, label, v2,
        count(*) OVER (PARTITION BY endpoint) AS request_count
    FROM parsed_requests JOIN {_FLAGS} USING (request_id, label) WHERE label IN (0, 1)
), errors AS (
    SELECT if(v2, 'false_alarm', 'missed_attack') AS kind, endpoint, count(*) AS error_count,
        request_count
    FROM judged WHERE v2::INT <> label GROUP BY ALL)
SELECT kind,
    (row_number() OVER (PARTITION BY kind ORDER BY error_count DESC, endpoint))::INT AS position,
    endpoint, error_count, request_count
FROM errors QUALIFY position <= 20"""

DETECTOR_AGREEMENT = f"""
SELECT v1::INT AS v1, v2::INT AS v2, predicted AS engine, {class_counts()}
FROM {_FLAGS} JOIN {verdicts(scaled_features_sql(feature_matrix("parsed_requests")))} USING (request_id, label)
WHERE label IN (0, 1) GROUP BY ALL"""
