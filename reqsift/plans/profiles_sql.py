"""DuckDB reference queries for the profiling jobs."""

from collections.abc import Sequence

from reqsift.plans.profiles import CATEGORICAL_COLUMNS, HIGH_CARDINALITY_COLUMNS
from reqsift.plans.shared_sql import (
    LATEST_DELIVERIES,
    class_counts,
    cleaned_requests_sql,
    divide_half_even,
)
from reqsift.sources.schemas import CAPTURE_COLUMNS


def _unpivot_columns(columns: Sequence[str]) -> str:
    selects = (
        f"SELECT request_id, delivered_at, '{name}' AS column_name, {name}::VARCHAR AS value "
        "FROM raw_requests"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def _value_counts(columns: Sequence[str]) -> str:
    return f"""(
    SELECT column_name, value, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY column_name) AS filled_rows
    FROM {_unpivot_columns(columns)} WHERE value IS NOT NULL GROUP BY column_name, value)"""


COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count,
        {divide_half_even("100 * null_count", "total_rows", 2)} AS null_percent,
        count(DISTINCT {name}) AS distinct_count, distinct_count <= 1 AS is_constant
    FROM raw_requests""" for name in CAPTURE_COLUMNS)

REMAINING_NULLS = f"""
SELECT column_name, count(*) FILTER (is_null) AS null_count,
    {divide_half_even("100 * null_count", "count(*)", 2)} AS null_percent
FROM (SELECT COLUMNS(*) IS NULL FROM {cleaned_requests_sql("raw_requests")})
UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
GROUP BY column_name HAVING null_count > 0"""

VALUE_COUNTS = f"""
SELECT column_name, value, row_count, {divide_half_even("row_count", "filled_rows", 4)} AS share
FROM {_value_counts(CATEGORICAL_COLUMNS)}"""

HOSTS_AND_LABELS = f"SELECT DISTINCT column_name, value FROM {_unpivot_columns(['host', 'classification'])}"

DUPLICATE_ROWS = f"""
SELECT count(*) AS total_rows, count(DISTINCT row({", ".join(CAPTURE_COLUMNS)})) AS distinct_rows,
    total_rows - distinct_rows AS duplicate_rows,
    total_rows - count(DISTINCT request_id) AS redelivered_rows
FROM raw_requests"""

CLASS_BY_LABEL = """
SELECT class_text, count(*) FILTER (classification = 0) AS label_0,
    count(*) FILTER (classification = 1) AS label_1
FROM raw_requests WHERE class_text IS NOT NULL AND classification IN (0, 1) GROUP BY class_text"""

FIRST_VALUES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY request_id, delivered_at))::INT
        AS position,
    value
FROM {_unpivot_columns(["url", "content"])} WHERE value IS NOT NULL QUALIFY position <= 5"""

TOP_VALUES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INT AS position,
    value, row_count
FROM {_value_counts(HIGH_CARDINALITY_COLUMNS)} QUALIFY position <= 10"""

BODY_LENGTHS = f"""
SELECT count(*) AS total_rows, {class_counts("classification")}, max(size)::INT AS max_length,
    {divide_half_even("sum(size)", "count(*)", 2)} AS mean_length,
    count(*) FILTER (size = 0) AS zero_length_rows
FROM (SELECT classification, coalesce(length(content), 0) AS size FROM raw_requests)"""

DECLARED_LENGTHS = rf"""
SELECT CASE WHEN lenght IS NULL THEN 'absent'
        WHEN NOT regexp_full_match(declared, '-?[0-9]+(\.[0-9]+)?') THEN 'unreadable'
        WHEN try_cast(declared AS DOUBLE) < actual THEN 'too_small'
        WHEN try_cast(declared AS DOUBLE) = actual THEN 'equal'
        ELSE 'too_large' END AS status,
    count(*) AS row_count, {class_counts("classification")}
FROM (
    SELECT *, trim(regexp_replace(lenght, '^Content-Length:', ''), ' ') AS declared,
        coalesce(strlen(content), 0) AS actual
    FROM raw_requests)
GROUP BY status"""

LABEL_CONFLICTS = f"""
SELECT min(request_id) FILTER (classification = 0) AS normal_request_id,
    min(request_id) FILTER (classification = 1) AS attack_request_id,
    {class_counts("classification")}
FROM {LATEST_DELIVERIES} GROUP BY method, url, cookie, content
HAVING normal_rows > 0 AND attack_rows > 0"""
