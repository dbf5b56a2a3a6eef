"""DuckDB reference queries for the capture jobs."""

from reqsift.plans.shared_sql import LATEST_DELIVERIES, cleaned_requests_sql, stripped
from reqsift.sources.schemas import CAPTURE

_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', fields[{index}], NULL)::{field.dataType.simpleString()} AS {field.name}"
    for index, field in enumerate(CAPTURE, 1)
)

INGESTED_LINES = f"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record, ',({_FIELD})', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM capture_lines)
SELECT line_id,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN coalesce(record, '') = '' THEN 'blank'
        WHEN len(fields) <> 17 OR NOT regexp_full_match(record, '{_FIELD}(,{_FIELD})*')
            THEN 'bad_shape'
        WHEN fields[16] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'ok' END AS status,
    {_TYPED_FIELDS}
FROM split"""

CLEANED_REQUESTS = f"SELECT * FROM {cleaned_requests_sql('raw_requests')}"


def _lowercase_columns(*columns: str) -> str:
    return ", ".join(f"{stripped(f'lower({name})')} AS {name}" for name in columns)


NORMALISED_REQUESTS = rf"""
SELECT request_id, {_lowercase_columns("method", "user_agent", "pragma", "cache_control", "accept")},
    {_lowercase_columns("accept_encoding", "accept_charset", "language", "host", "cookie")},
    {_lowercase_columns("content_type", "connection")},
    if(regexp_full_match(lenght, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
        try_cast(lenght AS DOUBLE), 0) AS content_length,
    {_lowercase_columns("content")}, classification AS label, {_lowercase_columns("url")}
FROM (
    SELECT * REPLACE (coalesce(accept, 'unknown') AS accept,
        coalesce(content_type, 'none') AS content_type, coalesce(content, '') AS content)
    FROM raw_requests)"""

EXPORTED_REQUESTS = """
SELECT request_id, nullif(method, '') AS method, nullif(accept, '') AS accept,
    nullif(cookie, '') AS cookie, nullif(content_type, '') AS content_type,
    nullif(connection, '') AS connection, content_length, nullif(body, '') AS body, label,
    nullif(url_path, '') AS url_path, nullif(query_string, '') AS query_string
FROM parsed_requests"""

CURRENT_REQUESTS = f"SELECT * FROM {cleaned_requests_sql(LATEST_DELIVERIES, 'request_id, delivered_at')}"
