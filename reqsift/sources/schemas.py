"""Schemas of the tables shared between jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in column_types.items()]
    )


# Schema of a sensor capture record. The misspelled "lenght" matches the sensor output.
CAPTURE = _build_schema(
    class_text=StringType,
    method=StringType,
    user_agent=StringType,
    pragma=StringType,
    cache_control=StringType,
    accept=StringType,
    accept_encoding=StringType,
    accept_charset=StringType,
    language=StringType,
    host=StringType,
    cookie=StringType,
    content_type=StringType,
    connection=StringType,
    lenght=StringType,
    content=StringType,
    classification=IntegerType,
    url=StringType,
)
CAPTURE_COLUMNS = tuple(CAPTURE.names)

CLEANED = _build_schema(
    method=StringType,
    accept=StringType,
    cookie=StringType,
    content_type=StringType,
    connection=StringType,
    content_length=IntegerType,
    body=StringType,
    label=IntegerType,
    url_path=StringType,
    query_string=StringType,
)

CAPTURE_LINES = _build_schema(
    line_id=LongType, file_name=StringType, line_no=IntegerType, record=StringType
)
FILE_COUNTS = _build_schema(
    file_name=StringType,
    record_count=LongType,
    ok_count=LongType,
    rejected_count=LongType,
    attack_count=LongType,
)
RAW_REQUESTS = StructType(
    [
        *_build_schema(
            request_id=LongType, captured_at=TimestampType, delivered_at=TimestampType
        ),
        *CAPTURE,
    ]
)
ID_AND_TIMESTAMP_COLUMNS = ("request_id", "captured_at", "delivered_at")
PARSED_REQUESTS = StructType(
    [*_build_schema(request_id=LongType, captured_at=TimestampType), *CLEANED]
)
EXPORTED_REQUESTS = StructType([*_build_schema(request_id=LongType), *CLEANED])
FOREST_PREDICTIONS = _build_schema(
    request_id=LongType,
    label=IntegerType,
    attack_probability=DoubleType,
    predicted=IntegerType,
)

# Feature columns by group, in feature matrix order.
FEATURE_GROUPS = {
    "url": (
        "url_length",
        "url_path_depth",
        "url_num_dots",
        "url_num_special",
        "url_num_hyphens",
        "url_num_underscores",
        "url_num_percent",
        "url_num_equal",
        "url_num_ampersand",
        "url_entropy",
        "url_has_risky_ext",
        "url_has_double_encoding",
    ),
    "query": (
        "query_length",
        "query_num_params",
        "query_num_equals",
        "query_num_special",
        "query_num_percent",
        "query_entropy",
        "query_has_sqli",
        "query_has_xss",
        "query_has_traversal",
        "query_has_encoding",
        "query_is_empty",
    ),
    "body": (
        "body_length",
        "body_entropy",
        "body_num_params",
        "body_num_special",
        "body_num_percent",
        "body_num_quotes",
        "body_num_semicolons",
        "body_num_brackets",
        "body_has_sqli",
        "body_has_xss",
        "body_has_traversal",
        "body_has_encoding",
        "body_is_empty",
    ),
    "method": ("method_get", "method_post", "method_put", "method_suspicious"),
    "header": (
        "cookie_length",
        "cookie_has_sqli",
        "cookie_has_xss",
        "cookie_is_present",
        "content_type_is_form",
        "content_type_is_json",
        "content_type_is_none",
        "connection_is_close",
        "connection_keep_alive",
        "post_no_content_type",
        "get_with_body",
        "post_empty_body",
        "content_length_mismatch",
    ),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
VECTORS = _build_schema(
    request_id=LongType, **dict.fromkeys(FEATURES, DoubleType), label=IntegerType
)


def is_continuous(feature: str) -> bool:
    """Return whether a feature is a count or entropy value rather than a binary flag."""
    return "_num_" in feature or feature.endswith(("_length", "_depth", "_entropy"))
