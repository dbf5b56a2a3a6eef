"""Shared DuckDB SQL fragments used by the ``*_sql`` modules to define each job's expected output.

The SQL shares token lists and rule tables with the jobs but none of their logic. It is a reference
implementation for small datasets and favours readability over scalability.
"""

from collections.abc import Iterable, Sequence

from reqsift.functions.text import WHITE_SPACE
from reqsift.operators.features import (
    ATTACK_TOKENS,
    RISKY_EXTENSIONS,
    SUSPICIOUS_METHODS,
)
from reqsift.operators.rules import BUILT_IN_RULES
from reqsift.operators.signatures import SIGNATURES
from reqsift.sources.schemas import FEATURES


def quoted(value) -> str:
    """Format a Python string or number as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return f"'{value!r}'::DOUBLE" if isinstance(value, float) else str(value)


def listed(values: Iterable) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(quoted, values))


def values_table(rows: Iterable[Sequence], columns: str) -> str:
    """Build a ``VALUES`` subquery from the given rows."""
    tuples = ", ".join(f"({listed(row)})" for row in rows)
    return f"(SELECT * FROM (VALUES {tuples}) AS t({columns}))"


def stripped(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    whitespace = "".join(rf"\x{{{ord(char):x}}}" for char in WHITE_SPACE)
    return f"regexp_replace({text}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


# Regexes for percent-encoded UTF-8: valid sequences and the maximal subparts of invalid ones.
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_THREE_BYTE_START = (
    f"(?:%e0%[ab][0-9a-f]|%e[1-9a-cef]{_CONTINUATION_BYTE}|%ed%[89][0-9a-f])"
)
_FOUR_BYTE_START = f"(?:%f0%[9ab][0-9a-f]|%f[1-3]{_CONTINUATION_BYTE}|%f4%8[0-9a-f])"
_VALID_UTF8_SEQUENCE = (
    f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}"
    f"|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|%[0-9a-f][0-9a-f]"
)


def decoded(text: str) -> str:
    """Build an expression that percent-decodes the text once. Null becomes an empty string."""
    return f"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '(?i){_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}|[^%]+|%'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '(?i){_VALID_UTF8_SEQUENCE}') THEN try(url_decode(piece))
            WHEN piece LIKE '\\%_%' ESCAPE '\\' THEN chr(65533)
            ELSE piece END), ''), '')"""


def has_attack_tokens(text: str, family: str) -> str:
    """Build a predicate that tests whether the text contains a token from an attack family."""
    return f"regexp_matches({text}, {quoted(ATTACK_TOKENS[family])}, 'i')"


def _count(text: str, characters: str) -> str:
    return (
        f"(length({text}) - length(translate({text}, {quoted(characters)}, '')))::INT"
    )


def entropy(text: str) -> str:
    """Build an expression for the Shannon entropy of the text's code points, to 4 decimals."""
    return f"round(coalesce(list_entropy(string_split({text}, '')), 0), 4)"


def ratio(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def divide_half_even(numerator: str, denominator: str, decimals: int) -> str:
    """Build an expression that divides two integers with half-even rounding."""
    scale_factor = 10**decimals
    return f"round_even({scale_factor} * ({numerator}) / nullif({denominator}, 0), 0) / {scale_factor}"


def class_counts(label_col: str = "label") -> str:
    """Build the ``normal_rows`` and ``attack_rows`` aggregate expressions."""
    return (
        f"count(*) FILTER ({label_col} = 0) AS normal_rows, "
        f"count(*) FILTER ({label_col} = 1) AS attack_rows"
    )


# Confusion matrix counts and derived metrics. Both require ``label`` and ``alarm`` columns.
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND NOT alarm) AS tn, count(*) FILTER (label = 0 AND alarm) AS fp,
    count(*) FILTER (label = 1 AND NOT alarm) AS fn, count(*) FILTER (label = 1 AND alarm) AS tp"""
CLASSIFICATION_METRICS = f"""{CONFUSION_COUNTS},
    {ratio("tn + tp", "tn + fp + fn + tp")} AS accuracy,
    {ratio("tp", "tp + fp")} AS precision,
    {ratio("tp", "tp + fn")} AS recall,
    {ratio("2 * tp", "2 * tp + fp + fn")} AS f1,
    {ratio("fp", "fp + tn")} AS fpr,
    {ratio("fn", "fn + tp")} AS fnr"""


def class_report(predictions: str) -> str:
    """Build a classification report query over rows with ``label`` and ``alarm`` columns."""
    return f"""
WITH cells AS (SELECT {CONFUSION_COUNTS} FROM {predictions}), sides AS (
    SELECT 'normal' AS entry, tn AS hits, tn + fn AS claimed, tn + fp AS support FROM cells
    UNION ALL SELECT 'attack', tp, tp + fp, tp + fn FROM cells
), classes AS (
    SELECT *, {ratio("hits", "claimed")} AS p, {ratio("hits", "support")} AS r,
        {ratio("2 * hits", "claimed + support")} AS f
    FROM sides)
SELECT entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, {ratio("sum(hits)", "sum(support)")}, sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', {ratio("sum(p * support)", "sum(support)")},
    {ratio("sum(r * support)", "sum(support)")}, {ratio("sum(f * support)", "sum(support)")},
    sum(support)::BIGINT
FROM classes"""


LATEST_DELIVERIES = """(
    SELECT * FROM raw_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY delivered_at DESC) = 1)"""

HAS_SESSION = "cookie NOT IN ('', 'none', 'MISSING')"
FEATURE_NAMES = values_table(enumerate(FEATURES, 1), "position, feature")


def cleaned_requests_sql(
    raw_requests: str, passthrough_cols: str = "request_id"
) -> str:
    """Build a subquery that selects ``passthrough_cols`` and the ten cleaned columns."""
    cleaned_url = stripped(
        r"regexp_replace(url, '[\t-\r\x85\pZ]+HTTP/\p{Nd}\.\p{Nd}\n?$', '')"
    )
    return f"""(
    SELECT {passthrough_cols}, {stripped("upper(method)")} AS method,
        coalesce(accept, 'unknown') AS accept, coalesce(cookie, 'none') AS cookie,
        coalesce(content_type, 'none') AS content_type, connection,
        length(coalesce(content, ''))::INT AS content_length, coalesce(content, '') AS body,
        classification AS label,
        regexp_replace(address, 'https?://[^/]+', '', 'g') AS url_path,
        split_part(coalesce(address, ''), '?', 2) AS query_string
    FROM (SELECT *, {cleaned_url} AS address FROM {raw_requests}))"""


def feature_matrix(requests: str, passthrough_cols: str = "request_id") -> str:
    """Build a subquery that selects ``passthrough_cols``, the 53 features and the label."""
    special_chars = "<>'\";(){}"
    body_special_chars = '<>";(){}'
    quote_chars = "'\""
    return f"""(
    SELECT {passthrough_cols},
        length(u)::INT AS url_length, {_count("u", "/")} AS url_path_depth,
        {_count("u", ".")} AS url_num_dots, {_count("u", special_chars)} AS url_num_special,
        {_count("u", "-")} AS url_num_hyphens, {_count("u", "_")} AS url_num_underscores,
        {_count("u", "%")} AS url_num_percent, {_count("u", "=")} AS url_num_equal,
        {_count("u", "&")} AS url_num_ampersand, {entropy("u")} AS url_entropy,
        regexp_matches(u, '\\.({RISKY_EXTENSIONS})\\n?$', 'i')::INT AS url_has_risky_ext,
        contains(u, '%25')::INT AS url_has_double_encoding,

        length(q)::INT AS query_length, if(q = '', 0, {_count("q", "&")} + 1) AS query_num_params,
        {_count("q", "=")} AS query_num_equals, {_count("dq", special_chars)} AS query_num_special,
        {_count("q", "%")} AS query_num_percent, {entropy("q")} AS query_entropy,
        {has_attack_tokens("dq", "sqli")}::INT AS query_has_sqli,
        {has_attack_tokens("dq", "xss")}::INT AS query_has_xss,
        {has_attack_tokens("dq", "traversal")}::INT AS query_has_traversal,
        regexp_matches(q, '%[0-9a-fA-F]{{2}}')::INT AS query_has_encoding,
        (q = '')::INT AS query_is_empty,

        length(b)::INT AS body_length, {entropy("b")} AS body_entropy,
        if(b = '', 0, {_count("b", "&")} + 1) AS body_num_params,
        {_count("db", body_special_chars)} AS body_num_special, {_count("b", "%")} AS body_num_percent,
        {_count("b", quote_chars)} AS body_num_quotes, {_count("b", ";")} AS body_num_semicolons,
        {_count("b", "()")} AS body_num_brackets,
        {has_attack_tokens("db", "sqli")}::INT AS body_has_sqli,
        {has_attack_tokens("db", "xss")}::INT AS body_has_xss,
        {has_attack_tokens("db", "traversal")}::INT AS body_has_traversal,
        regexp_matches(b, '%[0-9a-fA-F]{{2}}')::INT AS body_has_encoding,
        (b = '')::INT AS body_is_empty,

        (verb = 'GET')::INT AS method_get, (verb = 'POST')::INT AS method_post,
        (verb = 'PUT')::INT AS method_put,
        (verb IN ({listed(SUSPICIOUS_METHODS)}))::INT AS method_suspicious,

        length(c)::INT AS cookie_length, {has_attack_tokens("c", "sqli")}::INT AS cookie_has_sqli,
        {has_attack_tokens("c", "xss")}::INT AS cookie_has_xss,
        (c NOT IN ('', 'none', 'MISSING'))::INT AS cookie_is_present,
        (kind ILIKE '%form%')::INT AS content_type_is_form,
        (kind ILIKE '%json%')::INT AS content_type_is_json,
        (kind IN ('', 'none', 'MISSING'))::INT AS content_type_is_none,
        (link ILIKE '%close%')::INT AS connection_is_close,
        (link ILIKE '%keep-alive%')::INT AS connection_keep_alive,
        (m = 'POST' AND kind IN ('', 'none', 'MISSING'))::INT AS post_no_content_type,
        (m = 'GET' AND has_body)::INT AS get_with_body,
        (m = 'POST' AND NOT has_body)::INT AS post_empty_body,
        (coalesce(content_length, 0) = 0 AND has_body)::INT AS content_length_mismatch,
        label
    FROM (
        SELECT *, coalesce(url_path, '') AS u, coalesce(query_string, '') AS q,
            coalesce(body, '') AS b, coalesce(cookie, '') AS c, coalesce(method, '') AS m,
            coalesce(content_type, '') AS kind, coalesce(connection, '') AS link,
            coalesce({stripped("upper(method)")}, 'UNKNOWN') AS verb,
            {stripped("coalesce(body, '')")} <> '' AS has_body,
            {decoded("query_string")} AS dq, {decoded("body")} AS db
        FROM {requests}))"""


def scaled_features_sql(matrix: str) -> str:
    """Build a subquery that standardises a feature matrix using ``saved_scaler``."""
    columns = ", ".join(
        f"({f} - means['{f}']) / scales['{f}'] AS {f}" for f in FEATURES
    )
    return f"""(
    SELECT request_id, {columns}, label FROM {matrix}, (
        SELECT map(list(feature), list(mean)) AS means, map(list(feature), list(scale)) AS scales
        FROM saved_scaler))"""


def unpivot_features_sql(matrix: str) -> str:
    """Build a subquery that unpivots to ``feature``/``value`` rows, dropping nulls and NaNs."""
    double_casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)
    return f"""(
    SELECT * FROM (SELECT * REPLACE ({double_casts}) FROM {matrix})
    UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})) WHERE NOT isnan(value))"""


ENGINE_RULES = values_table(
    [
        (
            index,
            r.rule_id,
            r.feature,
            r.threshold,
            r.severity,
            r.weight,
            r.category,
            r.message,
        )
        for index, r in enumerate(BUILT_IN_RULES)
    ],
    "place, rule_id, feature, threshold, severity, weight, category, message",
)


def rule_hits_sql(vectors: str, rules: str = ENGINE_RULES) -> str:
    """Build a subquery with one row per request and triggered rule."""
    return f"""(
    SELECT * FROM {unpivot_features_sql(vectors)} JOIN {rules} USING (feature) WHERE value > threshold)"""


def verdicts(vectors: str, rules: str = ENGINE_RULES) -> str:
    """Build a subquery with each request's label and verdict under the given rules."""
    return f"""(
    WITH vectors AS MATERIALIZED (FROM {vectors}), categories AS (
        SELECT request_id, category, min(place) AS place, sum(weight) AS points, count(*) AS rules
        FROM {rule_hits_sql("vectors", rules)} GROUP BY request_id, category)
    SELECT request_id, label, (coalesce(sum(points), 0) >= 5)::INT AS predicted,
        coalesce(sum(points), 0)::INT AS score, coalesce(sum(rules), 0)::INT AS rules_fired,
        coalesce(string_agg(category, ', ' ORDER BY place), 'clean') AS attack_types
    FROM vectors LEFT JOIN categories USING (request_id) GROUP BY request_id, label)"""


def _with_unicode_classes(regex: str) -> str:
    whitespace = r"\t-\r\x85\pZ"
    regex = regex.replace(r"[\s", f"[{whitespace}").replace(r"\s", f"[{whitespace}]")
    return regex.replace(r"\d", r"\p{Nd}")


PATTERNS = values_table(
    [
        (pattern_no, sig.category, sig.since)
        for pattern_no, sig in enumerate(SIGNATURES, 1)
    ],
    "pattern_no, category, since",
)
REQUEST_TEXT = "concat(url_path, '?', query_string, ' ', body)"


def pattern_match_array_sql(text: str) -> str:
    """Build a list expression with one boolean per built-in pattern, true if the text matches."""
    regexes = (_with_unicode_classes(sig.regex) for sig in SIGNATURES)
    predicates = (f"regexp_matches({text}, {quoted(regex)})" for regex in regexes)
    return f"[{', '.join(predicates)}]"


def pattern_matches_sql(requests: str) -> str:
    """Build a subquery with one row per request and built-in pattern, including non-matches."""
    return f"""(
    SELECT *, raw_tests[pattern_no] AS on_raw, decoded_tests[pattern_no] AS on_decoded,
        on_raw AND since = 1 AS hit_v1, on_raw OR on_decoded AS hit_v2
    FROM (
        SELECT request_id, label, {pattern_match_array_sql("text")} AS raw_tests,
            {pattern_match_array_sql("plain")} AS decoded_tests
        FROM (SELECT *, {REQUEST_TEXT} AS text, {decoded(REQUEST_TEXT)} AS plain FROM {requests})
    ), {PATTERNS})"""


def signature_flags_sql(requests: str) -> str:
    """Build a subquery with each request's label and its version 1 and 2 signature flags."""
    return f"""(
    SELECT request_id, label, bool_or(hit_v1) AS v1, bool_or(hit_v2) AS v2
    FROM {pattern_matches_sql(requests)} GROUP BY ALL)"""


def site_signature_flags_sql(raw_requests: str) -> str:
    """Build a subquery that adds a ``flagged`` column, true if any site signature matches."""
    return f"""(
    SELECT *, coalesce(regexp_matches(url, any_regex) OR regexp_matches(content, any_regex), false)
        AS flagged
    FROM {raw_requests},
        (SELECT string_agg('(?:' || regex || ')', '|') AS any_regex FROM site_signatures))"""
