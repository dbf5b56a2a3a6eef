"""Extract the 53 numeric features of a request. All are row-level, with no shuffle or join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.search import matches_any, whole_word
from reqsift.functions.text import (
    count_characters,
    entropy,
    has_percent_escape,
    is_missing_header,
    is_blank,
    or_empty,
    percent_decode,
    strip,
)
from reqsift.sources.schemas import FEATURE_GROUPS

# Case-insensitive patterns that set each attack flag. The SQL pattern is intentionally broad.
ATTACK_TOKENS = {
    "sqli": "'|--|;|"
    + whole_word("or|and|union|select|drop|insert|delete|exec|sleep|waitfor|1=1|1=2"),
    "xss": r"<script|javascript:|onerror=|onload=|alert\(|document\.cookie|<iframe|eval\(|<img",
    "traversal": r"\.\./|\.\.\\|%2e%2e|/etc/passwd|/etc/shadow|cmd\.exe",
}
# File extensions of server-side scripts and executables.
RISKY_EXTENSIONS = "php|asp|aspx|jsp|cgi|exe|sh|bat|cmd|pl|py"
# HTTP methods that ordinary browsing does not use. A missing method counts as UNKNOWN.
SUSPICIOUS_METHODS = ("DELETE", "TRACE", "CONNECT", "UNKNOWN")
# Punctuation used in markup and code. Body features count single quotes separately.
SPECIAL_CHARACTERS = "<>'\";(){}"
SPECIAL_BODY_CHARACTERS = '<>";(){}'


def _flag_columns(**conditions: Column) -> dict[str, Column]:
    return {name: condition.cast("int") for name, condition in conditions.items()}


def _character_counts(text: Column, **char_sets: str) -> dict[str, Column]:
    return {name: count_characters(text, chars) for name, chars in char_sets.items()}


def has_attack_tokens(text: Column | str, attack_type: str) -> Column:
    """Check whether the text matches the ``ATTACK_TOKENS`` pattern for ``attack_type``."""
    return matches_any(text, [f"(?i){ATTACK_TOKENS[attack_type]}"])


def _url_features() -> dict[str, Column]:
    url = or_empty("url_path")
    counts = _character_counts(
        url,
        url_path_depth="/",
        url_num_dots=".",
        url_num_special=SPECIAL_CHARACTERS,
        url_num_hyphens="-",
        url_num_underscores="_",
        url_num_percent="%",
        url_num_equal="=",
        url_num_ampersand="&",
    )
    flags = _flag_columns(
        url_has_risky_ext=url.rlike(rf"(?idu)\.({RISKY_EXTENSIONS})$"),
        url_has_double_encoding=url.contains("%25"),
    )
    return {"url_length": F.length(url), "url_entropy": entropy(url), **counts, **flags}


def _payload_features(
    prefix: str, text: Column, special_chars: str
) -> dict[str, Column]:
    """Build the features common to queries and bodies. Attack tokens are matched after decoding."""
    decoded = F.col(f"{prefix}_decoded")
    features = {
        "length": F.length(text),
        "entropy": entropy(text),
        "num_params": F.when(text == "", 0).otherwise(count_characters(text, "&") + 1),
        "num_percent": count_characters(text, "%"),
        "num_special": count_characters(decoded, special_chars),
        **_flag_columns(has_encoding=has_percent_escape(text), is_empty=text == ""),
        **_flag_columns(
            **{
                f"has_{kind}": has_attack_tokens(decoded, kind)
                for kind in ATTACK_TOKENS
            }
        ),
    }
    return {f"{prefix}_{name}": feature for name, feature in features.items()}


def _query_features() -> dict[str, Column]:
    query = or_empty("query_string")
    common_features = _payload_features("query", query, SPECIAL_CHARACTERS)
    return common_features | _character_counts(query, query_num_equals="=")


def _body_features() -> dict[str, Column]:
    body = or_empty("body")
    common_features = _payload_features("body", body, SPECIAL_BODY_CHARACTERS)
    body_counts = _character_counts(
        body, body_num_quotes="'\"", body_num_semicolons=";", body_num_brackets="()"
    )
    return common_features | body_counts


def _method_features() -> dict[str, Column]:
    method = F.coalesce(strip(F.upper("method")), F.lit("UNKNOWN"))
    return _flag_columns(
        method_get=method == "GET",
        method_post=method == "POST",
        method_put=method == "PUT",
        method_suspicious=method.isin(*SUSPICIOUS_METHODS),
    )


def _header_features() -> dict[str, Column]:
    cookie = or_empty("cookie")
    content_type = F.lower(or_empty("content_type"))
    connection = F.lower(or_empty("connection"))
    # The consistency checks use the method as it was logged, without normalising it.
    is_get = F.col("method").eqNullSafe("GET")
    is_post = F.col("method").eqNullSafe("POST")
    missing_content_type = is_missing_header("content_type")
    has_body = ~is_blank("body")
    return {"cookie_length": F.length(cookie)} | _flag_columns(
        cookie_has_sqli=has_attack_tokens(cookie, "sqli"),
        cookie_has_xss=has_attack_tokens(cookie, "xss"),
        cookie_is_present=~is_missing_header(cookie),
        content_type_is_form=content_type.contains("form"),
        content_type_is_json=content_type.contains("json"),
        content_type_is_none=missing_content_type,
        connection_is_close=connection.contains("close"),
        connection_keep_alive=connection.contains("keep-alive"),
        post_no_content_type=is_post & missing_content_type,
        get_with_body=is_get & has_body,
        post_empty_body=is_post & ~has_body,
        content_length_mismatch=(F.coalesce("content_length", F.lit(0)) == 0)
        & has_body,
    )


_FEATURE_BUILDERS = {
    "url": _url_features,
    "query": _query_features,
    "body": _body_features,
    "method": _method_features,
    "header": _header_features,
}


def with_decoded_payloads(requests: DataFrame) -> DataFrame:
    """Add ``query_decoded`` and ``body_decoded`` by percent-decoding each payload once."""
    return requests.withColumns(
        {
            "query_decoded": percent_decode(or_empty("query_string")),
            "body_decoded": percent_decode(or_empty("body")),
        }
    )


def feature_matrix(
    requests: DataFrame,
    groups: Sequence[str] = tuple(FEATURE_GROUPS),
    before: Sequence[str] = ("request_id",),
    after: Sequence[str] = ("label",),
) -> DataFrame:
    """Compute the features in ``groups``, placed between the ``before`` and ``after`` columns."""
    features = []
    for group in groups:
        definitions = _FEATURE_BUILDERS[group]()
        features += [definitions[name].alias(name) for name in FEATURE_GROUPS[group]]
    return with_decoded_payloads(requests).select(*before, *features, *after)
