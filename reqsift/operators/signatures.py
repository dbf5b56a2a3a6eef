"""The built-in text signatures.

Version 1 searches the text of a request with six patterns. Version 2 adds ten more and also
searches the percent-decoded text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.functions.numeric import total
from reqsift.functions.search import decode_fully, matches_any, matching_ids
from reqsift.functions.text import or_empty, percent_decode
from reqsift.operators import metrics
from reqsift.sources.tables import create_literal_table


class Signature(NamedTuple):
    """A pattern matched anywhere in the text, introduced in version ``since``."""

    category: str
    since: int
    regex: str


# The built-in patterns. A pattern's number is its 1-based index in this list.
SIGNATURES = (
    Signature("SQL Injection", 1, r"%27|'|--|%23|#"),
    Signature("SQL Injection", 1, r"(?i)union\s+select"),
    Signature("SQL Injection", 1, r"(?i)or\s+1=1"),
    Signature(
        "SQL Injection",
        2,
        r"(?i)select\s+.*\s+from|insert\s+into|drop\s+table|update\s+.*\s+set|(exec|declare)[\s(]",
    ),
    Signature("XSS", 1, r"<script>"),
    Signature("XSS", 1, r"(?i)javascript:"),
    Signature("XSS", 1, r"<img.*onerror="),
    Signature("XSS", 2, r"(?i)<(svg|iframe|body|input)"),
    Signature("XSS", 2, r"(?i)(alert|prompt|confirm)\("),
    Signature("XSS", 2, r"(?i)\son[a-z]+="),
    Signature(
        "CRLF Injection", 2, r"(?i)(%0d|%0a|\r|\n)(set-cookie|content-length|location):"
    ),
    Signature("Parameter Tampering", 2, r"\.\*\?"),
    Signature("Parameter Tampering", 2, r"id=\d+[^0-9&]"),
    Signature("Path Traversal", 2, r"\.\./"),
    Signature("Path Traversal", 2, r"\.\.\\"),
    Signature("Path Traversal", 2, r"%2e%2e%2f"),
)
VERSIONS = (1, 2)


def patterns(version: int) -> dict[int, str]:
    """Return a version's regexes, keyed by pattern number."""
    if version not in VERSIONS:
        raise ValueError(
            f"Unknown signature version {version}; choose among {VERSIONS}"
        )
    return {
        pattern_no: sig.regex
        for pattern_no, sig in enumerate(SIGNATURES, 1)
        if sig.since <= version
    }


def request_text() -> Column:
    """Build the text that signatures search: path, '?', query string, a space and the body."""
    path, query, body = map(or_empty, ("url_path", "query_string", "body"))
    return F.concat(path, F.lit("?"), query, F.lit(" "), body)


def _decoded_if_escaped() -> Column:
    """Percent-decode the text, or return null if it has no '%' to avoid a redundant search."""
    text = request_text()
    return F.when(text.contains("%"), percent_decode(text))


def is_flagged(version: int) -> Column:
    """Return whether a signature version classifies the request as an attack."""
    text = request_text()
    regexes = patterns(version).values()
    if version == 1:
        return matches_any(text, regexes)
    return matches_any(text, regexes) | matches_any(_decoded_if_escaped(), regexes)


def verdict_columns() -> dict[str, Column]:
    """Build the columns ``v1`` and ``v2``: 1 if that version flags the request, else 0."""
    return {f"v{version}": is_flagged(version).cast("int") for version in VERSIONS}


def raw_matches(version: int = 2) -> Column:
    """Return the sorted numbers of a version's patterns that match the undecoded text."""
    return matching_ids(request_text(), patterns(version)).cast("array<int>")


def decoded_matches() -> Column:
    """Return the sorted numbers of the version 2 patterns that match the decoded text."""
    matches = matching_ids(_decoded_if_escaped(), patterns(2)).cast("array<int>")
    return F.when(request_text().contains("%"), matches).otherwise(raw_matches())


def hits(version: int) -> Column:
    """Return the sorted numbers of the patterns that raise an alert in the given version."""
    if version == 1:
        return raw_matches(version)
    return F.sort_array(F.array_union(raw_matches(version), decoded_matches()))


def category_of(pattern_no: Column) -> Column:
    """Look up the attack category for a pattern number."""
    return F.element_at(F.lit([sig.category for sig in SIGNATURES]), pattern_no)


def catalogue(spark: SparkSession) -> DataFrame:
    """Build the signature catalogue, with one row per version and pattern."""
    rows = [
        (v, pattern_no, SIGNATURES[pattern_no - 1].category)
        for v in VERSIONS
        for pattern_no in patterns(v)
    ]
    return create_literal_table(
        spark, rows, "version int, pattern_no int, category string"
    )


def confusion(requests: DataFrame, version: int) -> DataFrame:
    """Compute a version's confusion matrix over the labelled requests."""
    predictions = metrics.filter_labelled(requests).withColumn(
        "flagged", is_flagged(version)
    )
    return metrics.confusion_matrix(
        metrics.count_by_class(predictions, "flagged"), F.col("flagged")
    )


def alert_lists(requests: DataFrame, version: int) -> DataFrame:
    """Return ``alerts`` (one category per matching pattern) and ``predicted`` for every request."""
    alerts = requests.select("request_id", hits(version).alias("alerts"))
    alerts = alerts.withColumn("alerts", F.transform("alerts", category_of))
    return alerts.withColumn("predicted", (F.size("alerts") > 0).cast("int"))


def alerted_requests(requests: DataFrame, version: int) -> DataFrame:
    """Return the matching pattern count and distinct categories for each flagged request."""
    # A plain filter on the hits would be pushed down, and search the flagged texts a second time.
    non_empty_hits = F.explode(
        F.filter(F.array(hits(version)), lambda matches: F.size(matches) > 0)
    )
    alerted = requests.select("request_id", non_empty_hits.alias("alerts"))
    return alerted.withColumn("alerts", F.transform("alerts", category_of)).select(
        "request_id",
        F.size("alerts").alias("pattern_count"),
        F.array_distinct("alerts").alias("categories"),
    )


def _with_raw_and_decoded_matches(requests: DataFrame, *keep: str) -> DataFrame:
    return requests.select(
        *keep, raw_matches().alias("raw"), decoded_matches().alias("decoded")
    )


def _filter_v1_patterns(matches_column: str) -> Column:
    return F.array_intersect(matches_column, F.lit(list(patterns(1))))


def match_audit(requests: DataFrame) -> DataFrame:
    """Return one row per request and matching version 2 pattern, with raw and decoded flags."""
    pattern_no = F.col("pattern_no")
    matched = _with_raw_and_decoded_matches(requests, "request_id")
    return matched.withColumn(
        "pattern_no", F.explode(F.array_union("raw", "decoded"))
    ).select(
        "request_id",
        pattern_no,
        category_of(pattern_no).alias("category"),
        F.array_contains("raw", pattern_no).alias("on_raw"),
        F.array_contains("decoded", pattern_no).alias("on_decoded"),
    )


def category_totals(requests: DataFrame) -> DataFrame:
    """Count alerts and flagged requests per version and category in a single scan."""
    match_counts = (
        _with_raw_and_decoded_matches(requests).groupBy("raw", "decoded").count()
    )
    hits_by_version = F.create_map(
        F.lit(1), _filter_v1_patterns("raw"), F.lit(2), F.array_union("raw", "decoded")
    )
    alerts = (
        match_counts.select(
            "count", F.explode(hits_by_version).alias("version", "alerts")
        )
        .withColumn("alerts", F.transform("alerts", category_of))
        .withColumn("category", F.explode(F.array_distinct("alerts")))
    )
    category_hits = F.size(F.filter("alerts", lambda alert: alert == F.col("category")))
    keys = ["version", "category"]
    totals = alerts.groupBy(keys).agg(
        total(category_hits * F.col("count")).alias("alert_count"),
        total("count").alias("request_count"),
    )
    categories = catalogue(requests.sparkSession).select(keys).distinct()
    return metrics.fill_missing_counts(categories, totals, keys)


def pattern_report(requests: DataFrame, version: int = 2) -> DataFrame:
    """Count each pattern's normal and attack hits, both overall and as the only match."""
    class_counts = metrics.count_by_class(
        metrics.filter_labelled(requests).withColumn("hits", hits(version)), "hits"
    )
    is_sole_hit = F.size("hits") == 1
    hit_counts = (
        class_counts.withColumn("pattern_no", F.explode_outer("hits"))
        .groupBy("pattern_no")
        .agg(
            total("normal_rows").alias("normal_hits"),
            total("attack_rows").alias("attack_hits"),
            total("normal_rows", is_sole_hit).alias("sole_normal_hits"),
            total("attack_rows", is_sole_hit).alias("sole_attack_hits"),
        )
    )
    version_patterns = (
        catalogue(requests.sparkSession)
        .filter(F.col("version") == version)
        .drop("version")
    )
    return metrics.fill_missing_counts(version_patterns, hit_counts, ["pattern_no"])


def version_gains(requests: DataFrame) -> DataFrame:
    """Count requests by class and first detection stage: v1, new pattern, decoding or none."""
    outcome = (
        F.when(F.arrays_overlap("raw", F.lit(list(patterns(1)))), "v1")
        .when(F.size("raw") > 0, "new_pattern")
        .when(F.size("decoded") > 0, "decoding")
        .otherwise("unflagged")
    )
    matched = _with_raw_and_decoded_matches(metrics.filter_labelled(requests), "label")
    outcome_rows = zip(("v1", "new_pattern", "decoding", "unflagged"))
    outcomes = create_literal_table(
        requests.sparkSession, outcome_rows, "outcome string"
    )
    counts = metrics.count_by_class(matched, outcome.alias("outcome"))
    return metrics.fill_missing_counts(outcomes, counts, ["outcome"])


def decode_recursively(requests: DataFrame) -> DataFrame:
    """Return each request's fully decoded text and the depth at which version 2 first matches."""
    decoded = decode_fully(request_text(), patterns(2).values())
    return requests.select("request_id", decoded.alias("peeled")).select(
        "request_id", "peeled.*"
    )
