"""Match raw deliveries against a table of signatures maintained by site owners.

The patterns are compiled into the scan to avoid a cross join with the requests. They are loaded
and applied one page at a time, so any number of patterns is supported.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import ratio, total
from reqsift.functions.search import ASCII, matches_any, matching_ids, validate_patterns
from reqsift.operators import metrics
from reqsift.operators.deliveries import latest_deliveries
from reqsift.sources.tables import pages
from reqsift.sources.workspace import materialize

PAGE_SIZE = 1_000
SEARCH_COLUMNS = ("url", "content")


def _apply_signature_pages(
    deliveries: DataFrame,
    signatures: DataFrame,
    build_columns: Callable[[dict[int, str]], dict[str, Column]],
    page_size: int,
) -> DataFrame:
    regexes = signatures.select("signature_id", "regex")
    for page_index, page in enumerate(pages(regexes, "signature_id", page_size)):
        validate_patterns(dict(page), "The pattern of signature_id")
        if page_index and not deliveries.isStreaming:
            deliveries = materialize(deliveries)
        deliveries = deliveries.withColumns(build_columns(dict(page)))
    return deliveries


def with_flag(
    raw: DataFrame, signatures: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``flagged``: whether any signature matches the undecoded URL or body."""

    def build_columns(regexes: dict[int, str]) -> dict[str, Column]:
        in_url, in_content = (
            matches_any(column, regexes.values(), ASCII) for column in SEARCH_COLUMNS
        )
        return {"flagged": F.col("flagged") | in_url | in_content}

    return _apply_signature_pages(
        raw.withColumn("flagged", F.lit(False)), signatures, build_columns, page_size
    )


def with_hits(
    raw: DataFrame, signatures: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add the ids of the matching signatures as ``url_hits``, ``content_hits`` and ``hits``."""

    def build_columns(regexes: dict[int, str]) -> dict[str, Column]:
        return {
            f"{column}_hits": F.concat(
                f"{column}_hits", matching_ids(column, regexes, ASCII)
            )
            for column in SEARCH_COLUMNS
        }

    no_hits = F.array().cast("array<long>")
    initialized = raw.withColumns(
        {f"{column}_hits": no_hits for column in SEARCH_COLUMNS}
    )
    scanned = _apply_signature_pages(initialized, signatures, build_columns, page_size)
    return scanned.withColumn("hits", F.array_union("url_hits", "content_hits"))


def scan(raw: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per request and matching signature, using the request's latest delivery."""
    requests = latest_deliveries(with_hits(raw, signatures), "url_hits", "content_hits")
    hits = F.array_union("url_hits", "content_hits")
    matches = requests.withColumn("signature_id", F.explode(hits))
    signature_id = F.col("signature_id")
    return matches.join(signatures, "signature_id").select(
        "request_id",
        signature_id,
        "category",
        F.array_contains("url_hits", signature_id).alias("in_url"),
        F.array_contains("content_hits", signature_id).alias("in_content"),
    )


def backtest(raw: DataFrame, signatures: DataFrame) -> DataFrame:
    """Compute each signature's hits, precision, recall and number of hosts with false positives."""
    requests = latest_deliveries(
        with_hits(raw, signatures), "host", "classification", "hits"
    )
    is_false_positive = (F.col("classification") == metrics.NORMAL) & (
        F.size("hits") > 0
    )
    false_positive_host = F.when(is_false_positive, F.lower("host")).alias(
        "harmed_host"
    )
    class_counts = materialize(
        metrics.count_by_class(
            requests, "hits", false_positive_host, label="classification"
        )
    )
    total_attacks = class_counts.agg(total("attack_rows")).scalar()
    hit_counts = (
        class_counts.withColumn("signature_id", F.explode("hits"))
        .groupBy("signature_id")
        .agg(
            total("normal_rows").alias("normal_hits"),
            total("attack_rows").alias("attack_hits"),
            F.count_distinct("harmed_host").alias("harmed_hosts"),
        )
    )
    normal_hits = F.col("normal_hits")
    attack_hits = F.col("attack_hits")
    return metrics.fill_missing_counts(signatures, hit_counts, ["signature_id"]).select(
        "signature_id",
        normal_hits,
        attack_hits,
        ratio(attack_hits, attack_hits + normal_hits).alias("precision"),
        ratio(attack_hits, total_attacks).alias("recall"),
        "harmed_hosts",
    )
