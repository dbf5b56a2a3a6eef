"""Triage reports that aggregate attacks and detector errors by parameter, endpoint and site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.functions.clock import date_filter, utc_date
from reqsift.functions.text import or_empty, percent_decode
from reqsift.operators import cleaning, metrics, signatures
from reqsift.operators.deliveries import DELIVERY_KEY, latest_deliveries
from reqsift.operators.features import ATTACK_TOKENS, has_attack_tokens
from reqsift.operators.ranking import top_per_group


def attacked_parameters(requests: DataFrame) -> DataFrame:
    """Return counts for query and form parameters whose decoded values contain attack tokens."""
    payloads = requests.select(F.col("query_string").alias("query"), "body")
    key_value_pairs = (
        payloads.unpivot([], ["query", "body"], "source", "text")
        .select("source", F.explode(F.split("text", "&")).alias("piece"))
        .filter(F.col("piece").contains("="))
        .withColumn("piece", F.split("piece", "=", 2))
    )
    param = F.col("piece")[0]
    value = percent_decode(F.col("piece")[1])
    values = key_value_pairs.select(
        "source", param.alias("param"), value.alias("value")
    )
    flagged = values.withColumns(
        {name: has_attack_tokens("value", name) for name in ATTACK_TOKENS}
    )
    counts = flagged.groupBy("source", "param").agg(
        F.count("*").alias("value_count"),
        *[F.count_if(name).alias(f"{name}_count") for name in ATTACK_TOKENS],
    )
    return counts.filter(F.greatest(*[f"{name}_count" for name in ATTACK_TOKENS]) > 0)


def error_prone_endpoints(
    requests: DataFrame, top_n: int, version: int = 2
) -> DataFrame:
    """Return the ``top_n`` endpoints by false positives and the ``top_n`` by false negatives."""
    is_flagged = F.col("flagged")
    label = F.col("label")
    endpoints = (
        metrics.filter_labelled(requests)
        .withColumn("flagged", signatures.is_flagged(version))
        .groupBy(F.substring_index(or_empty("url_path"), "?", 1).alias("endpoint"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_flagged & (label == metrics.NORMAL)).alias("false_alarm"),
            F.count_if(~is_flagged & (label == metrics.ATTACK)).alias("missed_attack"),
        )
    )
    errors = endpoints.unpivot(
        ["endpoint", "request_count"],
        ["false_alarm", "missed_attack"],
        "kind",
        "error_count",
    ).filter(F.col("error_count") > 0)
    top_endpoints = top_per_group(
        errors, ["kind"], [F.desc("error_count"), "endpoint"], top_n
    )
    return top_endpoints.select(
        "kind", "position", "endpoint", "error_count", "request_count"
    )


def _classify_deliveries(raw: DataFrame, version: int) -> DataFrame:
    cleaned = cleaning.clean(raw, keep=(*DELIVERY_KEY, "captured_at", "host"))
    return cleaned.withColumns(
        {
            "host": cleaning.site_name(),
            "capture_date": utc_date("captured_at"),
            "flagged": signatures.is_flagged(version),
        }
    )


def daily_site_report(
    raw: DataFrame, dates: Sequence[str] = (), version: int = 2
) -> DataFrame:
    """Count requests, signature alerts and TP/FP/FN per host and UTC capture date.

    If ``dates`` is given, request text is read only for those dates. Other deliveries enter
    deduplication with just their id and delivery time, because a later delivery may have moved a
    request to another date.
    """
    if dates:
        in_dates = date_filter("captured_at", dates)
        other_deliveries = raw.filter(~in_dates | F.isnull("captured_at")).select(
            "request_id", "delivered_at"
        )
        classified = _classify_deliveries(raw.filter(in_dates), version)
        classified = classified.unionByName(other_deliveries, allowMissingColumns=True)
    else:
        classified = _classify_deliveries(raw, version)
    requests = latest_deliveries(classified, "host", "capture_date", "flagged", "label")
    is_flagged = F.col("flagged")
    label = F.col("label")
    return (
        requests.filter(F.col("capture_date").isNotNull())
        .groupBy("host", "capture_date")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_flagged & (label == metrics.ATTACK)).alias("tp"),
            F.count_if(is_flagged & (label == metrics.NORMAL)).alias("fp"),
            F.count_if(~is_flagged & (label == metrics.ATTACK)).alias("fn"),
        )
    )
