"""Site monitoring jobs: custom signatures, daily reports and malicious session analysis.

Unless noted otherwise, requests are deduplicated by keeping the latest delivery.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators import (
    calibration,
    campaigns,
    cleaning,
    sessions,
    site_signatures,
    triage,
)
from reqsift.operators.deliveries import DELIVERY_KEY, latest_deliveries
from reqsift.operators.features import feature_matrix
from reqsift.sources.requests import read_requests
from reqsift.sources.results import ResultFolder
from reqsift.sources.tables import read_table, read_tables


def _read_requests_and_signatures(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_requests", "site_signatures")


def site_signature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all site signature matches in request URLs and bodies."""
    return site_signatures.scan(*_read_requests_and_signatures(spark, data_dir))


def site_signature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site signature's detections and false positive impact before enabling it."""
    return site_signatures.backtest(*_read_requests_and_signatures(spark, data_dir))


def host_daily_detection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[str] = (),
) -> DataFrame:
    """Write traffic and version 2 detection metrics per site and day to ``daily_report``.

    The table is partitioned by date and fully overwritten by default. Pass ISO ``dates`` to
    overwrite only those partitions, even if they no longer have any requests. Returns the full
    stored table.
    """
    report = triage.daily_site_report(
        read_table(spark, data_dir, "raw_requests"), dates
    )
    results = ResultFolder(spark, output_dir)
    if dates:
        partition_dates = set(map(date.fromisoformat, dates))
        return results.replace_dates(
            "daily_report", report, "capture_date", partition_dates
        )
    rebalanced_df = report.hint("rebalance", "capture_date")
    return results.write_divided("daily_report", rebalanced_df, "capture_date")


def host_entropy_baselines(
    spark: SparkSession, data_dir: str, percentile: int = calibration.NORMAL_PERCENTILE
) -> DataFrame:
    """Derive each site's URL entropy threshold from its normal traffic and count exceedances."""
    passthrough_cols = (*DELIVERY_KEY, "host")
    cleaned_df = cleaning.clean(
        read_table(spark, data_dir, "raw_requests"), passthrough_cols
    )
    features_df = feature_matrix(
        cleaned_df.withColumn("host", cleaning.site_name()), ["url"], passthrough_cols
    )
    requests = latest_deliveries(features_df, "host", "url_entropy", "label")
    return calibration.entropy_baselines(requests, percentile)


def session_risk_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Rank sessions by site signature hits, with attacked host counts and attack categories."""
    return sessions.riskiest_sessions(
        *_read_requests_and_signatures(spark, data_dir), top_n
    )


def session_attack_bursts(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Group each session's alerts into incidents by inactivity gap, so a scan opens one ticket."""
    deliveries = site_signatures.with_flag(
        *_read_requests_and_signatures(spark, data_dir)
    )
    return sessions.group_into_bursts(
        sessions.latest_alerts(deliveries), timedelta(minutes=gap_minutes)
    )


def approx_attacking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of distinct sessions with a flagged delivery per day and trailing week."""
    deliveries = site_signatures.with_flag(
        *_read_requests_and_signatures(spark, data_dir)
    )
    return sessions.estimated_attackers(sessions.alerts(deliveries))


def attack_campaigns(
    spark: SparkSession,
    data_dir: str,
    min_payload_length: int = campaigns.MIN_PAYLOAD_LENGTH,
) -> DataFrame:
    """Cluster attacking sessions by shared payloads, which suggest a common attack tool."""
    return campaigns.find_campaigns(read_requests(spark, data_dir), min_payload_length)
