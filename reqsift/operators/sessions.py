"""Session-level alert aggregation, using the cookie as the session key.

The key can be heavily skewed, for example by a scanning proxy's cookie. Requests are therefore
pre-aggregated per time bucket or per host before any sort within a session.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.clock import to_micros, time_bucket, utc_date
from reqsift.functions.numeric import total
from reqsift.functions.text import is_missing_header
from reqsift.operators import site_signatures
from reqsift.operators.deliveries import latest_deliveries
from reqsift.operators.profiling import SKETCH_BITS
from reqsift.operators.ranking import top_per_group
from reqsift.sources.tables import get_value_range
from reqsift.sources.workspace import materialize


def _is_alert() -> Column:
    return ~is_missing_header("cookie") & F.isnotnull("captured_at") & F.col("flagged")


def alerts(deliveries: DataFrame) -> DataFrame:
    """Return the ``flagged`` rows that have a session cookie and a capture time."""
    return deliveries.filter(_is_alert())


def latest_alerts(deliveries: DataFrame) -> DataFrame:
    """Return the cookie, capture time and host of requests whose latest delivery is an alert.

    Non-alert deliveries are shuffled without these columns, as they can only supersede an alert.
    """
    alert = F.when(_is_alert(), F.struct("cookie", "captured_at", "host"))
    latest = latest_deliveries(deliveries.withColumn("alert", alert), "alert")
    return latest.filter(F.isnotnull("alert")).select("alert.*")


def riskiest_sessions(raw: DataFrame, signatures: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` sessions by flagged request count, breaking ties by cookie.

    Ranking uses plain counts. Distinct hosts and categories are computed only for the top sessions.
    """
    deliveries = site_signatures.with_hits(raw, signatures)
    is_flagged = F.size("hits") > 0
    deliveries = deliveries.withColumn("host", F.when(is_flagged, F.lower("host")))
    requests = latest_deliveries(deliveries, "cookie", "host", "hits").filter(
        ~is_missing_header("cookie")
    )
    request_counts = materialize(requests.groupBy("cookie", "host", "hits").count())
    sessions = request_counts.groupBy("cookie").agg(
        total("count").alias("request_count"),
        total("count", is_flagged).alias("flagged_count"),
    )
    sort_keys = [F.desc("flagged_count"), "cookie"]
    top_sessions = (
        sessions.filter(F.col("flagged_count") > 0).orderBy(*sort_keys).limit(top_n)
    )
    top_sessions = top_sessions.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )
    return (
        request_counts.join(F.broadcast(top_sessions), "cookie")
        .withColumn("signature_id", F.explode("hits"))
        .join(signatures, "signature_id")
        .groupBy(top_sessions.columns)
        .agg(
            F.count_distinct("host").alias("attacked_hosts"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
    )


def group_into_bursts(session_alerts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each session's alerts into bursts separated by gaps longer than ``max_gap``.

    Alerts in one time bucket of that length always share a burst, so only per-bucket aggregates
    are sorted within a session. The sort scales with the time range, not the traffic volume.
    """
    bucket = time_bucket("captured_at", max_gap).alias("slot")
    host_buckets = materialize(
        session_alerts.groupBy("cookie", bucket, F.lower("host").alias("host")).agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            F.count("*").alias("flagged_count"),
        )
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    cookie_window = Window.partitionBy("cookie").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(cookie_window)
    )
    burst_ids = (
        host_buckets.groupBy("cookie", "slot")
        .agg(*time_bounds)
        .withColumn("after_pause", gap_micros > to_micros(max_gap))
        .select(
            "cookie",
            "slot",
            F.count_if("after_pause").over(cookie_window).alias("burst"),
        )
    )
    return (
        host_buckets.join(burst_ids, ["cookie", "slot"])
        .groupBy("cookie", "burst")
        .agg(
            *time_bounds,
            F.sum("flagged_count").alias("flagged_count"),
            F.count_distinct("host").alias("attacked_hosts"),
        )
        .drop("burst")
    )


def trigger_candidate_alerts(
    session_alerts: DataFrame, min_alerts: int, duration: timedelta
) -> DataFrame:
    """Deduplicate alerts and keep the first ``min_alerts`` per session and ``duration`` bucket.

    A session triggers on reaching ``min_alerts`` within ``duration``, so any later alerts in the
    same bucket cannot change its first trigger time.
    """
    distinct_alerts = session_alerts.select(
        "captured_at", "cookie", "request_id"
    ).distinct()
    group_keys = ["cookie", time_bucket("captured_at", duration)]
    return top_per_group(
        distinct_alerts, group_keys, ["captured_at", "request_id"], min_alerts
    ).drop("position")


def alerts_in_adjacent_windows(
    prior_alerts: DataFrame, new_alerts: DataFrame, duration: timedelta
) -> DataFrame:
    """Return prior alerts whose session has a new alert in the same or an adjacent time bucket."""
    event_time = F.col("captured_at")
    bucket = time_bucket("captured_at", duration)
    in_range = prior_alerts.filter(
        event_time.between(
            *get_value_range(new_alerts, event_time - duration, event_time + duration)
        )
    )
    affected_buckets = new_alerts.select(
        "cookie", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    adjacent_alerts = in_range.withColumn("slot", bucket).join(
        affected_buckets, ["cookie", "slot"], "semi"
    )
    return adjacent_alerts.select(prior_alerts.columns)


def first_trigger_times(
    candidates: DataFrame, min_alerts: int, duration: timedelta
) -> DataFrame:
    """Return the first time, if any, that each session has ``min_alerts`` within ``duration``."""
    event_micros = F.unix_micros("captured_at")
    elapsed = event_micros - F.lag(event_micros, min_alerts - 1).over(
        Window.partitionBy("cookie").orderBy(event_micros)
    )
    triggers = candidates.withColumn("elapsed", elapsed).filter(
        F.col("elapsed") <= to_micros(duration)
    )
    return triggers.groupBy("cookie").agg(F.min("captured_at").alias("blocked_at"))


def estimated_attackers(session_alerts: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct sessions with alerts per UTC date and over a rolling window of ``days``.

    One HyperLogLog sketch is built per date; the rolling estimate unions the daily sketches.
    """
    daily_sketches = session_alerts.groupBy(utc_date("captured_at").alias("day")).agg(
        F.hll_sketch_agg("cookie", SKETCH_BITS).alias("sketch")
    )
    day_offset = F.col("age")
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("day", day_offset).alias("capture_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_sessions"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_sessions"),
        )
        .filter(F.col("day_sessions").isNotNull())
    )
