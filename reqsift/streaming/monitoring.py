"""Streaming jobs that monitor site signatures, handling late, duplicate and corrected deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.functions.clock import utc_hour
from reqsift.operators import cleaning, metrics, sessions, site_signatures
from reqsift.sources.schemas import RAW_REQUESTS
from reqsift.sources.summaries import RunningSummary
from reqsift.sources.tables import read_table
from reqsift.sources.workspace import materialize
from reqsift.streaming.runner import TriggerConfig, StreamJob

_FLAG_COUNTS_SCHEMA = "flagged boolean, normal_rows bigint, attack_rows bigint"
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, host string, request_count bigint, flagged_count bigint, merge int"
_BLOCKLIST_SCHEMA = "cookie string, blocked_at timestamp, earliness bigint"


def _read_flagged_deliveries(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> DataFrame:
    raw_requests = job.source(data_dir, "raw_requests", RAW_REQUESTS)
    return site_signatures.with_flag(
        raw_requests, read_table(spark, data_dir, "site_signatures")
    )


def stream_hourly_alert_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``hourly_counts``: total and flagged distinct requests per site and hour.

    ``hourly_requests`` stores each hour's requests and their flags, sorted by hour. A micro-batch
    reads only the hours it affects, however old, and the counts are updated incrementally from
    the resulting changes. The streaming query itself is stateless.
    """
    job = StreamJob(spark, "hourly_alert_counts", output_dir, trigger_config)
    key_cols = ["hour_start", "host"]
    count_cols = ["request_count", "flagged_count"]
    requests = (
        _read_flagged_deliveries(spark, data_dir, job)
        .filter(F.isnotnull("captured_at"))
        .select(
            utc_hour("captured_at").alias("hour_start"),
            cleaning.site_name().alias("host"),
            "request_id",
            "flagged",
        )
    )
    requests_table = job.results.upsert_table(
        "hourly_requests", requests.schema, [*key_cols, "request_id"], version="flagged"
    )
    counts_table = job.results.upsert_table(
        "hourly_counts",
        StructType.fromDDL(_HOURLY_COUNTS_SCHEMA),
        key_cols,
        version="merge",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        requests_table.merge(batch_df)
        # More than one merge is pending if the last run stopped between these two steps.
        for merge_id in range(
            counts_table.last_merge() + 1, requests_table.last_merge() + 1
        ):
            changes = requests_table.changes(merge_id)
            deltas = changes.groupBy(key_cols).agg(
                F.count_if(F.isnull("replaced")), F.count_if("flagged")
            )
            existing = (
                counts_table.read(near=changes)
                .join(deltas, key_cols, "semi")
                .drop("merge")
            )
            totals = (
                existing.union(deltas)
                .groupBy(key_cols)
                .agg(*(F.sum(c).alias(c) for c in count_cols))
            )
            counts_table.merge(totals.withColumn("merge", F.lit(merge_id)))

    job.for_each_batch(requests, process_batch)
    return counts_table.read().select("host", "hour_start", *count_cols)


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Return a merge's class count deltas by ``flagged``: upserted rows minus replaced rows."""
    replaced = changes.filter(F.isnotnull("replaced")).select("replaced.*")
    replaced_counts = metrics.count_by_class(replaced, "flagged")
    retractions = replaced_counts.withColumns(
        {name: -F.col(name) for name in metrics.CLASS_COUNTS}
    )
    return metrics.count_by_class(changes, "flagged").union(retractions)


def stream_running_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the site signatures' confusion matrix, retracting counts when a label is corrected.

    ``outcomes`` stores the label and flag of each request's latest delivery. Counts are updated
    from each merge's changes, and the ``current_metrics`` report is refreshed every micro-batch.
    """
    job = StreamJob(spark, "running_confusion", output_dir, trigger_config)
    deliveries = _read_flagged_deliveries(spark, data_dir, job).select(
        "request_id", "delivered_at", F.col("classification").alias("label"), "flagged"
    )
    outcomes_table = job.results.upsert_table(
        "outcomes",
        deliveries.schema,
        ["request_id"],
        "delivered_at",
        recall=["label", "flagged"],
    )
    running_counts = RunningSummary(
        spark,
        job.results.path("outcome_tally"),
        lambda acc, delta: metrics.roll_up_counts(acc.union(delta), "flagged"),
    )

    def compute_metrics() -> DataFrame:
        counts = running_counts.current(StructType.fromDDL(_FLAG_COUNTS_SCHEMA))
        return metrics.with_rates(metrics.confusion_matrix(counts, F.col("flagged")))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        outcomes_table.merge(batch_df)
        # More than one merge is pending if the last run stopped between these two steps.
        for merge_id in range(
            running_counts.last_batch() + 1, outcomes_table.last_merge() + 1
        ):
            running_counts.add(
                merge_id, _compute_count_deltas(outcomes_table.changes(merge_id))
            )
        job.results.report("current_metrics", compute_metrics().first().asDict())

    job.for_each_batch(deliveries, process_batch)
    return compute_metrics()


def stream_session_blocklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    alerts: int = 5,
    minutes: int = 10,
) -> DataFrame:
    """Maintain ``blocklist``: when each session first reached ``alerts`` alerts within ``minutes``.

    ``session_alerts`` stores only alerts that can still affect the block time, and a micro-batch
    is compared only with those in adjacent time windows. A late alert can move a block earlier.
    """
    job = StreamJob(spark, "session_blocklist", output_dir, trigger_config)
    window = timedelta(minutes=minutes)
    key_cols = ["captured_at", "cookie", "request_id"]
    incoming_alerts = sessions.alerts(
        _read_flagged_deliveries(spark, data_dir, job)
    ).select(key_cols)
    alerts_table = job.results.upsert_table(
        "session_alerts", incoming_alerts.schema, key_cols, "captured_at"
    )
    blocklist_table = job.results.upsert_table(
        "blocklist",
        StructType.fromDDL(_BLOCKLIST_SCHEMA),
        ["cookie"],
        version="earliness",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        is_before_block = F.isnull("blocked_at") | (
            F.col("captured_at") < F.col("blocked_at")
        )
        new_alerts = sessions.trigger_candidate_alerts(batch_df, alerts, window)
        new_alerts = new_alerts.join(blocklist_table.read(), "cookie", "left")
        new_alerts = materialize(new_alerts.filter(is_before_block).select(key_cols))
        combined = new_alerts.union(
            sessions.alerts_in_adjacent_windows(alerts_table.read(), new_alerts, window)
        )
        block_times = sessions.first_trigger_times(
            sessions.trigger_candidate_alerts(combined, alerts, window), alerts, window
        )
        alerts_table.merge(new_alerts, rereadable=True)
        blocklist_table.merge(
            block_times.withColumn("earliness", -F.unix_micros("blocked_at"))
        )

    job.for_each_batch(incoming_alerts, process_batch)
    return blocklist_table.read().drop("earliness")
