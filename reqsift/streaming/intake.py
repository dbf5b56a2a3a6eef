"""Streaming jobs that ingest and clean incoming traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators import cleaning, ingest
from reqsift.operators.deliveries import DELIVERY_KEY
from reqsift.sources.schemas import CAPTURE_LINES, FILE_COUNTS, RAW_REQUESTS
from reqsift.sources.workspace import cached
from reqsift.streaming.runner import TriggerConfig, StreamJob


def stream_ingest_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse incoming uploads into ``captures`` and ``quarantine``; return record counts per file.

    Each micro-batch overwrites its own partition of every table, so replays are idempotent.
    Counts are computed from the rows as written.
    """
    job = StreamJob(spark, "ingest_captures", output_dir, trigger_config)
    lines = ingest.with_delivery_metadata(
        job.source(data_dir, "capture_lines", CAPTURE_LINES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted = job.results.write_batch(
                "captures", batch_id, ingest.accepted_records(batch_df)
            )
            quarantined = job.results.write_batch(
                "quarantine", batch_id, ingest.rejected_records(batch_df)
            )
            batch_counts = ingest.file_tallies(
                ingest.outcomes(batch_df, accepted, quarantined)
            )
            job.results.write_batch("file_tallies", batch_id, batch_counts)

    job.for_each_batch(ingest.with_status(lines), process_batch)
    file_counts = job.results.read("file_tallies", FILE_COUNTS)
    sum_exprs = [
        F.sum(name).alias(name) for name in file_counts.columns if name != "file_name"
    ]
    return file_counts.groupBy("file_name").agg(*sum_exprs)


def stream_clean_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean incoming deliveries and append each to ``cleaned_deliveries`` exactly once.

    Duplicates share a delivery time, so a micro-batch is deduplicated against only the stored rows
    in its own time range. This catches arbitrarily late duplicates without unbounded state.
    """
    job = StreamJob(spark, "clean_requests", output_dir, trigger_config)
    raw_requests = job.source(data_dir, "raw_requests", RAW_REQUESTS)
    cleaned = cleaning.clean(raw_requests, DELIVERY_KEY)
    key_cols = ["delivered_at", "request_id"]
    table = job.results.upsert_table(
        "cleaned_deliveries", cleaned.schema, key_cols, "delivered_at"
    )
    job.for_each_batch(cleaned, lambda batch_df, _: table.merge(batch_df))
    return table.read()
