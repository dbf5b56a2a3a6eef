"""Jobs that ingest, clean, export and upsert captured HTTP requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reqsift.functions.clock import period_filters
from reqsift.operators import cleaning, metrics, profiling
from reqsift.operators.deliveries import DELIVERY_KEY
from reqsift.plans import stages
from reqsift.sources import csv_files
from reqsift.sources.requests import read_requests
from reqsift.sources.results import ResultFolder
from reqsift.sources.schemas import (
    CAPTURE_COLUMNS,
    EXPORTED_REQUESTS,
    ID_AND_TIMESTAMP_COLUMNS,
)
from reqsift.sources.tables import read_table

# Default cutoff dates that incremental jobs use to split a backlog into batches.
LOAD_BOUNDARIES = ("2025-03-08", "2025-03-13")


def ingest_capture_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate uploaded CSV records, isolating malformed records from valid ones.

    All lines are written to ``checked_lines`` in a single pass, partitioned by status. The
    ``status=ok`` partition is a typed table of raw requests that downstream jobs read from
    ``output_dir``. Rejected records are copied to ``quarantine``. Returns every line with its
    status and parsed fields.
    """
    lines = read_table(spark, data_dir, "capture_lines")
    checked_lines = stages.store_checked_lines(ResultFolder(spark, output_dir), lines)
    return checked_lines.select("line_id", "status", *CAPTURE_COLUMNS)


def clean_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declared_length: bool = False,
) -> DataFrame:
    """Write ``cleaned_requests`` in the schema used for feature extraction and detection.

    The ``cleaning`` report contains row counts per label and remaining null counts. With
    ``declared_length``, the table stores the client-declared body size instead of the actual size.
    Each delivery's timestamps are retained so downstream jobs can select the latest per request.
    """
    raw = read_table(spark, data_dir, "raw_requests")
    results = ResultFolder(spark, output_dir)
    cleaned = stages.store_cleaned_requests(
        results, raw, ID_AND_TIMESTAMP_COLUMNS, declared_length
    )
    return cleaned.select(EXPORTED_REQUESTS.names)


def clean_requests_lowercased(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``normalised_requests``, retaining all headers and lowercasing all text.

    The ``normalising`` report contains remaining null counts and the number of duplicate rows
    after normalisation, ignoring request ids.
    """
    results = ResultFolder(spark, output_dir)
    normalised = cleaning.normalise(read_table(spark, data_dir, "raw_requests"))
    content_columns = [name for name in normalised.columns if name != "request_id"]
    aggs = [
        *metrics.row_counts(),
        profiling.null_counts(content_columns).alias("remaining_nulls"),
    ]
    stored, stats = results.write_counting("normalised_requests", normalised, aggs)
    distinct_rows = (
        stored.select(profiling.row_digest(content_columns)).distinct().count()
    )
    results.report(
        "normalising", stats | {"repeated_rows": stats["row_count"] - distinct_rows}
    )
    return stored


def export_requests_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export requests to the ``requests.csv`` directory for other tools and read them back.

    The round trip is lossless, except that CSV does not distinguish empty strings from nulls.
    """
    path = ResultFolder(spark, output_dir).path("requests.csv")
    requests = read_requests(spark, data_dir)
    csv_files.write_csv(requests.select(EXPORTED_REQUESTS.names), path, "overwrite")
    return csv_files.read_csv(spark, path, EXPORTED_REQUESTS)


def upsert_cleaned_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert cleaned requests into ``current_requests``, keeping the latest delivery per request.

    The input is split into batches by delivery time at ``boundaries``. The merge is idempotent
    and independent of batch order, including across runs with the same ``output_dir``.
    """
    raw = read_table(spark, data_dir, "raw_requests")
    cleaned = cleaning.clean(raw, DELIVERY_KEY)
    results = ResultFolder(spark, output_dir)
    table = results.upsert_table(
        "current_requests", cleaned.schema, ["request_id"], "delivered_at"
    )
    for batch_filter in period_filters("delivered_at", boundaries):
        table.merge(cleaned.filter(batch_filter), rereadable=True)
    return table.read()
