"""Jobs that profile a raw capture. Redelivered requests are not deduplicated unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators import cleaning, metrics, profiling
from reqsift.operators.deliveries import DELIVERY_KEY
from reqsift.sources.schemas import CAPTURE_COLUMNS
from reqsift.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    "method",
    "class_text",
    "classification",
    "content_type",
    "connection",
)
HIGH_CARDINALITY_COLUMNS = ("url", "content", "cookie", "host", "user_agent", "lenght")
REQUEST_CONTENT_COLUMNS = ("method", "url", "cookie", "content")


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_requests")


def profile_raw_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per capture column to find incomplete or constant columns."""
    return profiling.column_profile(
        _read_raw_requests(spark, data_dir), CAPTURE_COLUMNS
    )


def nulls_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after cleaning. The result is empty if no nulls remain."""
    return profiling.missing_values(cleaning.clean(_read_raw_requests(spark, data_dir)))


def raw_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return value counts for ``columns``, by default the method, class and main header columns."""
    return profiling.value_counts(_read_raw_requests(spark, data_dir), columns)


def distinct_hosts_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct raw hosts and labels to catch unexpected values before cleaning."""
    return profiling.distinct_values(
        _read_raw_requests(spark, data_dir), ("host", "classification")
    )


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by content and, separately, by request id."""
    return profiling.duplicate_rows(
        _read_raw_requests(spark, data_dir), CAPTURE_COLUMNS, "request_id"
    )


def class_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the text class and numeric label to check that they are consistent."""
    labelled = metrics.filter_labelled(
        _read_raw_requests(spark, data_dir), "classification"
    )
    labelled = labelled.filter(F.isnotnull("class_text"))
    counts = metrics.count_by_class(labelled, "class_text", label="classification")
    return counts.toDF("class_text", "label_0", "label_1")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of requests with the same method, URL, cookie and body but different labels.

    No detector can classify all of them correctly, so review these labels first. Requests are
    deduplicated to their latest delivery so that corrected labels are not reported as conflicts.
    """
    return profiling.label_conflicts(
        _read_raw_requests(spark, data_dir), REQUEST_CONTENT_COLUMNS
    )


def first_value_samples(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("url", "content"),
    count: int = 5,
) -> DataFrame:
    """Preview the first ``count`` non-null values per column by request id and delivery time."""
    return profiling.first_values(
        _read_raw_requests(spark, data_dir), columns, DELIVERY_KEY, count
    )


def top_values_per_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    count: int = 10,
) -> DataFrame:
    """Return the most frequent values of each high-cardinality column."""
    return profiling.top_values(_read_raw_requests(spark, data_dir), columns, count)


def body_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise class counts and actual body lengths for reconciliation with the cleaned table."""
    return profiling.body_lengths(_read_raw_requests(spark, data_dir))


def declared_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, incorrect and correct Content-Length values per class."""
    return profiling.declared_lengths(_read_raw_requests(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each capture column. Only sketches are shuffled."""
    return profiling.estimated_distinct(
        _read_raw_requests(spark, data_dir), CAPTURE_COLUMNS
    )


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("cookie", "host", "url"),
    share: float = 0.002,
) -> DataFrame:
    """Find the values in ``columns`` that each account for at least ``share`` of the capture."""
    return profiling.heavy_hitters(_read_raw_requests(spark, data_dir), columns, share)
