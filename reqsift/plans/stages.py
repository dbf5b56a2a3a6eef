"""Stages that write a table with data quality checks, shared by standalone jobs and pipelines.

Each stage returns the stored table, which the next pipeline stage reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.operators import cleaning, ingest, metrics, profiling
from reqsift.operators.features import feature_matrix
from reqsift.sources.results import ResultFolder
from reqsift.sources.schemas import EXPORTED_REQUESTS, FEATURES


def store_checked_lines(
    results: ResultFolder,
    lines: DataFrame,
    quarantine_folder: ResultFolder | None = None,
) -> DataFrame:
    """Write ``checked_lines`` partitioned by status and copy rejected records to ``quarantine``.

    The quarantine table is written to ``quarantine_folder`` if given, otherwise to ``results``.
    """
    parsed_df = ingest.parse_records(
        ingest.with_status(ingest.with_delivery_metadata(lines))
    )
    stored_df = results.write_divided(
        "checked_lines", parsed_df, "status", always=["ok"]
    )
    (quarantine_folder or results).write(
        "quarantine", ingest.rejected_records(stored_df)
    )
    return stored_df


def store_cleaned_requests(
    results: ResultFolder,
    raw_df: DataFrame,
    passthrough_cols: Sequence[str],
    use_declared_length: bool = False,
) -> DataFrame:
    """Write ``cleaned_requests`` and record label and null counts in the ``cleaning`` report."""
    cleaned_df = cleaning.clean(raw_df, passthrough_cols, use_declared_length)
    null_counts = profiling.null_counts(EXPORTED_REQUESTS.names).alias(
        "remaining_nulls"
    )
    metric_exprs = [*metrics.row_counts(), null_counts]
    stored_df, stats = results.write_counting(
        "cleaned_requests", cleaned_df, metric_exprs
    )
    results.report("cleaning", stats)
    return stored_df


def store_feature_matrix(
    results: ResultFolder,
    requests: DataFrame,
    passthrough_cols: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Write ``feature_matrix`` and report its label counts, then raise if any feature is null."""
    features_df = feature_matrix(requests, before=passthrough_cols)
    incomplete_count = F.count_if(
        F.expr(" OR ".join(f"{name} IS NULL" for name in FEATURES))
    )
    stored_df, stats = results.write_counting(
        "feature_matrix",
        features_df,
        [*metrics.row_counts(), incomplete_count.alias("incomplete_rows")],
    )
    results.report("feature_matrix", stats)
    if stats["incomplete_rows"]:
        raise ValueError(
            f"{stats['incomplete_rows']} rows of the matrix have a null feature"
        )
    return stored_df


def store_signature_quality(
    results: ResultFolder, confusion: DataFrame, version: int
) -> DataFrame:
    """Write a signature version's confusion matrix, derived metrics and classification report."""
    confusion_table = f"confusion_v{version}"
    tables = {
        confusion_table: metrics.with_rates(confusion),
        f"class_report_v{version}": metrics.class_report(confusion),
    }
    return results.write_all(tables)[confusion_table]
