"""Stored aggregates that are updated incrementally without rereading earlier batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.sources.versions import VersionedFolders


def compute_batch_fingerprints(
    df: DataFrame, batch_filters: Sequence[Column]
) -> list[str]:
    """Return an order-independent checksum per batch, or an empty string for an empty batch."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(28)")
    checksums = df.agg(
        *(F.sum(F.when(batch_filter, row_hash)) for batch_filter in batch_filters)
    ).first()
    return ["" if checksum is None else str(checksum) for checksum in checksums]


class RunningSummary:
    """An incremental aggregate with a snapshot per batch. ``combine`` merges two summaries."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self._folders = VersionedFolders(spark, path, "batch")
        self._combine = combine

    def last_batch(self) -> int:
        """Return the number of batches processed so far."""
        return self._folders.last()

    def add(
        self, batch_no: int, summary: DataFrame, fingerprint: str = ""
    ) -> DataFrame:
        """Merge batch ``batch_no`` (1-based) into the summary unless it was already processed.

        Replaying a batch with a different ``fingerprint`` raises ValueError, as its data changed.
        Returns the cumulative summary up to and including that batch.
        """
        last_batch_no = self.last_batch()
        schema = summary.schema
        if not 1 <= batch_no <= last_batch_no + 1:
            raise ValueError(
                f"Batch {batch_no} is out of turn: {last_batch_no} batches have been counted"
            )
        if batch_no > last_batch_no:
            combined_df = self._combine(
                self._folders.read([last_batch_no] if last_batch_no else [], schema),
                summary,
            )
            self._folders.write(
                batch_no, combined_df.withColumn("fingerprint", F.lit(fingerprint))
            )
        elif self._fingerprint(batch_no) != fingerprint:
            raise ValueError(
                f"Batch {batch_no} has changed since it was counted. Add new rows as batch "
                f"{last_batch_no + 1}, or count all batches again in a new folder."
            )
        return self._folders.read([batch_no], schema)

    def current(self, schema: StructType) -> DataFrame:
        """Return the latest cumulative summary, or an empty DataFrame before the first batch."""
        last_batch_no = self.last_batch()
        return self._folders.read([last_batch_no] if last_batch_no else [], schema)

    def _fingerprint(self, batch_no: int) -> str:
        row = self._folders.read(
            [batch_no], StructType().add("fingerprint", "string")
        ).first()
        return (row and row.fingerprint) or ""
