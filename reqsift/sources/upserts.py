"""A merge-on-read Parquet table that supports upserts without rewriting existing files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reqsift.operators.deliveries import latest_per_key
from reqsift.sources.key_ranges import build_range_filter
from reqsift.sources.versions import VersionedFolders
from reqsift.sources.workspace import materialize

# Once this many directories accumulate at the same level, they are compacted into one.
FOLDERS_PER_COMPACTION = 16


def _compaction_start(merge_no: int) -> int:
    """Return the last merge excluded from the compaction that follows ``merge_no``."""
    span = 1
    while merge_no % (span * FOLDERS_PER_COMPACTION) == 0:
        span *= FOLDERS_PER_COMPACTION
    return merge_no - span


class UpsertTable:
    """A table that keeps the row with the highest ``version`` per ``key``; neither may be null.

    Each merge adds one directory containing only inserted and updated rows. The ``replaced``
    column holds the version and ``recall`` columns of the superseded row, so it can be retracted
    from running totals. Interrupted merges are invisible to readers, and merges are idempotent.
    Compaction keeps the number of directories to read logarithmic in the number of merges.

    Files are sorted by key. Lookups apply range filters to the first key column, so Parquet can
    skip row groups and pages outside those ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        version: str,
        recall: Sequence[str] = (),
    ):
        self._merges = VersionedFolders(spark, path, "merge")
        self._compactions = VersionedFolders(spark, path, "compaction")
        self._columns = schema.names
        self._key = list(key)
        self._version = version
        self._replaced = StructType(
            [schema[name] for name in (version, *recall)]
        ).toNullable()
        self._stored = StructType([*schema, StructField("replaced", self._replaced)])

    def last_merge(self) -> int:
        """Return the last committed merge number (1-based), or 0 for a new table."""
        return self._merges.last()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the key ranges of ``near``."""
        key_filter = (
            F.lit(True) if near is None else build_range_filter(near, self._key[0])
        )
        return self._current(0, self.last_merge(), key_filter).select(self._columns)

    def changes(self, merge_no: int) -> DataFrame:
        """Return the rows written by a merge, including the ``replaced`` column."""
        return self._merges.read([merge_no], self._stored)

    def merge(self, batch_df: DataFrame, rereadable: bool = False) -> None:
        """Upsert a batch: insert new keys and update rows where the batch has a higher version.

        Comparing against stored rows rereads the batch's keys, so the batch is checkpointed
        unless it is ``rereadable``, e.g. when it is read directly from files.
        """
        merge_no = self.last_merge() + 1
        batch_df = batch_df.select(self._columns)
        if merge_no == 1:
            changes_df = self._newest(batch_df).withColumn(
                "replaced", F.lit(None).cast(self._replaced)
            )
        else:
            batch_df = batch_df if rereadable else materialize(batch_df)
            changes_df = self._winners(
                batch_df, self._history(self._folders(0, merge_no - 1))
            )
        self._merges.write(merge_no, changes_df.sortWithinPartitions(self._key))
        if merge_no % FOLDERS_PER_COMPACTION == 0:
            compacted_df = self._current(
                _compaction_start(merge_no), merge_no, F.lit(True)
            )
            self._compactions.write(merge_no, compacted_df.orderBy(self._key))

    def _newest(self, batch_df: DataFrame) -> DataFrame:
        return latest_per_key(batch_df, self._key, self._version)

    def _winners(self, batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the batch's latest row per key, if the key is new or its stored version is lower.

        Reads only the stored key, version and ``recall`` columns, within the batch's key ranges.
        """
        matched_df = (
            stored_df.filter(build_range_filter(batch_df, self._key[0]))
            .join(batch_df.select(self._key).distinct(), self._key, "semi")
            .groupBy(self._key)
            .agg(
                F.max_by(F.struct(*self._replaced.names), self._version).alias(
                    "replaced"
                )
            )
        )
        stored_version = F.col("replaced")[self._version]
        should_upsert = stored_version.isNull() | (
            stored_version < F.col(self._version)
        )
        return (
            self._newest(batch_df)
            .join(matched_df, self._key, "left")
            .filter(should_upsert)
        )

    def _current(self, after: int, through: int, key_filter: Column) -> DataFrame:
        """Return the latest rows matching ``key_filter`` from merges in ``(after, through]``.

        The anti join is limited to key ranges that contain updates.
        """
        directories = self._folders(after, through)
        history_df = self._history(directories).filter(key_filter)
        if self._version in self._key or len(directories) < 2:
            return history_df
        # Skip the oldest directory: the rows it superseded are outside this merge range.
        updates_df = self._history(directories[:-1]).filter(
            key_filter & F.isnotnull("replaced")
        )
        is_affected = build_range_filter(updates_df, self._key[0])
        key_conditions = [
            F.col(f"old.{name}") == F.col(f"new.{name}") for name in self._key
        ]
        is_older = F.col(f"old.{self._version}") < F.col(f"new.{self._version}")
        affected_df = history_df.filter(is_affected).alias("old")
        latest_df = affected_df.join(
            updates_df.alias("new"), [*key_conditions, is_older], "anti"
        )
        return history_df.filter(~is_affected).union(latest_df)

    def _folders(self, after: int, through: int) -> list[tuple[VersionedFolders, int]]:
        """List a merge range's directories, newest first, preferring committed compactions."""
        directories, merge_no = [], through
        while merge_no > after:
            if (
                merge_no % FOLDERS_PER_COMPACTION == 0
                and self._compactions.is_finished(merge_no)
            ):
                directories.append((self._compactions, merge_no))
                merge_no = _compaction_start(merge_no)
            else:
                directories.append((self._merges, merge_no))
                merge_no -= 1
        return directories

    def _history(
        self, directories: Sequence[tuple[VersionedFolders, int]]
    ) -> DataFrame:
        compacted_df, uncompacted_df = (
            store.read(
                [merge_no for source, merge_no in directories if source is store],
                self._stored,
            )
            for store in (self._compactions, self._merges)
        )
        return compacted_df.union(uncompacted_df)
