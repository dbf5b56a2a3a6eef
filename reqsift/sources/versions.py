"""Versioned Parquet directories that use ``_SUCCESS`` markers to track committed writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reqsift.sources import files
from reqsift.sources.tables import create_literal_table


class VersionedFolders:
    """Directories named ``<path>/<kind>-<version>``, written in ascending order by one writer.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Earlier versions are never
    modified, so an interrupted write does not affect readers.
    """

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self._spark = spark
        self._prefix = files.join(path, f"{kind}-")

    def is_finished(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return files.exists(self._spark, files.join(self._folder(version), "_SUCCESS"))

    def last(self) -> int:
        """Return the latest committed version, or 0 if none. Assumes consecutive versions."""
        latest_path = files.find_last_glob_match(self._spark, f"{self._prefix}*")
        if latest_path is None:
            return 0
        version = int(latest_path.rpartition("-")[2])
        return version if self.is_finished(version) else version - 1

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version, overwriting any partial output from an interrupted attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(version))

    def read(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        if not versions:
            return create_literal_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self._prefix}{version:09d}"
