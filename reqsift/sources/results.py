"""Manage the tables and reports in a job's output directory."""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.session import run_concurrently
from reqsift.sources import files
from reqsift.sources.tables import create_literal_table, table_path
from reqsift.sources.upserts import UpsertTable
from reqsift.sources.workspace import new_temp_path, materialize

logger = logging.getLogger(__name__)


class ResultFolder:
    """A job's output directory, with tables as ``<name>.parquet`` and reports as ``<name>.json``.

    The layout matches a data directory, so one job's output can be the next job's input. A rerun
    overwrites the job's own tables by name and leaves everything else untouched.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_temp_path(spark)
        logger.info("Results go to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of an entry in the output directory."""
        return files.join(self.folder, name)

    def table_path(self, name: str) -> str:
        """Return the path of a table in the output directory."""
        return table_path(self.folder, name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        if not files.exists(self.spark, self.table_path(name)):
            return create_literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.table_path(name))
            .select(schema.names)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps do not recompute it."""
        return self._replace(self.table_path(name), df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently to use cores that would otherwise be idle."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its own table partition and return that partition."""
        return self._replace(
            files.join(self.table_path(name), f"batch_id={batch_id}"), df
        )

    def write_counting(
        self, name: str, df: DataFrame, aggregates: Sequence[Column]
    ) -> tuple[DataFrame, dict]:
        """Write a table and compute named aggregates over it in the same pass."""
        observation = Observation()
        metrics_json = F.to_json(F.struct(*aggregates)).alias("facts")
        stored_df = self.write(name, df.observe(observation, metrics_json))
        return stored_df, json.loads(observation.get["facts"])

    def write_divided(
        self, name: str, df: DataFrame, partition_col: str, always: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table, partitioned by ``partition_col``.

        Values in ``always`` get a partition even if empty, so readers can rely on it existing.
        """
        writer = df.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.table_path(name), "overwrite")
        for value in always:
            partition_path = files.join(
                self.table_path(name), f"{partition_col}={value}"
            )
            if not files.exists(self.spark, partition_path):
                df.drop(partition_col).limit(0).write.parquet(partition_path)
        return self.read(name, df.schema)

    def replace_dates(
        self, name: str, df: DataFrame, partition_col: str, dates: Collection[date]
    ) -> DataFrame:
        """Overwrite the date partitions in ``df`` and truncate any others listed in ``dates``."""
        df = materialize(df.hint("rebalance", partition_col))
        writer = df.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.table_path(name), "overwrite")
        written_dates = {
            row[partition_col] for row in df.select(partition_col).distinct().collect()
        }
        for empty_date in set(dates) - written_dates:
            partition_path = files.join(
                self.table_path(name), f"{partition_col}={empty_date}"
            )
            self._replace(partition_path, df.drop(partition_col).limit(0))
        return self.read(name, df.schema)

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        version: str,
        recall: Sequence[str] = (),
    ) -> UpsertTable:
        """Return an upsert table that keeps the highest version of each key across runs."""
        return UpsertTable(self.spark, self.path(name), schema, key, version, recall)

    def report(self, name: str, data: Mapping | Sequence) -> None:
        """Log a small run report and write it as JSON."""
        logger.info("%s: %s", name, data)
        files.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(data, indent=2) + "\n"
        )

    def _replace(self, path: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class ResumableFolder(ResultFolder):
    """A pipeline output directory that skips stages already completed by an identical run.

    A stage is complete when its marker matches the ``source`` fingerprint and the parameters of
    all stages up to and including it. The marker is cleared before the table is written and set
    only after the write succeeds.
    """

    MARKER = "_FINISHED"

    def __init__(self, spark: SparkSession, output_dir: str | None, source: str):
        super().__init__(spark, output_dir)
        self._lineage = {"source": files.fingerprint(spark, source)}

    def stage(
        self, name: str, build: Callable[[], DataFrame], **parameters
    ) -> DataFrame:
        """Build or reuse a stage's table. Pass the ``parameters`` no earlier stage depends on."""
        self._lineage[name] = parameters
        lineage = json.dumps(self._lineage)
        marker_path = files.join(self.table_path(name), self.MARKER)
        stored_lineage = files.read_text(self.spark, marker_path)
        if stored_lineage == lineage:
            logger.info("Stage %s is already finished", name)
            return self.spark.read.parquet(self.table_path(name))
        if stored_lineage:
            files.write_text(self.spark, marker_path, "")
        stored_df = self.write(name, build())
        files.write_text(self.spark, marker_path, lineage)
        return stored_df
