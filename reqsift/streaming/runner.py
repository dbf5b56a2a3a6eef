"""Helpers for reading tables as streaming sources and running streaming queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reqsift.session import apply_query_defaults
from reqsift.sources import files
from reqsift.sources.results import ResultFolder
from reqsift.sources.tables import locate_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs. With
    an ``interval`` such as '1 minute' it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 1_000
    interval: str = ""


class StreamJob:
    """A streaming job whose results and checkpoint share one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        trigger_config: TriggerConfig,
    ):
        self.results = ResultFolder(spark, output_dir)
        self._spark = spark
        self._name = name
        self._pace = trigger_config

    def source(self, data_dir: str, table: str, schema: StructType) -> DataFrame:
        """Read a table's Parquet files as a streaming DataFrame."""
        apply_query_defaults(self._spark)
        path = locate_table(self._spark, data_dir, table)
        if not files.is_folder(self._spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        return reader.schema(schema).parquet(path)

    def append(self, table: str, stream_df: DataFrame) -> DataFrame:
        """Append the stream to a table with exactly-once semantics and return the table."""
        self._run(
            stream_df.writeStream.format("parquet").option(
                "path", self.results.table_path(table)
            )
        )
        return self.results.read(table, stream_df.schema)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch; it must be idempotent across restarts."""
        self._run(stream_df.writeStream.foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = self.results.path(f"checkpoints/{self._name}")
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
