"""Helpers for input tables, each stored in ``data_dir`` as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reqsift.session import apply_query_defaults
from reqsift.sources import files

# Fallbacks for missing tables, so an upstream job's output directory can be used as input.
FALLBACK_PATHS = {
    "raw_requests": ("checked_lines.parquet/status=ok", "captures.parquet"),
    "parsed_requests": ("cleaned_requests.parquet",),
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return files.join(base_dir, f"{name}.parquet")


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table or its first existing fallback; raise if none exists."""
    path = table_path(data_dir, name)
    for candidate in (
        path,
        *(files.join(data_dir, fallback) for fallback in FALLBACK_PATHS.get(name, ())),
    ):
        if files.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"Input table '{name}' is missing: nothing found at {path}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column is an error, not a null."""
    apply_query_defaults(spark)
    return spark.read.parquet(locate_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, data_dir, name) for name in names]


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism so CPU-heavy work on small inputs uses all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the columns: {', '.join(missing_columns)}"
        )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Spark job to read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_value_range(df: DataFrame, lower_col: Column, upper_col: Column) -> tuple:
    """Return the minimum of ``lower_col`` and maximum of ``upper_col`` for row group pruning.

    Values are collected via Arrow to keep timestamps exact when local time is ambiguous.
    """
    bounds = df.agg(
        F.min(lower_col).alias("low"), F.max(upper_col).alias("high")
    ).toArrow()
    return bounds["low"][0].as_py(), bounds["high"][0].as_py()


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect a config table, or return None if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def pages(df: DataFrame, unique_key: str, size: int) -> Iterator[list[Row]]:
    """Yield a config table in pages of at most ``size`` rows, using keyset pagination."""
    remaining_df = df
    while page := remaining_df.orderBy(unique_key).limit(size).collect():
        yield page
        if len(page) < size:
            return
        remaining_df = df.where(F.col(unique_key) > page[-1][unique_key])
