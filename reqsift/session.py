"""Helpers for creating and configuring a SparkSession and running actions concurrently."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

QUERY_DEFAULTS = {
    # HotSpot JIT-compiles large methods late, and never above 8,000 bytes. Whole-stage codegen
    # over 53 features or a rule table reaches that size and runs slower than unfused operators.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # This is also the minimum split size; the 4 MB default holds about 200,000 feature vectors.
    "spark.sql.files.openCostInBytes": "1m",
    # A Python worker holds several copies of a batch and retains that memory while idle.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single streaming micro-batch can need more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column operation dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reqsift")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    apply_query_defaults(spark)
    return spark


def apply_query_defaults(spark: SparkSession) -> None:
    """Apply ``QUERY_DEFAULTS`` without overriding options already set on the session."""
    for option, value in QUERY_DEFAULTS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run a Spark action per item in the caller's job group, using one thread for each item."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
