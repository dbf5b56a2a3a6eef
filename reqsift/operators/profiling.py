"""Column profiling. Each profile covers any number of columns in a single table scan."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions import kernels
from reqsift.functions.numeric import rounded_ratio, total
from reqsift.functions.text import compact_key, or_empty
from reqsift.operators.deliveries import latest_deliveries
from reqsift.operators.metrics import (
    ATTACK,
    NORMAL,
    class_counts,
    row_counts,
    fill_missing_counts,
)
from reqsift.operators.ranking import top_per_group
from reqsift.sources.tables import create_literal_table

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``value``, casting values to string."""
    as_strings = df.select(*[F.col(name).cast("string") for name in columns])
    return as_strings.unpivot([], list(columns), "column_name", "value")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null = cells(df, columns).filter(F.col("value").isNotNull())
    return non_null.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def _fill_missing_column_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = create_literal_table(
        counts.sparkSession, zip(columns), "column_name string"
    )
    return fill_missing_counts(names, counts, ["column_name"])


def null_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for a struct of per-column null counts."""
    return F.struct(*[F.count_if(F.isnull(name)).alias(name) for name in columns])


def missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage (to 2 decimals) of each column that contains nulls."""
    counts = df.agg(F.count("*").alias("_rows"), null_counts(df.columns).alias("nulls"))
    nulls = F.col("null_count")
    return (
        counts.select("_rows", "nulls.*")
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .filter(nulls > 0)
        .select(
            "column_name",
            nulls,
            rounded_ratio(nulls * 100, "_rows", 2).alias("null_percent"),
        )
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null statistics and the exact distinct count of each column."""
    value = F.col("value")
    key_counts = (
        cells(df, columns)
        .groupBy("column_name", compact_key(value).alias("value"))
        .count()
    )
    counts = key_counts.groupBy("column_name").agg(
        total("count").alias("total_rows"),
        total("count", value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
    )
    return _fill_missing_column_counts(counts, columns).select(
        "column_name",
        "total_rows",
        "null_count",
        rounded_ratio(F.col("null_count") * 100, "total_rows", 2).alias("null_percent"),
        "distinct_count",
        (F.col("distinct_count") <= 1).alias("is_constant"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share (to 4 decimals) of every non-null value in each column."""
    counts = _value_counts(df, columns)
    column_totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("filled_rows")
    )
    return counts.join(F.broadcast(column_totals), "column_name").select(
        *counts.columns, rounded_ratio("row_count", "filled_rows", 4).alias("share")
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, including null."""
    return cells(df, columns).distinct()


def top_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return each column's ``n`` most frequent non-null values, breaking ties lexicographically."""
    order_by = [F.desc("row_count"), "value"]
    ranked = top_per_group(_value_counts(df, columns), ["column_name"], order_by, n)
    return ranked.select("column_name", "position", "value", "row_count")


def first_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` non-null values of each column, with rows sorted by ``order_by``."""
    column_dfs = [
        df.filter(F.col(name).isNotNull())
        .select(
            F.lit(name).alias("column_name"),
            *order_by,
            F.col(name).cast("string").alias("value"),
        )
        .orderBy(*order_by)
        .limit(n)
        for name in columns
    ]
    ranked = top_per_group(
        reduce(DataFrame.union, column_dfs), ["column_name"], order_by, n
    )
    return ranked.select("column_name", "position", "value")


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row hash to avoid shuffling full rows. Null and empty hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def duplicate_rows(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Return a single-row summary of duplicate counts by content and by id."""
    counts = df.select(id_col, row_digest(columns).alias("digest")).agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("digest").alias("distinct_rows"),
        F.count_distinct(id_col).alias("distinct_ids"),
    )
    return counts.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("total_rows") - F.col("distinct_ids")).alias("redelivered_rows"),
    )


def label_conflicts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find request groups that match on ``columns`` but have both labels, with one id per label."""
    hashed = raw.withColumn("digest", row_digest(columns))
    requests = latest_deliveries(hashed, "digest", "classification")

    def min_request_id(label: int) -> Column:
        return F.min(F.when(F.col("classification") == label, F.col("request_id")))

    groups = requests.groupBy("digest").agg(
        min_request_id(NORMAL).alias("normal_request_id"),
        min_request_id(ATTACK).alias("attack_request_id"),
        *class_counts("classification"),
    )
    return groups.filter((F.col("normal_rows") > 0) & (F.col("attack_rows") > 0)).drop(
        "digest"
    )


def body_lengths(raw: DataFrame) -> DataFrame:
    """Return one row of class counts, max/mean body length (code points) and empty body count."""
    length = F.col("length")
    return raw.withColumn("length", F.length(or_empty("content"))).agg(
        F.count("*").alias("total_rows"),
        *class_counts("classification"),
        F.max(length).alias("max_length"),
        rounded_ratio(F.sum(length), F.count("*"), 2).alias("mean_length"),
        F.count_if(length == 0).alias("zero_length_rows"),
    )


def declared_lengths(raw: DataFrame) -> DataFrame:
    """Compare Content-Length with the body size in UTF-8 bytes and count rows per status."""
    header_value = F.trim(F.regexp_replace("lenght", r"\AContent-Length:", ""))
    # All non-zero fractions compare the same against an integer size; .5 avoids rounding errors.
    declared = F.regexp_replace(header_value, r"\.0*+[1-9][0-9]*+", ".5").try_cast(
        "double"
    )
    actual = F.octet_length(or_empty("content"))
    status = (
        F.when(F.col("lenght").isNull(), "absent")
        .when(~header_value.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"), "unreadable")
        .when(declared < actual, "too_small")
        .when(declared > actual, "too_large")
        .otherwise("equal")
    )
    return raw.groupBy(status.alias("status")).agg(*row_counts("classification"))


def estimated_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count (HyperLogLog) of each column.

    Sketches are merged in two stages because merging them all would overload a single task.
    """

    def build_profile(name: str) -> Column:
        # Hash the values first because sketches ignore empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS
        )
        non_null_count = F.count(name).alias("rows")
        return F.struct(
            F.lit(name).alias("column_name"), non_null_count, sketch.alias("sketch")
        )

    merged = (
        df.groupBy(F.spark_partition_id())
        .agg(F.array(*map(build_profile, columns)).alias("profiles"))
        .select(F.inline("profiles"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return _fill_missing_column_counts(merged, columns)


def _heavy_hitter_candidates(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return at most ``2 / share`` candidates per column, including every true heavy hitter.

    A value is counted only in batches where its frequency is at least ``share / 2``. This misses
    less than half of a heavy hitter's rows, and at most ``2 / share`` values can reach the rest.
    """
    batch_counts = df.select(
        *[F.col(name).cast("string") for name in columns]
    ).mapInArrow(
        partial(kernels.frequent_values, share=share / 2),
        "column_name string, value string, rows bigint",
    )
    totals = batch_counts.groupBy("column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    return top_per_group(
        totals, ["column_name"], [F.desc("rows"), "value"], math.ceil(2 / share)
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find the values that make up at least ``share`` of a string column's non-null rows.

    One scan finds candidates and a second counts only those, so rare values are never shuffled.
    """
    candidates = _heavy_hitter_candidates(df, columns, share).select(
        "column_name", "value", F.lit(True).alias("is_candidate")
    )
    counts = (
        cells(df, columns)
        .filter(F.col("value").isNotNull())
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("is_candidate"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "filled", F.sum("count_estimate").over(Window.partitionBy("column_name"))
        )
    )
    is_frequent = F.col("value").isNotNull() & (
        F.col("count_estimate") / F.col("filled") >= share
    )
    return counts.filter(is_frequent).drop("filled")
