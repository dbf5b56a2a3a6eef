"""Standard scaling, with parameters stored as a table of ``feature``, ``mean`` and ``scale``."""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsift.operators.feature_stats import unpivot_features, with_feature_names
from reqsift.sources.schemas import FEATURES
from reqsift.sources.tables import require_columns


class ScalingParams(NamedTuple):
    """The mean and scale used to standardize one feature."""

    mean: float
    scale: float


def moments(matrix: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, population variance, min and max for scaler fitting."""
    return (
        unpivot_features(matrix)
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def merge_moments(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge the moments of two datasets using the law of total variance."""
    feature_window = Window.partitionBy("feature_no")
    weight, mean = F.col("share"), F.col("mean")
    weighted_moments = (
        first.unionByName(second)
        .withColumn(
            "share", F.col("row_count") / F.sum("row_count").over(feature_window)
        )
        .withColumn("offset", mean - F.sum(weight * mean).over(feature_window))
    )
    return weighted_moments.groupBy("feature_no").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(weight * mean).alias("mean"),
        F.sum(weight * (F.col("variance") + F.col("offset") ** 2)).alias("variance"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def scaler_from_moments(statistics: DataFrame) -> DataFrame:
    """Build the scaler table. A constant feature uses its exact value as mean and gets scale 1."""
    is_constant = F.col("lowest") == F.col("highest")
    return with_feature_names(statistics).select(
        "feature",
        (F.col("feature_no") + 1).alias("position"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.when(is_constant, F.col("lowest")).otherwise(F.col("mean")).alias("mean"),
        F.when(is_constant, 1.0).otherwise(F.sqrt("variance")).alias("scale"),
    )


def fit(matrix: DataFrame) -> DataFrame:
    """Fit the scaler table to a feature matrix."""
    return scaler_from_moments(moments(matrix)).drop("row_count")


def load(scaler: DataFrame) -> dict[str, ScalingParams]:
    """Load parameters from a scaler table, which must have exactly one valid row per feature."""
    feature_params = scaler.filter(F.col("feature").isin(*FEATURES)).select(
        "feature", "mean", "scale"
    )
    rows = feature_params.dropna().limit(len(FEATURES) + 1).collect()
    duplicates = [
        name
        for name, count in Counter(row.feature for row in rows).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"The scaler has several rows for: {', '.join(duplicates)}")
    parameters = {
        feature: ScalingParams(mean, scale)
        for feature, mean, scale in rows
        if math.isfinite(mean) and 0 < scale < math.inf
    }
    missing = [name for name in FEATURES if name not in parameters]
    if missing:
        raise ValueError(
            f"The scaler lacks a mean and a positive scale for: {', '.join(missing)}"
        )
    return parameters


def apply(matrix: DataFrame, parameters: Mapping[str, ScalingParams]) -> DataFrame:
    """Standardize each feature as (value - mean) / scale, preserving other columns and order."""
    require_columns(matrix, parameters, "The feature matrix")
    return matrix.withColumns(
        {
            name: F.expr(f"(`{name}` - {mean!r}D) / {scale!r}D")
            for name, (mean, scale) in parameters.items()
        }
    )
