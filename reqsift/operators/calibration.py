"""Calibrate rule thresholds on observed traffic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.numeric import histogram_percentile, total
from reqsift.operators import feature_stats, metrics
from reqsift.operators.rules import BUILT_IN_RULES, Rule
from reqsift.operators.scaling import ScalingParams
from reqsift.sources.schemas import is_continuous
from reqsift.sources.tables import create_literal_table

# Percentage of normal traffic at or below a calibrated threshold.
NORMAL_PERCENTILE = 95


def fit_thresholds(
    train: DataFrame,
    scaler: Mapping[str, ScalingParams],
    rules: Sequence[Rule] = BUILT_IN_RULES,
    percentile: int = NORMAL_PERCENTILE,
) -> DataFrame:
    """Fit one threshold for each feature that the rules test.

    Binary features use the midpoint of their scaled 0 and 1. Continuous features use an exact
    percentile of the normal training rows.
    """
    rule_features = list(dict.fromkeys(rule.feature for rule in rules))
    midpoints = [
        (name, "binary", (0.5 - scaler[name].mean) / scaler[name].scale)
        for name in rule_features
        if not is_continuous(name)
    ]
    thresholds = create_literal_table(
        train.sparkSession, midpoints, "feature string, kind string, threshold double"
    )
    if continuous_features := list(filter(is_continuous, rule_features)):
        normal_rows = train.filter(F.col("label") == metrics.NORMAL)
        percentiles = feature_stats.exact_percentiles(
            normal_rows, continuous_features, percentile
        )
        thresholds = thresholds.union(
            percentiles.select("feature", F.lit("continuous"), "percentile")
        )
    return thresholds


def recalibrate_rules(
    train: DataFrame,
    scaler: Mapping[str, ScalingParams],
    rules: Sequence[Rule] = BUILT_IN_RULES,
) -> list[Rule]:
    """Return copies of the rules with thresholds fitted to ``train``."""
    thresholds = {
        row.feature: row.threshold
        for row in fit_thresholds(train, scaler, rules).collect()
    }
    return [rule._replace(threshold=thresholds[rule.feature]) for rule in rules]


def entropy_baselines(
    requests: DataFrame, percentile: int = NORMAL_PERCENTILE
) -> DataFrame:
    """Compute a percentile of normal ``url_entropy`` per ``host`` and count rows above it by class.

    The window functions run on a histogram, which bounds the partition size. Entropy has four
    decimal places and stays below 21 bits, so even the busiest host has fewer than 210,000 rows.
    """
    host_window = Window.partitionBy("host")
    normal_count = F.col("normal_rows")
    histogram = metrics.count_by_class(requests, "host", "url_entropy").withColumns(
        {
            "normal_rows_below": F.sum(normal_count).over(
                host_window.orderBy("url_entropy")
            )
            - normal_count,
            "normal_rows_total": F.sum(normal_count).over(host_window),
        }
    )
    calibrated = histogram.filter(F.col("normal_rows_total") > 0).withColumn(
        "threshold",
        histogram_percentile("url_entropy", "normal_rows", percentile, host_window),
    )
    exceeds_threshold = F.col("url_entropy") > F.col("threshold")
    return calibrated.groupBy("host").agg(
        total(normal_count).alias("normal_rows"),
        F.max("threshold").alias("threshold"),
        total(normal_count, exceeds_threshold).alias("normal_above"),
        total("attack_rows", exceeds_threshold).alias("attack_above"),
    )
