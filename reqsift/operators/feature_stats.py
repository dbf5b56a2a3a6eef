"""Compute statistics for all features at once.

Rows are unpivoted into (feature, value) pairs and partially aggregated within the scan stage, so
each task emits one row per feature, or one per distinct value for order statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import histogram_percentile, total
from reqsift.operators import metrics
from reqsift.operators.ranking import with_running_totals
from reqsift.sources.schemas import FEATURES
from reqsift.sources.tables import create_literal_table

# KLL sketch size parameter: about 200 kB per sketch, with rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Combine the named feature columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def filled(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the scaled features, imputing null and NaN as 0 (training mean)."""
    imputed_features = [
        f"coalesce(nanvl({name}, 0D), 0D) AS {name}" for name in FEATURES
    ]
    return vectors.selectExpr(*keep_cols, *imputed_features)


def unpivot_features(
    matrix: DataFrame, *keep_cols: Column | str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot features into rows of ``keep_cols``, zero-based ``feature_no`` and ``value``.

    Null and NaN values are dropped.
    """
    pairs = matrix.select(
        *keep_cols, F.posexplode(feature_array(features)).alias("feature_no", "value")
    )
    return pairs.filter(F.isnotnull("value") & ~F.isnan("value"))


def value_counts(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count rows by ``feature_no`` and ``value``."""
    return (
        unpivot_features(matrix, features=features)
        .groupBy("feature_no", "value")
        .count()
    )


def with_feature_names(
    statistics: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Join feature names to a table with at most one row each; missing features get null stats."""
    names = create_literal_table(
        statistics.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    return names.join(F.broadcast(statistics), "feature_no", "left")


def _sums_by_label(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return sums as ``value`` by ``label`` and ``feature_no``, with label counts as ``rows``."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in features]
    by_label = matrix.groupBy("label").agg(F.count("*").alias("rows"), *sums)
    return unpivot_features(by_label, "label", "rows", features=features)


def means_by_class(matrix: DataFrame) -> DataFrame:
    """Compute the mean of each feature separately for normal and attack rows."""
    label = F.col("label")
    mean = F.col("value") / F.col("rows")
    means = (
        _sums_by_label(metrics.filter_labelled(matrix), FEATURES)
        .groupBy("feature_no")
        .agg(
            F.max(F.when(label == metrics.NORMAL, mean)).alias("normal_mean"),
            F.max(F.when(label == metrics.ATTACK, mean)).alias("attack_mean"),
        )
    )
    return with_feature_names(means).drop("feature_no")


def flag_totals(matrix: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count the rows with each flag set, overall and per class."""
    label = F.col("label")
    flag_count = F.col("value").cast("long")
    totals = (
        _sums_by_label(matrix, flags)
        .groupBy("feature_no")
        .agg(
            total(flag_count).alias("row_count"),
            total(flag_count, label == metrics.NORMAL).alias("normal_rows"),
            total(flag_count, label == metrics.ATTACK).alias("attack_rows"),
        )
    )
    return (
        with_feature_names(totals, flags)
        .drop("feature_no")
        .withColumnRenamed("feature", "flag")
        .fillna(0)
    )


def feature_variances(vectors: DataFrame) -> DataFrame:
    """Compute the sample variance of each feature, returning exactly 0 for constant features."""
    count = F.count("value")
    variance = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.var_samp("value")
    )
    variances = (
        unpivot_features(vectors)
        .groupBy("feature_no")
        .agg(count.alias("value_count"), F.when(count > 1, variance).alias("variance"))
    )
    summary = (
        with_feature_names(variances)
        .drop("feature_no")
        .withColumn("is_useful", F.col("variance") > 0)
    )
    return summary.fillna({"value_count": 0, "is_useful": False})


def feature_roc_auc(vectors: DataFrame) -> DataFrame:
    """Compute each feature's exact ROC AUC as a score, with ``strength`` = max(AUC, 1 - AUC)."""
    histogram = metrics.count_by_class(
        unpivot_features(vectors, "label"), "feature_no", "value"
    )
    auc_scores = with_feature_names(
        metrics.roc_auc(histogram, "value", ["feature_no"])
    ).drop("feature_no")
    strength = F.greatest("roc_auc", 1 - F.col("roc_auc"))
    return auc_scores.fillna(0, metrics.CLASS_COUNTS).withColumn("strength", strength)


def exact_percentiles(
    vectors: DataFrame, features: Sequence[str], percentile: int
) -> DataFrame:
    """Compute the exact ``percentile`` of each given feature, using linear interpolation."""
    percentiles = (
        with_running_totals(
            value_counts(vectors, features), ["feature_no"], "value", ["count"]
        )
        .groupBy("feature_no")
        .agg(histogram_percentile("value", "count", percentile).alias("percentile"))
    )
    return with_feature_names(percentiles, features).drop("feature_no")


def estimated_percentiles(vectors: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each feature with KLL sketches, ignoring null and NaN.

    Sketches are aggregated in two stages because a single task could not hold them all.
    """
    sketches = [
        f"kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE})" for name in FEATURES
    ]
    merged = (
        vectors.groupBy(F.spark_partition_id())
        .agg(F.array(*map(F.expr, sketches)).alias("sketches"))
        .select(F.posexplode("sketches").alias("feature_no", "sketch"))
        .groupBy("feature_no")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    count = F.kll_sketch_get_n_double("sketch")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(count > 0, F.kll_sketch_get_quantile_double("sketch", ranks))
    summary = merged.withColumns({"value_count": count, "estimates": estimates})
    exploded = with_feature_names(summary).select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percent")
    )
    estimate = F.get("estimates", "at").alias("estimate")
    return exploded.select("feature", "percent", "value_count", estimate).fillna(
        0, "value_count"
    )


def feature_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance and out-of-range ``later`` count."""
    is_later = F.col("is_later")
    values = unpivot_features(earlier, F.lit(False).alias("is_later")).union(
        unpivot_features(later, F.lit(True).alias("is_later"))
    )
    histogram = values.groupBy("feature_no", "value").agg(
        F.count_if(~is_later).alias("earlier"), F.count_if(is_later).alias("later")
    )
    cumulative = with_running_totals(
        histogram, ["feature_no"], "value", ["earlier", "later"]
    )

    def cumulative_count(period: str) -> Column:
        return F.col(f"{period}_below") + F.col(period)

    cdf_diff = cumulative_count("earlier") / F.col("earlier_total") - cumulative_count(
        "later"
    ) / F.col("later_total")
    is_out_of_range = (cumulative_count("earlier") == 0) | (
        F.col("earlier_below") == F.col("earlier_total")
    )
    distances = (
        cumulative.filter((F.col("earlier_total") > 0) & (F.col("later_total") > 0))
        .groupBy("feature_no")
        .agg(
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
            total("later", is_out_of_range).alias("outside_range"),
        )
    )
    return with_feature_names(distances).drop("feature_no")
