"""Cluster the attacks that the anomaly engine misses into families and suggest a rule for each."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import typed_literal, total
from reqsift.operators.feature_stats import feature_array, unpivot_features
from reqsift.operators.ranking import top_per_group, with_running_totals
from reqsift.operators.rules import (
    BUILT_IN_RULES,
    SEVERITY_WEIGHTS,
    Rule,
    severity_weight,
)
from reqsift.sources.schemas import FEATURES
from reqsift.sources.workspace import materialize

TRAITS_PER_FAMILY = 3
# Quantiles of normal traffic. Each halves the upper-tail probability of the previous one.
RARITY_QUANTILES = tuple(1 - 0.5**exponent for exponent in range(2, 10))
# Families are numbered from 1; 0 is reserved for the baseline of normal rows.
NORMAL_FAMILY = 0
# Sentinel severity for candidate rules that count all rows regardless of score.
ALL_ROWS = "all rows"


def feature_histogram(scored: DataFrame) -> DataFrame:
    """Count scored rows by ``family``, ``score``, ``feature_no`` and ``value``."""
    values = unpivot_features(scored, "family", "score")
    return materialize(values.groupBy("family", "score", "feature_no", "value").count())


def _rarity_levels(normal_histogram: DataFrame) -> Column:
    """Bucket each feature value by how many ``RARITY_QUANTILES`` of normal traffic it exceeds."""
    counts = normal_histogram.groupBy("feature_no", "value").agg(
        total("count").alias("count")
    )
    cumulative = with_running_totals(counts, ["feature_no"], "value", ["count"])
    cdf = (F.col("count_below") + F.col("count")) / F.col("count_total")
    quantiles = F.array(
        *[F.min(F.when(cdf >= q, F.col("value"))) for q in RARITY_QUANTILES]
    )
    quantiles_by_feature = dict(
        cumulative.groupBy("feature_no").agg(quantiles).collect()
    )
    bin_edges = [
        quantiles_by_feature.get(feature_no, []) for feature_no in range(len(FEATURES))
    ]
    return F.zip_with(
        F.transform(feature_array(), lambda value: F.nanvl(value, F.lit(None))),
        typed_literal(bin_edges, "array<array<double>>"),
        lambda value, edges: F.size(F.filter(edges, lambda edge: value > edge)),
    )


def with_families(
    missed_attacks: DataFrame, normal_histogram: DataFrame, num_families: int, seed: int
) -> DataFrame:
    """Add ``family``, from 1 to at most ``num_families``, by k-means on feature rarity levels.

    On the features themselves, k-means would only separate ordinary request types, such as GET and
    POST. Cosine distance compares which features are rare rather than how many. A constant
    coordinate is appended so that requests with no rare features still have a nonzero vector.
    """
    rarity_vector = array_to_vector(
        F.array_append(_rarity_levels(normal_histogram), F.lit(2))
    )
    points = materialize(missed_attacks.withColumn("features", rarity_vector))
    if len(points.select("features").distinct().take(2)) < 2:
        return missed_attacks.withColumn("family", F.lit(1))
    clustered = (
        KMeans(k=num_families, seed=seed, distanceMeasure="cosine")
        .fit(points)
        .transform(points)
    )
    return clustered.select(
        *missed_attacks.columns, (F.col("prediction") + 1).alias("family")
    )


def evaluate_candidate_rules(
    histogram: DataFrame, num_families: int, alarm_score: int
) -> DataFrame:
    """Evaluate a candidate rule on each family for every severity and histogram threshold.

    A rule raises an alarm only if its weight brings the row's score to at least ``alarm_score``,
    so a low-severity rule depends on the rules that already fire. ``lift`` is the fraction of the
    family above the threshold minus the fraction of normal rows above it.
    """
    can_trigger_alarm = F.col("score") + severity_weight("severity") >= alarm_score
    family_cols = [f"family_{family}" for family in range(num_families + 1)]
    family_counts = (
        histogram.withColumn(
            "severity", F.explode(F.lit([ALL_ROWS, *SEVERITY_WEIGHTS]))
        )
        .filter(can_trigger_alarm | (F.col("severity") == ALL_ROWS))
        .groupBy("feature_no", "severity", "value")
        .agg(
            *[
                total("count", F.col("family") == family).alias(name)
                for family, name in enumerate(family_cols)
            ]
        )
    )

    def stats_above_threshold(name: str) -> Column:
        row_count = F.expr(f"{name}_total - {name}_below - {name}")
        return F.struct(
            row_count.alias("rows"),
            F.try_divide(row_count, f"{name}_total").alias("share"),
        )

    candidates = with_running_totals(
        family_counts, ["feature_no", "severity"], "value", family_cols
    ).select(
        "feature_no",
        "severity",
        "value",
        stats_above_threshold(family_cols[NORMAL_FAMILY]).alias("normal"),
        F.posexplode(F.array(*map(stats_above_threshold, family_cols))).alias(
            "family", "own"
        ),
    )
    return candidates.filter(F.col("family") != NORMAL_FAMILY).select(
        "family",
        F.get(typed_literal(FEATURES, "array<string>"), "feature_no").alias("feature"),
        F.col("value").alias("threshold"),
        "severity",
        F.col("own.rows").alias("caught"),
        F.col("normal.rows").alias("false_alarms"),
        (F.col("own.share") - F.col("normal.share")).alias("lift"),
    )


def _distinctive_traits(candidates: DataFrame) -> DataFrame:
    """Return each family's top features by absolute lift, formatted like 'high url_entropy'."""
    lift = F.col("lift")
    feature_lifts = (
        candidates.filter((F.col("severity") == ALL_ROWS) & (lift != 0))
        .groupBy("family", "feature")
        .agg(F.max_by(lift, F.abs(lift)).alias("lift"))
    )
    order_by = [F.abs(lift).desc(), "feature"]
    top_features = top_per_group(feature_lifts, ["family"], order_by, TRAITS_PER_FAMILY)
    trait = F.concat(F.when(lift > 0, "high ").otherwise("low "), "feature").alias(
        "trait"
    )
    ranked = F.sort_array(F.collect_list(F.struct("position", trait)))
    return top_features.groupBy("family").agg(ranked["trait"].alias("traits"))


def _best_rules(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Select each family's best rule by true minus false positives; lowest severity breaks ties."""
    net_gain = F.col("caught") - F.col("false_alarms")
    eligible = candidates.filter((F.col("severity") != ALL_ROWS) & (net_gain > 0))
    order_by = [
        net_gain.desc(),
        severity_weight("severity"),
        "feature",
        F.desc("threshold"),
    ]
    return top_per_group(eligible, ["family"], order_by, 1).select(
        "family",
        *[
            F.col(name).alias(f"suggested_{name}")
            for name in ("feature", "threshold", "severity")
        ],
        F.col("caught").alias("caught_requests"),
        F.col("false_alarms").alias("new_false_alarms"),
        F.col("feature")
        .isin([rule.feature for rule in rules])
        .alias("feature_has_rule"),
    )


def describe_families(
    members: DataFrame, candidates: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Return one row per family with its size, its ``traits`` and the best rule to add.

    The rule is null if no candidate adds more true positives than false positives.
    ``feature_has_rule`` indicates whether one of the existing ``rules`` tests the same feature
    and could be adjusted instead.
    """
    family_stats = members.groupBy("family").agg(
        F.count("*").alias("request_count"),
        F.avg("score").alias("mean_score"),
        F.min("request_id").alias("example_request_id"),
    )
    summary = family_stats.join(_distinctive_traits(candidates), "family", "left")
    return summary.join(_best_rules(candidates, rules), "family", "left")
