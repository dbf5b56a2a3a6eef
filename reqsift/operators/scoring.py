"""Rule-based anomaly scoring: sum the weights of fired rules and alert at or above a threshold.

Rules compile to plain column expressions, so scoring is a single projection that reads only the
referenced features and supports both batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.operators import metrics
from reqsift.operators.rules import (
    BUILT_IN_RULES,
    DEFAULT_THRESHOLD,
    Rule,
    applicable_rules,
    as_literal,
    catalogue,
    fired_indices,
)

VERDICT_COLUMNS = ("predicted", "score", "rules_fired", "attack_types")
NO_ATTACK_TYPE = "clean"
TYPE_SEPARATOR = ", "


def _sum_over_fired(
    rules: Sequence[Rule], points: Callable[[Rule], int] = attrgetter("weight")
) -> Column:
    return F.expr(
        " + ".join(f"IF({rule.condition}, {points(rule)}, 0)" for rule in rules) or "0"
    )


def with_verdict_columns(
    df: DataFrame,
    score: Column,
    rules_fired: Column,
    categories: Column,
    threshold: int,
) -> DataFrame:
    """Add ``VERDICT_COLUMNS``. The ``categories`` array may contain duplicates and nulls."""
    other_columns = [name for name in df.columns if name not in VERDICT_COLUMNS]
    scored = df.withColumns({"score": score, "rules_fired": rules_fired})
    attack_types = F.array_join(F.array_distinct(categories), TYPE_SEPARATOR)
    return scored.withColumns(
        {
            "predicted": (F.col("score") >= threshold).cast("int"),
            "attack_types": F.when(F.col("rules_fired") == 0, NO_ATTACK_TYPE).otherwise(
                attack_types
            ),
        }
    ).select(*other_columns, *VERDICT_COLUMNS)


def with_verdicts(
    vectors: DataFrame,
    rules: Sequence[Rule] = BUILT_IN_RULES,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``predicted``, ``score``, ``rules_fired`` and ``attack_types`` to scaled vectors.

    Null and NaN never fire a rule, and a rule whose feature column is absent is skipped.
    """
    rules = applicable_rules(rules, vectors)
    categories = [
        F.when(F.expr(" OR ".join(rule.condition for rule in category_rules)), category)
        for category, category_rules in groupby(rules, attrgetter("category"))
    ]
    return with_verdict_columns(
        vectors,
        score=_sum_over_fired(rules),
        rules_fired=_sum_over_fired(rules, points=lambda rule: 1),
        categories=F.array(*categories).cast("array<string>"),
        threshold=threshold,
    )


def format_verdict(threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Format the verdict columns as a single alert log line."""
    alert_template = f"ATTACK (score=%s/{threshold}) | [%s] | %s rules fired"
    return F.when(
        F.col("predicted") == 1,
        F.format_string(alert_template, "score", "attack_types", "rules_fired"),
    ).otherwise(F.format_string(f"CLEAN  (score=%s/{threshold})", "score"))


def matches(vectors: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES) -> DataFrame:
    """Explode each input row by fired rule, adding the rule's fields and ``observed`` value."""
    rules = applicable_rules(rules, vectors)
    rule_index = F.col("_place")
    rule_struct = as_literal(
        rules, "rule_id", "feature", "category", "severity", "message"
    )[rule_index]
    observed = F.array(*[rule.feature for rule in rules]).cast("array<double>")[
        rule_index
    ]
    fired = vectors.withColumn("_place", F.explode(fired_indices(rules)))
    return fired.withColumns({"_rule": rule_struct, "observed": observed}).select(
        *vectors.columns, "_rule.*", "observed"
    )


def hit_report(vectors: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES) -> DataFrame:
    """Return the rule catalogue with each rule's ``hits`` and ``attack_hits``."""
    hit_counts = (
        matches(vectors, rules)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("label") == metrics.ATTACK).alias("attack_hits"),
        )
    )
    return metrics.fill_missing_counts(
        catalogue(vectors.sparkSession, rules), hit_counts, ["rule_id"]
    )


def compare_variants(
    vectors: DataFrame,
    variants: Mapping[str, Sequence[Rule]],
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and rates for each named rule set in a single scan."""
    predictions = {
        name: _sum_over_fired(applicable_rules(rules, vectors)) >= threshold
        for name, rules in variants.items()
    }
    return metrics.with_rates(
        metrics.compare_detectors(vectors, predictions, "variant")
    )


def attack_type_counts(predictions: DataFrame) -> DataFrame:
    """Count flagged requests per attack category."""
    combination_counts = (
        predictions.filter(F.col("predicted") == 1).groupBy("attack_types").count()
    )
    return (
        combination_counts.withColumn(
            "category", F.explode(F.split("attack_types", TYPE_SEPARATOR))
        )
        .filter(F.col("category") != NO_ATTACK_TYPE)
        .groupBy("category")
        .agg(F.sum("count").alias("request_count"))
    )
