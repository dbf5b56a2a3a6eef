"""Evaluate and compare the rule sets that site owners maintain in a table."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.numeric import ratio, total
from reqsift.operators import firings, metrics, scoring
from reqsift.operators.firings import sum_fired_weights
from reqsift.operators.ranking import top_per_group
from reqsift.operators.rules import DEFAULT_THRESHOLD, SEVERITY_WEIGHTS, feature_columns


def verdicts(
    vectors: DataFrame, rules: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one verdict per request and rule set."""
    requests = firings.by_request(vectors, rules)
    fired = F.col("fired")
    scored = scoring.with_verdict_columns(
        requests, sum_fired_weights(fired), F.size(fired), fired.category, threshold
    )
    return scored.select("request_id", "rule_set", *scoring.VERDICT_COLUMNS)


def changed_verdicts(
    vectors: DataFrame,
    rules: DataFrame,
    old: str,
    new: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the requests flagged by exactly one of the ``old`` and ``new`` rule sets."""

    def rule_set_score(name: str) -> Column:
        return sum_fired_weights(F.filter("fired", lambda rule: rule.rule_set == name))

    compared_rules = rules.filter(F.col("rule_set").isin(old, new))
    scores = firings.by_request(vectors, compared_rules, pooled=True).select(
        "request_id",
        "label",
        rule_set_score(old).alias("old_score"),
        rule_set_score(new).alias("new_score"),
    )
    was_alarm = F.col("old_score") >= threshold
    is_alarm = F.col("new_score") >= threshold
    effect = F.when(is_alarm, "newly_flagged").otherwise("no_longer_flagged")
    return scores.filter(was_alarm != is_alarm).withColumn("effect", effect)


def evaluate_profiles(
    vectors: DataFrame, rules: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, rates and ``active_rules`` count of each engine profile."""
    enabled = F.col("active_categories")
    category = F.col("category")

    def is_active(name: Column) -> Column:
        return (
            enabled.isNull() | (F.size(enabled) == 0) | F.array_contains(enabled, name)
        )

    rule_counts = (
        profiles.join(rules.select("rule_set", category), "rule_set", "left")
        .groupBy("profile_id")
        .agg(
            F.count(F.when(is_active(category), category))
            .cast("int")
            .alias("active_rules")
        )
    )
    # Left join so that a profile's rule set is evaluated even if it has no rules.
    profile_rules = (
        profiles.select("rule_set").distinct().join(rules, "rule_set", "left")
    )
    score = sum_fired_weights(F.filter("fired", lambda rule: is_active(rule.category)))
    outcomes = (
        firings.count_patterns(vectors, profile_rules)
        .join(profiles, "rule_set")
        .withColumn("alarm", score >= F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
    )
    confusion = metrics.confusion_matrix(outcomes, F.col("alarm"), ["profile_id"])
    return metrics.with_rates(
        metrics.fill_missing_counts(rule_counts, confusion, ["profile_id"])
    )


def best_thresholds(train: DataFrame, test: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the threshold that maximizes training F1 for each rule set, and report its test F1."""
    by = ["rule_set"]
    best = (
        metrics.with_best_f1(
            metrics.sweep_thresholds(firings.count_patterns(train, rules), by), by
        )
        .filter("is_best")
        .select(
            *by,
            F.col("threshold").alias("best_threshold"),
            F.col("f1").alias("train_f1")
        )
    )
    outcomes = best.join(
        metrics.roll_up_counts(firings.count_patterns(test, rules), *by, "score"),
        by,
        "left",
    )
    confusion = metrics.confusion_matrix(
        outcomes, F.col("score") >= F.col("best_threshold"), best.columns
    )
    return metrics.with_rates(confusion).select(
        *best.columns, F.col("f1").alias("test_f1")
    )


def thresholds_within_budget(
    vectors: DataFrame, rules: DataFrame, budget_percents: Sequence[int]
) -> DataFrame:
    """Find each rule set's lowest threshold with a false positive rate within each budget."""
    by = ["rule_set", "budget_percent"]
    tn, fp, fn, tp = map(F.col, metrics.CONFUSION_COUNTS)
    within_budget = (
        metrics.sweep_thresholds(firings.count_patterns(vectors, rules), ["rule_set"])
        .withColumn("budget_percent", F.explode(F.lit(list(budget_percents))))
        .filter(100 * fp <= F.col("budget_percent") * (fp + tn))
    )
    lowest = top_per_group(within_budget, by, ["threshold"], 1)
    return lowest.select(*by, "threshold", fp, tp, ratio(tp, tp + fn).alias("recall"))


def ablation(
    vectors: DataFrame, rules: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count each rule's hits and, per class, the alarms that would not be raised without it."""
    score = F.col("score")
    is_decisive = (score >= threshold) & (score - F.col("weight") < threshold)
    effects = (
        firings.count_patterns(vectors, rules)
        .select(*metrics.CLASS_COUNTS, score, F.inline("fired"))
        .groupBy("rule_id")
        .agg(
            total(F.col("normal_rows") + F.col("attack_rows")).alias("hits"),
            total("attack_rows", is_decisive).alias("lost_attacks"),
            total("normal_rows", is_decisive).alias("saved_false_alarms"),
        )
    )
    return metrics.fill_missing_counts(
        rules.select("rule_id", "rule_set"), effects, ["rule_id"]
    )


def audit_rules(vectors: DataFrame, rules: DataFrame, scaler: DataFrame) -> DataFrame:
    """Report each rule's unscaled threshold, hit counts and audit ``findings``."""
    fired = firings.count_patterns(vectors, rules).withColumn(
        "rule_id", F.explode("fired.rule_id")
    )
    rule_hits = metrics.fill_missing_counts(
        rules, metrics.roll_up_counts(fired, "rule_id"), ["rule_id"]
    )
    normal, attack = map(F.col, metrics.CLASS_COUNTS)
    checks = {
        "unknown_feature": ~F.col("feature").isin(feature_columns(vectors)),
        "unknown_severity": ~F.col("severity").isin(*SEVERITY_WEIGHTS),
        "never_fires": normal + attack == 0,
        "mostly_false_alarms": normal > attack,
    }
    findings = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return rule_hits.join(scaler, "feature", "left").select(
        "rule_id",
        "rule_set",
        "feature",
        (F.col("threshold") * F.col("scale") + F.col("mean")).alias(
            "unscaled_threshold"
        ),
        normal.alias("normal_hits"),
        attack.alias("attack_hits"),
        findings.alias("findings"),
    )


def _co_occurrences(vectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule set's sparse co-occurrence matrix as ``rule_a``, ``rule_b``, ``both_rows``.

    To avoid exploding requests or patterns into pairs, each pattern is encoded as a vector over the
    rules in its set. Summing the vectors in which a rule fires gives that rule's matrix row.
    """
    rule_ids = F.sort_array(F.collect_list("rule_id")).alias("members")
    members = rules.groupBy("rule_set").agg(rule_ids)
    fired = F.col("fired.rule_id")
    n_rows = F.col("normal_rows") + F.col("attack_rows")
    counts = F.transform(
        "members", lambda rule: F.array_contains(fired, rule).cast("int") * n_rows
    )
    matrix_rows = (
        metrics.roll_up_counts(
            firings.count_patterns(vectors, rules), "rule_set", "fired"
        )
        .join(members, "rule_set")
        .select("rule_set", fired, array_to_vector(counts).alias("rows"))
        .withColumn("rule_a", F.explode("rule_id"))
        .groupBy("rule_set", "rule_a")
        .agg(
            vector_to_array(Summarizer.normL1(F.col("rows")))
            .cast("array<long>")
            .alias("rows")
        )
        .join(members, "rule_set")
    )
    entries = F.inline(F.arrays_zip("members", "rows")).alias("rule_b", "both_rows")
    return matrix_rows.select("rule_a", entries).filter(F.col("both_rows") > 0)


def overlap(vectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute overlap counts and Jaccard similarity for rule pairs that co-occur within a set."""
    both = F.col("both_rows")
    # The maximum of a matrix row or column is its diagonal entry: the rule's own hit count.
    hits_a, hits_b = (
        F.max(both).over(Window.partitionBy(rule)) for rule in ("rule_a", "rule_b")
    )
    return (
        _co_occurrences(vectors, rules)
        .withColumn("either_rows", hits_a + hits_b - both)
        .filter(F.col("rule_a") < F.col("rule_b"))
        .withColumn("jaccard", both / F.col("either_rows"))
    )
