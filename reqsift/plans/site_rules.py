"""Jobs that run, compare and tune the rule sets in the ``site_rules`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators import rule_sets, rule_tuning
from reqsift.operators.rules import DEFAULT_THRESHOLD
from reqsift.sources.tables import read_tables


def score_with_rule_sets(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score every request against every rule set and return the verdicts."""
    vectors, rules = read_tables(spark, data_dir, "test_vectors", "site_rules")
    return rule_sets.verdicts(vectors, rules, threshold)


def evaluate_engine_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each engine profile (a rule set, threshold and active categories)."""
    tables = read_tables(
        spark, data_dir, "test_vectors", "site_rules", "engine_profiles"
    )
    return rule_sets.evaluate_profiles(*tables)


def best_threshold_per_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each rule set's best threshold by training F1 and evaluate it on the test set."""
    tables = read_tables(spark, data_dir, "train_vectors", "test_vectors", "site_rules")
    return rule_sets.best_thresholds(*tables)


def threshold_for_alarm_budget(
    spark: SparkSession, data_dir: str, budget_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Find each rule set's lowest threshold that keeps the false positive rate within a budget."""
    vectors, rules = read_tables(spark, data_dir, "test_vectors", "site_rules")
    return rule_sets.thresholds_within_budget(vectors, rules, budget_percents)


def rule_ablation(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the true positives lost and false positives avoided by disabling each rule."""
    vectors, rules = read_tables(spark, data_dir, "test_vectors", "site_rules")
    return rule_sets.ablation(vectors, rules, threshold)


def site_rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit for misspelt, never-firing or noisy rules, which the engine would silently accept."""
    tables = read_tables(spark, data_dir, "test_vectors", "site_rules", "saved_scaler")
    return rule_sets.audit_rules(*tables)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule pairs within a set that fire on the same requests and double-count a signal."""
    return rule_sets.overlap(
        *read_tables(spark, data_dir, "test_vectors", "site_rules")
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    old: str = "standard",
    new: str = "candidate",
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return requests whose verdict would change if the ``new`` rule set replaced ``old``."""
    vectors, rules = read_tables(spark, data_dir, "test_vectors", "site_rules")
    return rule_sets.changed_verdicts(vectors, rules, old, new, threshold)


def greedy_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a short list of blocking rules from all rule sets by marginal gain."""
    vectors, rules = read_tables(spark, data_dir, "train_vectors", "site_rules")
    return rule_tuning.select_rules_greedily(vectors, rules)


def tune_rule_weights(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = "standard",
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Tune a rule set's severity weights until no single change improves the training score."""
    vectors, rules = read_tables(spark, data_dir, "train_vectors", "site_rules")
    return rule_tuning.tune_weights(
        vectors, rules.filter(F.col("rule_set") == rule_set), threshold
    )


def learn_rule_weights(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = "standard",
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit each rule's weight on the training set as its contribution to the attack log odds."""
    vectors, rules = read_tables(spark, data_dir, "train_vectors", "site_rules")
    return rule_tuning.fit_weights(
        vectors, rules.filter(F.col("rule_set") == rule_set), penalty
    )
