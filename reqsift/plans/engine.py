"""Jobs that run, explain, evaluate and calibrate the anomaly engine with its built-in rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators import blind_spots, calibration, metrics, scaling, scoring
from reqsift.operators.rules import (
    BUILT_IN_RULES,
    DEFAULT_THRESHOLD,
    applicable_rules,
    filter_by_category,
)
from reqsift.operators.splitting import DEFAULT_SEED
from reqsift.sources.results import ResultFolder
from reqsift.sources.tables import read_table
from reqsift.sources.workspace import materialize


def _read_test_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_vectors")


def _score_test_vectors(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return scoring.with_verdicts(
        _read_test_vectors(spark, data_dir), threshold=threshold
    )


def _counts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_by_class(_score_test_vectors(spark, data_dir), "score")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score scaled feature vectors and write them with their verdicts to ``predictions``."""
    verdicts = _score_test_vectors(spark, data_dir, threshold)
    predictions = ResultFolder(spark, output_dir).write("predictions", verdicts)
    return predictions.select("request_id", "label", *scoring.VERDICT_COLUMNS)


def score_active_categories(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = ("SQL Injection", "Encoding Evasion"),
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score requests using the rules in ``categories``, or all rules if it is empty or None."""
    rules = filter_by_category(BUILT_IN_RULES, categories)
    verdicts = scoring.with_verdicts(
        _read_test_vectors(spark, data_dir), rules, threshold
    )
    return verdicts.select("request_id", *scoring.VERDICT_COLUMNS)


def verdict_summaries(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Format each request's verdict as a one-line summary for an alert log."""
    summary = scoring.format_verdict(threshold).alias("verdict")
    return _score_test_vectors(spark, data_dir, threshold).select("request_id", summary)


def rule_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each request's score by listing matched rules and the values that triggered them."""
    return scoring.matches(_read_test_vectors(spark, data_dir)).select(
        "request_id",
        "rule_id",
        "feature",
        "observed",
        "category",
        "severity",
        "weight",
        "message",
    )


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule catalogue with hit counts to identify rules that are noisy or never match."""
    return scoring.hit_report(_read_test_vectors(spark, data_dir))


def attack_type_breakdown(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the alerts that each attack category contributes to."""
    return scoring.attack_type_counts(_score_test_vectors(spark, data_dir, threshold))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at every alert threshold and flag the best threshold."""
    return metrics.sweep_report(_counts_by_score(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and attack requests per score to show where the classes overlap."""
    return metrics.score_histogram(_counts_by_score(spark, data_dir))


def score_class_report(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages."""
    confusion = metrics.confusion_matrix(
        _counts_by_score(spark, data_dir), F.col("score") >= threshold
    )
    return metrics.class_report(confusion)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, a threshold-independent measure of score quality."""
    return metrics.sweep_thresholds(_counts_by_score(spark, data_dir)).agg(
        *metrics.area_under_roc("tn")
    )


def evaluate_score_engine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
    sweep_only: bool = False,
) -> DataFrame:
    """Score a labelled test set, write the evaluation results and return the summary metrics.

    Always writes the ``metrics``, ``class_report`` and ``threshold_sweep`` tables and the
    ``class_counts`` and ``rules`` reports. Unless ``sweep_only`` is set, also writes
    ``predictions``, ``score_histogram`` and ``attack_types``.
    """
    vectors = _read_test_vectors(spark, data_dir)
    results = ResultFolder(spark, output_dir)
    rules = applicable_rules(BUILT_IN_RULES, vectors)
    results.report(
        "rules", [rule._asdict() | {"weight": rule.weight} for rule in rules]
    )

    predictions = scoring.with_verdicts(vectors, rules, threshold)
    if not sweep_only:
        predictions = results.write("predictions", predictions)
    counts = materialize(metrics.count_by_class(predictions, "score"))
    results.report("class_counts", metrics.roll_up_counts(counts).first().asDict())

    confusion = metrics.confusion_matrix(counts, F.col("score") >= threshold)
    tables = {
        "metrics": metrics.with_rates(
            confusion.select(F.lit(threshold).alias("threshold"), "*")
        ),
        "class_report": metrics.class_report(confusion),
        "threshold_sweep": metrics.sweep_report(counts),
    }
    if not sweep_only:
        tables["score_histogram"] = metrics.score_histogram(counts)
        tables["attack_types"] = scoring.attack_type_counts(predictions)
    return results.write_all(tables)["metrics"]


def calibrate_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit thresholds for the built-in rules using the training vectors and saved scaler."""
    scaler = scaling.load(read_table(spark, data_dir, "saved_scaler"))
    return calibration.fit_thresholds(
        read_table(spark, data_dir, "train_vectors"), scaler
    )


def evaluate_recalibrated_engine(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare built-in and recalibrated rule thresholds on the held-out test set."""
    scaler = scaling.load(read_table(spark, data_dir, "saved_scaler"))
    train = read_table(spark, data_dir, "train_vectors")
    variants = {
        "built_in": BUILT_IN_RULES,
        "calibrated": calibration.recalibrate_rules(train, scaler),
    }
    return scoring.compare_variants(
        _read_test_vectors(spark, data_dir), variants, threshold
    )


def cluster_missed_attacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: int = 12,
    threshold: int = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster false negatives into attack families and propose a rule for each.

    Returns one row per family with what distinguishes it from normal traffic and the true and false
    positives its proposed rule would produce. Clustered requests are written to ``family_members``.
    """
    predicted_normal = _score_test_vectors(spark, data_dir, threshold).filter(
        F.col("predicted") == 0
    )
    false_negatives = predicted_normal.filter(F.col("label") == metrics.ATTACK)
    true_negatives = predicted_normal.filter(F.col("label") == metrics.NORMAL)
    baseline = blind_spots.feature_histogram(
        true_negatives.withColumn("family", F.lit(blind_spots.NORMAL_FAMILY))
    )
    members = blind_spots.with_families(false_negatives, baseline, families, seed)
    members = ResultFolder(spark, output_dir).write("family_members", members)
    histograms = baseline.union(blind_spots.feature_histogram(members))
    summary = blind_spots.describe_families(
        members, blind_spots.evaluate_candidate_rules(histograms, families, threshold)
    )
    return summary.orderBy(F.desc("request_count"), "family")
