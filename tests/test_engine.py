"""Tests for the anomaly scoring engine and its evaluation, using manually verified vectors."""

import pytest

from reqsift.operators import metrics, scoring
from reqsift.operators.rules import BUILT_IN_RULES, Rule, filter_by_category
from reqsift.plans import engine
from tests.comparing import report, collect_sorted_tuples
from tests.traffic import add_rows, make_df, make_vector

VECTORS = [
    make_vector(1),
    make_vector(2, query_has_sqli=2.5),
    make_vector(3, query_has_sqli=float("nan"), body_has_sqli=None),
    make_vector(4, 1, query_has_sqli=2.51),
    make_vector(5, 1, url_entropy=9.0, get_with_body=1.0),
    make_vector(6, 0, url_entropy=9.0, body_entropy=9.0, method_suspicious=1.0),
]


def verdicts(vectors_df, *args):
    scored_df = scoring.with_verdicts(vectors_df, *args).orderBy("request_id")
    return [tuple(row) for row in scored_df.select(*scoring.VERDICT_COLUMNS).collect()]


def test_rules_fire_strictly_above_threshold_and_ignore_null_and_nan(spark):
    assert verdicts(make_df(spark, "test_vectors", VECTORS)) == [
        *[(0, 0, 0, "clean")] * 3,
        (1, 5, 1, "SQL Injection"),
        (0, 4, 2, "Protocol Anomaly, Entropy Anomaly"),
        (1, 7, 3, "Scanner, Entropy Anomaly"),
    ]


def test_skips_rules_with_missing_feature_column(spark):
    vectors_df = make_df(spark, "test_vectors", VECTORS[-1:])
    assert verdicts(vectors_df.drop("method_suspicious"), BUILT_IN_RULES, 4) == [
        (1, 4, 2, "Entropy Anomaly")
    ]
    assert verdicts(vectors_df.select("request_id")) == [(0, 0, 0, "clean")]
    assert scoring.matches(vectors_df.select("request_id")).isEmpty()


def test_attack_types_are_ordered_by_first_fired_rule_per_category(spark):
    rules = [
        Rule(str(index), "url_entropy", threshold, "unheard of", "test", category)
        for index, (threshold, category) in enumerate(
            [(99, "A"), (1, "B"), (1, "A"), (1, "B")]
        )
    ]
    assert verdicts(make_df(spark, "test_vectors", VECTORS[-1:]), rules) == [
        (0, 3, 3, "B, A")
    ]


def test_filter_by_category_selects_rules_and_defaults_to_all():
    assert filter_by_category(BUILT_IN_RULES, None) == filter_by_category(
        BUILT_IN_RULES, []
    )
    assert sum(rule.weight for rule in filter_by_category(BUILT_IN_RULES, None)) == 77
    assert len(filter_by_category(BUILT_IN_RULES, ["Encoding Evasion"])) == 6


def test_rates_and_class_report_for_known_confusion_matrix(spark):
    confusion_df = spark.createDataFrame(
        [(6208, 992, 2356, 2657)], list(metrics.CONFUSION_COUNTS)
    )
    rates = metrics.with_rates(confusion_df).select(*metrics.RATES).first()
    assert tuple(rates) == pytest.approx(
        (0.7259, 0.7281, 0.53, 0.6135, 0.1378, 0.47), abs=5e-5
    )
    expected = [
        ("normal", 0.7249, 0.8622, 0.7876, 7200),
        ("attack", 0.7281, 0.5300, 0.6135, 5013),
        ("accuracy", None, None, 0.7259, 12213),
        ("macro avg", 0.7265, 0.6961, 0.7006, 12213),
        ("weighted avg", 0.7262, 0.7259, 0.7161, 12213),
    ]
    for row, expected_row in zip(
        metrics.class_report(confusion_df).collect(), expected, strict=True
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=5e-5)


def test_sweep_breaks_ties_by_lowest_threshold(spark):
    counts_df = spark.createDataFrame(
        [(0, 5, 0), (4, 0, 5)], ["score", *metrics.CLASS_COUNTS]
    )
    sweep_df = metrics.sweep_report(counts_df)
    assert collect_sorted_tuples(sweep_df.select("threshold", "is_best")) == [
        (n, n == 1) for n in range(6)
    ]


def test_roc_auc_does_not_overflow_on_trillions_of_rows(spark):
    rows = [("all", 0.1, 3 * 10**12, 10**12), ("all", 0.9, 10**12, 3 * 10**12)]
    counts_df = spark.createDataFrame(rows, ["group", "score", *metrics.CLASS_COUNTS])
    assert metrics.roc_auc(counts_df, "score", ["group"]).first().roc_auc == 0.75


@pytest.mark.parametrize("sweep_only", [False, True])
def test_evaluation_writes_results(spark, tmp_path, sweep_only):
    data_dir = add_rows(tmp_path, test_vectors=VECTORS)
    output_dir = tmp_path / "out"
    result_df = engine.evaluate_score_engine(
        spark, data_dir, output_dir, threshold=4, sweep_only=sweep_only
    )
    assert tuple(result_df.first())[:5] == (4, 3, 1, 0, 2)
    expected = {"metrics", "class_report", "threshold_sweep"}
    if not sweep_only:
        expected |= {"predictions", "score_histogram", "attack_types"}
        predictions_df = spark.read.parquet(str(output_dir / "predictions.parquet"))
        assert set(predictions_df.columns) == {*VECTORS[0], *scoring.VERDICT_COLUMNS}
    assert {path.stem for path in output_dir.glob("*.parquet")} == expected
    assert report(output_dir, "class_counts") == {"normal_rows": 4, "attack_rows": 2}
    assert len(report(output_dir, "rules")) == 23


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="test_vectors"):
        engine.evaluate_score_engine(spark, tmp_path)
