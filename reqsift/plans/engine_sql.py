"""DuckDB reference queries for the anomaly engine jobs."""

from reqsift.plans.shared_sql import (
    ENGINE_RULES,
    CLASSIFICATION_METRICS,
    class_counts,
    class_report,
    unpivot_features_sql,
    rule_hits_sql,
    verdicts,
)

_VERDICTS = verdicts("test_vectors")
_FIRINGS = rule_hits_sql("test_vectors")
_ALARMS = f"(SELECT label, predicted = 1 AS alarm FROM {_VERDICTS})"
_SCORE_RANGE = "(SELECT unnest(range(max(score) + 2))::INT AS step FROM scored)"

VERDICTS = f"SELECT * FROM {_VERDICTS}"

_CHOSEN_RULES = (
    f"(FROM {ENGINE_RULES} WHERE category IN ('SQL Injection', 'Encoding Evasion'))"
)
CATEGORY_VERDICTS = (
    f"SELECT * EXCLUDE (label) FROM {verdicts('test_vectors', _CHOSEN_RULES)}"
)

VERDICT_LINES = f"""
SELECT request_id, if(predicted = 1,
    printf('ATTACK (score=%d/5) | [%s] | %d rules fired', score, attack_types, rules_fired),
    printf('CLEAN  (score=%d/5)', score)) AS verdict
FROM {_VERDICTS}"""

RULE_MATCHES = f"""
SELECT request_id, rule_id, feature, value AS observed, category, severity, weight, message
FROM {_FIRINGS}"""

RULE_HITS = f"""
SELECT rule_id, if(category = 'Protocol Anomaly', 'Encoding Evasion', category) AS rule_group,
    category, feature, threshold, severity, weight,
    count(request_id) AS hits, count(*) FILTER (label = 1) AS attack_hits
FROM {ENGINE_RULES} LEFT JOIN (SELECT rule_id, request_id, label FROM {_FIRINGS}) USING (rule_id)
GROUP BY ALL"""

ATTACK_TYPE_COUNTS = f"""
SELECT category, count(DISTINCT request_id) AS request_count
FROM (FROM {_FIRINGS} QUALIFY sum(weight) OVER (PARTITION BY request_id) >= 5) GROUP BY category"""

THRESHOLD_SWEEP = f"""
WITH scored AS (FROM {_VERDICTS}), measured AS (
    SELECT step AS threshold, {CLASSIFICATION_METRICS}
    FROM (SELECT step, label, score >= step AS alarm FROM scored, {_SCORE_RANGE}) GROUP BY step)
SELECT threshold, precision, recall, f1, accuracy,
    row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM measured"""

SCORE_HISTOGRAM = f"""
WITH scored AS (FROM {_VERDICTS})
SELECT step AS score, {class_counts()}
FROM {_SCORE_RANGE} LEFT JOIN scored ON scored.score = step GROUP BY step"""

CLASS_REPORT = class_report(_ALARMS)

ENGINE_METRICS = f"SELECT 5 AS threshold, {CLASSIFICATION_METRICS} FROM {_ALARMS}"

ROC_AUC = f"""
SELECT {class_counts()},
    (sum(mid_rank) FILTER (label = 1) - attack_rows * (attack_rows + 1) / 2)
        / nullif(normal_rows * attack_rows, 0) AS roc_auc
FROM (
    SELECT label,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM {_VERDICTS})"""

CALIBRATED_THRESHOLDS = f"""
WITH normal AS (
    SELECT feature, list(value ORDER BY value) AS sorted, 95 * (count(*) - 1) AS hundredths
    FROM {unpivot_features_sql("train_vectors")} WHERE label = 0 GROUP BY feature
), neighbours AS (
    SELECT *, sorted[hundredths // 100 + 1] AS low, sorted[(hundredths + 99) // 100 + 1] AS high
    FROM normal)
SELECT feature, if(regexp_matches(feature, '_num_|entropy'), 'continuous', 'binary') AS kind,
    if(kind = 'binary', (0.5 - mean) / scale,
        low + (high - low) * (hundredths % 100 / 100)) AS threshold
FROM saved_scaler SEMI JOIN {ENGINE_RULES} USING (feature) LEFT JOIN neighbours USING (feature)"""

_CALIBRATED_RULES = f"""(
    SELECT * FROM (SELECT * EXCLUDE (threshold) FROM {ENGINE_RULES})
    JOIN ({CALIBRATED_THRESHOLDS}) USING (feature))"""

RECALIBRATION_METRICS = f"""
SELECT 'built_in' AS variant, {CLASSIFICATION_METRICS} FROM {_ALARMS}
UNION ALL
SELECT 'calibrated', {CLASSIFICATION_METRICS}
FROM (SELECT label, predicted = 1 AS alarm FROM {verdicts("test_vectors", _CALIBRATED_RULES)})"""
