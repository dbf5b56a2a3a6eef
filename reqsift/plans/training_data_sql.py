"""DuckDB reference queries for the splitting, scaling and profiling jobs."""

from reqsift.plans.shared_sql import (
    FEATURE_NAMES,
    class_counts,
    feature_matrix,
    unpivot_features_sql,
    divide_half_even,
    scaled_features_sql,
)

_REQUEST_VALUES = unpivot_features_sql(
    feature_matrix("parsed_requests", "request_id, captured_at")
)
_TRAIN_VALUES = unpivot_features_sql("train_vectors")
_SCALER_AGGREGATES = (
    "avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale"
)


def _split_balance_sql(table: str, holdout_name: str) -> str:
    return f"""
WITH classes AS (SELECT {class_counts()} FROM {table}), sides AS (
    SELECT split, round(normal_rows * fifths / 5)::BIGINT AS normal_rows,
        round(attack_rows * fifths / 5)::BIGINT AS attack_rows
    FROM classes, (VALUES ('train', 4), ('{holdout_name}', 1)) AS t(split, fifths))
SELECT split, normal_rows + attack_rows AS row_count, normal_rows, attack_rows,
    {divide_half_even("attack_rows", "row_count", 4)} AS attack_ratio
FROM sides"""


TRAIN_TEST_BALANCE = _split_balance_sql("parsed_requests", "test")
VALIDATION_BALANCE = _split_balance_sql("train_vectors", "validation")

FITTED_SCALER = f"""
SELECT feature, position, {_SCALER_AGGREGATES}
FROM {FEATURE_NAMES} LEFT JOIN {_REQUEST_VALUES} USING (feature) GROUP BY feature, position"""

SCALED_FEATURES = (
    f"SELECT * FROM {scaled_features_sql(feature_matrix('parsed_requests'))}"
)

SCALER_AFTER_EACH_BATCH = f"""
WITH batches AS (SELECT unnest([1, 2, 3]) AS batch_no), seen AS (
    SELECT * FROM batches JOIN {_REQUEST_VALUES} ON batch_no >= CASE
        WHEN captured_at < TIMESTAMPTZ '2025-03-08 00:00:00+00' THEN 1
        WHEN captured_at < TIMESTAMPTZ '2025-03-13 00:00:00+00' THEN 2 ELSE 3 END)
SELECT batch_no, feature, count(value) AS row_count, {_SCALER_AGGREGATES}
FROM (FROM batches, {FEATURE_NAMES}) LEFT JOIN seen USING (batch_no, feature)
GROUP BY batch_no, feature"""

FEATURE_VARIANCES = f"""
SELECT feature, count(value) AS value_count,
    if(value_count > 1 AND min(value) = max(value), 0, var_samp(value)) AS variance,
    count(DISTINCT value) > 1 AS is_useful
FROM {FEATURE_NAMES} LEFT JOIN {_TRAIN_VALUES} USING (feature) GROUP BY feature"""

CLASS_WEIGHTS = """
SELECT label, count(*) AS row_count, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM train_vectors GROUP BY label"""

FEATURE_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM {_TRAIN_VALUES})
SELECT feature, {class_counts()},
    (sum(mid_rank) FILTER (label = 1) - attack_rows * (attack_rows + 1) / 2)
        / nullif(normal_rows * attack_rows, 0) AS roc_auc,
    greatest(roc_auc, 1 - roc_auc) AS strength
FROM {FEATURE_NAMES} LEFT JOIN ranked USING (feature) GROUP BY feature"""

FEATURE_DRIFT = f"""
WITH pooled AS (
    SELECT feature, value, true AS is_train FROM {_TRAIN_VALUES}
    UNION ALL SELECT feature, value, false FROM {unpivot_features_sql("test_vectors")}
), curves AS (
    SELECT *,
        count(*) FILTER (is_train) OVER up_to / nullif(count(*) FILTER (is_train) OVER whole, 0)
        - count(*) FILTER (NOT is_train) OVER up_to
            / nullif(count(*) FILTER (NOT is_train) OVER whole, 0) AS gap,
        min(value) FILTER (is_train) OVER whole AS lowest,
        max(value) FILTER (is_train) OVER whole AS highest
    FROM pooled
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, max(abs(gap)) AS ks_distance,
    if(ks_distance IS NULL, NULL, count(*) FILTER (value NOT BETWEEN lowest AND highest))
        AS outside_range
FROM {FEATURE_NAMES} LEFT JOIN curves USING (feature) GROUP BY feature"""
