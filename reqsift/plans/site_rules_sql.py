"""DuckDB reference queries for the rule set jobs."""

from reqsift.plans.shared_sql import CLASSIFICATION_METRICS, rule_hits_sql

_RULES = """(
    SELECT *,
        CASE severity WHEN 'CRITICAL' THEN 5 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END
        AS weight
    FROM site_rules)"""
_TEST_FIRINGS = rule_hits_sql("test_vectors", _RULES)


def _scores_sql(vectors: str) -> str:
    return f"""(
    WITH categories AS (
        SELECT request_id, rule_set, category, min(rule_id) AS first_rule, sum(weight) AS points,
            count(*) AS rules
        FROM {rule_hits_sql(vectors, _RULES)} GROUP BY ALL)
    SELECT request_id, label, rule_set, coalesce(sum(points), 0)::INT AS score,
        coalesce(sum(rules), 0)::INT AS rules_fired,
        coalesce(string_agg(category, ', ' ORDER BY first_rule), 'clean') AS attack_types
    FROM (FROM {vectors}, (SELECT DISTINCT rule_set FROM site_rules))
    LEFT JOIN categories USING (request_id, rule_set) GROUP BY request_id, label, rule_set)"""


def _threshold_sweep_sql(vectors: str) -> str:
    return f"""(
    WITH scored AS (FROM {_scores_sql(vectors)}), steps AS (
        SELECT rule_set, unnest(range(max(score) + 2))::INT AS threshold
        FROM scored GROUP BY rule_set)
    SELECT rule_set, threshold, {CLASSIFICATION_METRICS}
    FROM (SELECT *, score >= threshold AS alarm FROM scored JOIN steps USING (rule_set))
    GROUP BY rule_set, threshold)"""


RULE_SET_VERDICTS = f"""
SELECT request_id, rule_set, (score >= 5)::INT AS predicted, score, rules_fired, attack_types
FROM {_scores_sql("test_vectors")}"""

PROFILE_QUALITY = f"""
WITH active AS (
    SELECT profile_id, rule_id FROM engine_profiles JOIN site_rules USING (rule_set)
    WHERE coalesce(len(active_categories), 0) = 0 OR list_contains(active_categories, category)
), sizes AS (
    SELECT profile_id, threshold, count(rule_id)::INT AS active_rules
    FROM engine_profiles LEFT JOIN active USING (profile_id) GROUP BY ALL
), scores AS (
    SELECT profile_id, request_id, sum(weight) AS score
    FROM active JOIN {_TEST_FIRINGS} USING (rule_id) GROUP BY ALL)
SELECT profile_id, active_rules, {CLASSIFICATION_METRICS}
FROM (
    SELECT *, coalesce(score, 0) >= coalesce(threshold, 5) AS alarm
    FROM (FROM sizes LEFT JOIN test_vectors ON true)
    LEFT JOIN scores USING (profile_id, request_id))
GROUP BY profile_id, active_rules"""

BEST_THRESHOLDS = f"""
WITH best AS (
    SELECT rule_set, threshold AS best_threshold, f1 AS train_f1 FROM {_threshold_sweep_sql("train_vectors")}
    QUALIFY row_number() OVER (PARTITION BY rule_set ORDER BY f1 DESC, threshold) = 1
), tested AS (
    SELECT rule_set, best_threshold, train_f1, {CLASSIFICATION_METRICS}
    FROM (
        SELECT *, score >= best_threshold AS alarm
        FROM best LEFT JOIN {_scores_sql("test_vectors")} USING (rule_set))
    GROUP BY rule_set, best_threshold, train_f1)
SELECT rule_set, best_threshold, train_f1, f1 AS test_f1 FROM tested"""

BUDGET_THRESHOLDS = f"""
SELECT rule_set, budget_percent, threshold, fp, tp, recall
FROM {_threshold_sweep_sql("test_vectors")}, (SELECT unnest([1, 5, 10]) AS budget_percent)
WHERE 100 * fp <= budget_percent * (fp + tn)
QUALIFY row_number() OVER (PARTITION BY rule_set, budget_percent ORDER BY threshold) = 1"""

RULE_ABLATION = f"""
WITH fired AS (
    SELECT rule_id, request_id, label,
        sum(weight) OVER (PARTITION BY request_id, rule_set) BETWEEN 5 AND 4 + weight AS decisive
    FROM {_TEST_FIRINGS})
SELECT rule_id, rule_set, count(request_id) AS hits,
    count(*) FILTER (decisive AND label = 1) AS lost_attacks,
    count(*) FILTER (decisive AND label = 0) AS saved_false_alarms
FROM site_rules LEFT JOIN fired USING (rule_id) GROUP BY rule_id, rule_set"""

RULE_HEALTH = f"""
WITH hits AS (
    SELECT rule_id, count(*) FILTER (label = 0) AS normal_hits,
        count(*) FILTER (label = 1) AS attack_hits
    FROM site_rules LEFT JOIN {_TEST_FIRINGS} USING (rule_id) GROUP BY rule_id)
SELECT rule_id, rule_set, feature, threshold * scale + mean AS unscaled_threshold,
    normal_hits, attack_hits,
    list_filter([
        if(scale IS NULL, 'unknown_feature', NULL),
        if(severity IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'), NULL, 'unknown_severity'),
        if(normal_hits + attack_hits = 0, 'never_fires', NULL),
        if(normal_hits > attack_hits, 'mostly_false_alarms', NULL)
    ], lambda finding: finding IS NOT NULL) AS findings
FROM site_rules JOIN hits USING (rule_id) LEFT JOIN saved_scaler USING (feature)"""

RULE_OVERLAP = f"""
WITH fired AS (
    SELECT request_id, rule_set, rule_id, count(*) OVER (PARTITION BY rule_id) AS hits
    FROM {_TEST_FIRINGS})
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS both_rows,
    a.hits + b.hits - count(*) AS either_rows, both_rows / either_rows AS jaccard
FROM fired a JOIN fired b USING (request_id, rule_set) WHERE a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.hits, b.hits"""

CHANGED_VERDICTS = f"""
SELECT request_id, label,
    coalesce(sum(weight) FILTER (rule_set = 'standard'), 0)::INT AS old_score,
    coalesce(sum(weight) FILTER (rule_set = 'candidate'), 0)::INT AS new_score,
    if(new_score >= 5, 'newly_flagged', 'no_longer_flagged') AS effect
FROM {_TEST_FIRINGS} GROUP BY request_id, label HAVING (old_score >= 5) <> (new_score >= 5)"""
