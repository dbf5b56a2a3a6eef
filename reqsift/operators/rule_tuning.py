"""Rule selection and weight tuning on labelled traffic.

Each search scans the traffic once and checkpoints the counts per firing pattern. Every iteration
aggregates those counts and collects only the best candidate to the driver.
"""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import typed_literal, total
from reqsift.operators import firings, metrics
from reqsift.operators.rules import DEFAULT_THRESHOLD, SEVERITY_WEIGHTS, severity_weight
from reqsift.sources.tables import create_literal_table
from reqsift.sources.workspace import materialize

# A tuned rule is either disabled (weight 0) or assigned one of the severity weights.
WEIGHT_CHOICES = (0, *sorted(SEVERITY_WEIGHTS.values()))
INTERCEPT = "intercept"


def select_rules_greedily(vectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Greedily select blocking rules by marginal gain (new true positives minus new false
    positives) until no rule has a positive gain. Ties are broken by lowest rule id."""
    patterns = firings.count_patterns(vectors, rules, pooled=True)
    patterns = materialize(patterns.select("fired.rule_id", *metrics.CLASS_COUNTS))
    gain = F.col("attack_rows") - F.col("normal_rows")
    sums = [F.sum(name).alias(name) for name in ("attack_rows", "normal_rows")]
    selected = []
    while True:
        selected_ids = typed_literal([row.rule_id for row in selected], "array<string>")
        best = (
            patterns.filter(~F.arrays_overlap("rule_id", selected_ids))
            .withColumn("rule_id", F.explode("rule_id"))
            .groupBy("rule_id")
            .agg(*sums)
            .filter(gain > 0)
            .orderBy(gain.desc(), "rule_id")
            .first()
        )
        if best is None:
            break
        selected.append(best)
    return create_literal_table(
        vectors.sparkSession,
        [(step, *row) for step, row in enumerate(selected, 1)],
        "step_no int, rule_id string, new_attacks bigint, new_false_alarms bigint",
    )


def _current_weight(
    overrides: Mapping[str, int], rule_id: Column, start_weight: Column
) -> Column:
    lookup = typed_literal(overrides, "map<string, int>")
    return F.coalesce(F.try_element_at(lookup, rule_id), start_weight)


def tune_weights(
    vectors: DataFrame, rules: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Tune weights by greedy coordinate descent, applying the update that most reduces errors
    until none does. Ties are broken by lowest rule id, then lowest weight."""
    patterns = materialize(firings.count_patterns(vectors, rules, pooled=True))
    score = F.col("score")
    misclassified = F.when(score >= threshold, F.col("normal_rows")).otherwise(
        F.col("attack_rows")
    )
    start_errors = errors = patterns.agg(total(misclassified)).first()[0]

    new_score = score - F.col("weight") + F.col("new_weight")
    alarm_delta = (new_score >= threshold).cast("int") - (score >= threshold).cast(
        "int"
    )
    gain = F.sum(alarm_delta * (F.col("attack_rows") - F.col("normal_rows"))).alias(
        "saving"
    )
    candidate_weights = F.explode(F.lit(list(WEIGHT_CHOICES))).alias("new_weight")
    overrides: dict[str, int] = {}

    def reweight(rule: Column) -> Column:
        return rule.withField(
            "weight", _current_weight(overrides, rule.rule_id, rule.weight)
        )

    while True:
        best = (
            patterns.select(
                *metrics.CLASS_COUNTS, F.transform("fired", reweight).alias("fired")
            )
            .withColumn("score", firings.sum_fired_weights("fired"))
            .select("*", F.inline("fired"))
            .select("*", candidate_weights)
            .groupBy("rule_id", "new_weight")
            .agg(gain)
            .orderBy(F.desc("saving"), "rule_id", "new_weight")
            .first()
        )
        if best is None or best.saving <= 0:
            break
        overrides[best.rule_id] = best.new_weight
        errors -= best.saving

    start_weight = severity_weight("severity")
    return rules.select(
        "rule_id",
        start_weight.alias("start_weight"),
        _current_weight(overrides, F.col("rule_id"), start_weight).alias(
            "final_weight"
        ),
        F.lit(start_errors).cast("long").alias("start_errors"),
        F.lit(errors).cast("long").alias("final_errors"),
    )


def _fit_logistic_regression(
    examples: DataFrame, rule_ids: list[str], penalty: float
) -> dict[str, float]:
    """Fit rule weights and an intercept on examples with ``fired``, ``label`` and ``rows``."""
    label_counts = Counter(dict(examples.groupBy("label").agg(F.sum("rows")).collect()))
    n_normal = label_counts[metrics.NORMAL]
    n_attack = label_counts[metrics.ATTACK]
    if not (n_normal and n_attack):
        # With a single class the loss has no minimum, so smooth the log-odds to keep them finite.
        return {INTERCEPT: math.log((n_attack + 0.5) / (n_normal + 0.5))}
    if not rule_ids:
        return {INTERCEPT: math.log(n_attack / n_normal)}
    encoder = CountVectorizerModel.from_vocabulary(rule_ids, "fired", "features")
    model = LogisticRegression(
        weightCol="rows", regParam=2 * penalty, standardization=False, maxIter=1000
    ).fit(encoder.transform(examples))
    weights = dict(zip(rule_ids, model.coefficients.toArray().tolist(), strict=True))
    return weights | {INTERCEPT: model.intercept}


def fit_weights(vectors: DataFrame, rules: DataFrame, penalty: float) -> DataFrame:
    """Fit a logistic regression on fired rules, returning one row per rule plus the intercept.

    Minimizes the mean log loss plus ``penalty`` times the sum of squared rule weights. Training
    on patterns weighted by row count gives the same objective as training on individual requests.
    """
    patterns = firings.count_patterns(vectors, rules, pooled=True)
    examples = patterns.select(
        F.col("fired.rule_id").alias("fired"),
        F.posexplode(F.array(*metrics.CLASS_COUNTS)).alias("label", "rows"),
    )
    examples = materialize(examples.filter(F.col("rows") > 0))
    terms = examples.withColumn("term", F.explode(F.array_append("fired", INTERCEPT)))
    # Collects only one row per model coefficient.
    term_counts = dict(terms.groupBy("term").agg(F.sum("rows")).collect())
    weights = _fit_logistic_regression(
        examples, sorted(term_counts.keys() - {INTERCEPT}), penalty
    )

    spark = vectors.sparkSession
    coefficients = create_literal_table(
        spark,
        [(term, count, weights.get(term, 0.0)) for term, count in term_counts.items()],
        "term string, fired_rows bigint, weight double",
    )
    all_terms = create_literal_table(spark, [(INTERCEPT,)], "term string").union(
        rules.select("rule_id")
    )
    return metrics.fill_missing_counts(all_terms, coefficients, ["term"])
