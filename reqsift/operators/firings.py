"""Evaluate a rule table to find which rules fire on each request.

Small rule tables are compiled into column expressions evaluated in the scan stage, avoiding a
shuffle. Larger ones are joined with the feature values instead. Both produce a ``fired`` array
with the id, set, category and weight of each fired rule, sorted by id and empty if none fire.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.operators import metrics
from reqsift.operators.rules import (
    Rule,
    applicable_rules,
    as_literal,
    feature_columns,
    fired_indices,
    severity_weight,
)
from reqsift.sources.tables import create_literal_table, collect_if_small

MAX_COMPILED_RULES = 2_000

_POOLED_RULE_SET = "all"
_RULE_FIELDS = ("rule_id", "rule_set", "category")


def sum_fired_weights(fired: Column | str) -> Column:
    """Sum the weights in an array of fired rules."""
    return F.aggregate(fired, F.lit(0), lambda score, rule: score + rule.weight)


def by_request(vectors: DataFrame, rules: DataFrame, pooled: bool = False) -> DataFrame:
    """Return ``request_id``, ``label``, ``rule_set`` and ``fired`` per request and rule set.

    With ``pooled``, all rules are evaluated as one set, giving one row per request.
    """
    if collected_rules := _collect_rules_if_small(rules):
        compiled = _CompiledRuleSets(vectors, collected_rules, pooled)
        return compiled.unfold(vectors.select("request_id", "label", *compiled.columns))
    return _evaluate_with_join(vectors, rules, pooled)


def count_patterns(
    vectors: DataFrame, rules: DataFrame, pooled: bool = False
) -> DataFrame:
    """Count requests per class by ``rule_set`` and ``fired``, with each combination's ``score``.

    Most rule metrics depend only on which rules fired together, and there are far fewer distinct
    combinations than requests. A combination may span several rows.
    """
    if collected_rules := _collect_rules_if_small(rules):
        compiled = _CompiledRuleSets(vectors, collected_rules, pooled)
        counts = compiled.unfold(metrics.count_by_class(vectors, *compiled.columns))
    else:
        counts = metrics.count_by_class(
            _evaluate_with_join(vectors, rules, pooled), "rule_set", "fired"
        )
    return counts.withColumn("score", sum_fired_weights("fired"))


def _collect_rules_if_small(rules: DataFrame) -> list[Rule]:
    rows = collect_if_small(rules.select(*Rule._fields), MAX_COMPILED_RULES)
    return [Rule(*row) for row in rows or []]


class _CompiledRuleSets:
    """Rule sets compiled to one column each, holding the indices of the rules that fire."""

    def __init__(self, vectors: DataFrame, rules: Sequence[Rule], pooled: bool):
        self._rules = sorted(applicable_rules(rules, vectors))
        indices_by_set = {
            _POOLED_RULE_SET if pooled else rule.rule_set: [] for rule in rules
        }
        for index, rule in enumerate(self._rules):
            indices_by_set[_POOLED_RULE_SET if pooled else rule.rule_set].append(index)
        self._names = {
            f"_set_{set_index}": name for set_index, name in enumerate(indices_by_set)
        }
        self.columns = [
            fired_indices(self._rules, indices_by_set[name]).alias(column)
            for column, name in self._names.items()
        ]

    def unfold(self, df: DataFrame) -> DataFrame:
        """Unpivot the rule set columns into rows of ``rule_set`` and ``fired``."""
        stack_args = [
            arg for column, name in self._names.items() for arg in (F.lit(name), column)
        ]
        stacked = F.stack(F.lit(len(self._names)), *stack_args).alias(
            "rule_set", "fired"
        )
        unpivoted = df.select("*", stacked).drop(*self._names)
        rule_lookup = as_literal(self._rules, *_RULE_FIELDS)
        return unpivoted.withColumn(
            "fired", F.transform("fired", lambda index: rule_lookup[index])
        )


def _evaluate_with_join(
    vectors: DataFrame, rules: DataFrame, pooled: bool
) -> DataFrame:
    """Join feature values with the rules that test them.

    Every request and rule set also gets a sentinel feature with an empty name, so each pair appears
    even if no rule fires. Feature names have low cardinality, so the join key is salted.
    """
    spark = vectors.sparkSession
    features = feature_columns(vectors)
    num_salts = spark.sparkContext.defaultParallelism
    feature_map = F.map_from_arrays(
        F.lit(["", *features]), F.array(F.lit(1.0), *features)
    )
    feature_values = vectors.select(
        "request_id",
        "label",
        F.pmod(F.xxhash64("request_id"), F.lit(num_salts)).alias("salt"),
        F.explode(feature_map).alias("feature", "value"),
    )
    conditions = rules.filter(F.col("feature").isin(features)).select(
        (F.lit(_POOLED_RULE_SET) if pooled else F.col("rule_set")).alias("rule_set"),
        "feature",
        "threshold",
        F.struct(*_RULE_FIELDS, severity_weight("severity").alias("weight")).alias(
            "rule"
        ),
    )
    rule_sets = (
        create_literal_table(spark, [(_POOLED_RULE_SET,)], "rule_set string")
        if pooled
        else rules
    )
    sentinels = rule_sets.select(
        "rule_set", F.lit("").alias("feature"), F.lit(0.0).alias("threshold")
    )
    salted_conditions = conditions.unionByName(
        sentinels.distinct(), allowMissingColumns=True
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    return (
        feature_values.join(salted_conditions, ["feature", "salt"])
        .filter(~F.isnan("value") & (F.col("value") > F.col("threshold")))
        .groupBy("request_id", "label", "rule_set")
        .agg(F.sort_array(F.collect_list("rule")).alias("fired"))
    )
