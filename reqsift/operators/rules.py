"""Threshold rules on scaled features, and their translation into Spark expressions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.functions.numeric import typed_literal
from reqsift.sources.tables import create_literal_table

# Weight that a fired rule adds to the anomaly score. Unknown severities default to LOW.
SEVERITY_WEIGHTS = {"CRITICAL": 5, "HIGH": 3, "MEDIUM": 2, "LOW": 1}
# Minimum score to classify a request as an attack. One critical rule is enough to reach it.
DEFAULT_THRESHOLD = 5
# Categories that map to a different group in the rule catalogue.
CATALOGUE_GROUPS = {"Protocol Anomaly": "Encoding Evasion"}


class Rule(NamedTuple):
    """A rule that fires when the scaled ``feature`` is strictly greater than ``threshold``."""

    rule_id: str
    feature: str
    threshold: float
    severity: str
    message: str
    category: str
    rule_set: str = "built_in"

    @property
    def weight(self) -> int:
        return SEVERITY_WEIGHTS.get(self.severity, SEVERITY_WEIGHTS["LOW"])

    @property
    def condition(self) -> str:
        """The Spark SQL predicate. NaN maps to null because Spark orders it above every number."""
        column = self.feature.replace("`", "``")
        return f"nanvl(`{column}`, NULL) > {float(self.threshold)!r}D"


# Built-in rules by category, in the order they are listed in verdicts. Each entry is:
# id, feature, threshold in standard deviations, severity, message.
_BUILT_IN = {
    "SQL Injection": [
        ("942100", "query_has_sqli", 2.5, "CRITICAL", "The query holds SQL syntax"),
        ("942200", "body_has_sqli", 2.5, "CRITICAL", "The body holds SQL syntax"),
        ("942300", "cookie_has_sqli", 0.5, "CRITICAL", "The cookie holds SQL syntax"),
        (
            "942400",
            "query_num_special",
            0.5,
            "HIGH",
            "The query is rich in quotes and brackets",
        ),
    ],
    "XSS": [
        (
            "941100",
            "query_has_xss",
            6.41,
            "CRITICAL",
            "The query holds script or markup",
        ),
        ("941200", "body_has_xss", 6.44, "CRITICAL", "The body holds script or markup"),
        (
            "941300",
            "cookie_has_xss",
            0.5,
            "CRITICAL",
            "The cookie holds script or markup",
        ),
    ],
    "Path Traversal": [
        (
            "930100",
            "query_has_traversal",
            12.33,
            "CRITICAL",
            "The query reaches for system files",
        ),
        (
            "930200",
            "body_has_traversal",
            12.82,
            "CRITICAL",
            "The body reaches for system files",
        ),
    ],
    "Encoding Evasion": [
        (
            "920100",
            "query_has_encoding",
            0.86,
            "HIGH",
            "The query uses percent escapes",
        ),
        ("920200", "body_has_encoding", 0.85, "HIGH", "The body uses percent escapes"),
        (
            "920300",
            "url_has_double_encoding",
            2.998,
            "HIGH",
            "The URL escapes a percent sign",
        ),
        ("920400", "url_num_percent", 0.44, "MEDIUM", "The URL has many percent signs"),
        (
            "920500",
            "query_num_percent",
            0.44,
            "MEDIUM",
            "The query has many percent signs",
        ),
        (
            "920600",
            "body_num_percent",
            0.44,
            "MEDIUM",
            "The body has many percent signs",
        ),
    ],
    "Protocol Anomaly": [
        (
            "920700",
            "content_length_mismatch",
            0.5,
            "HIGH",
            "A body comes with length 0",
        ),
        (
            "920800",
            "post_no_content_type",
            0.5,
            "MEDIUM",
            "A POST names no content type",
        ),
        ("920900", "get_with_body", 0.5, "MEDIUM", "A GET carries a body"),
    ],
    "Scanner": [
        (
            "913100",
            "url_has_risky_ext",
            0.07,
            "HIGH",
            "The URL ends like a script or program",
        ),
        (
            "913200",
            "method_suspicious",
            0.5,
            "HIGH",
            "The method is one that probes use",
        ),
    ],
    "Entropy Anomaly": [
        ("980100", "url_entropy", 1.704, "MEDIUM", "The URL looks unusually random"),
        ("980200", "query_entropy", 1.9, "MEDIUM", "The query looks unusually random"),
        ("980300", "body_entropy", 1.876, "MEDIUM", "The body looks unusually random"),
    ],
}
BUILT_IN_RULES = tuple(
    Rule(*entry, category)
    for category, entries in _BUILT_IN.items()
    for entry in entries
)


def severity_weight(severity_col: str) -> Column:
    """Map a severity column to its weight, defaulting to the LOW weight."""
    weights = F.create_map(
        *[F.lit(item) for pair in SEVERITY_WEIGHTS.items() for item in pair]
    )
    return F.coalesce(
        F.try_element_at(weights, severity_col), F.lit(SEVERITY_WEIGHTS["LOW"])
    )


def filter_by_category(
    rules: Sequence[Rule], categories: Collection[str] | None
) -> list[Rule]:
    """Return the rules in the given categories, or all rules if no categories are given."""
    return [rule for rule in rules if not categories or rule.category in categories]


def feature_columns(vectors: DataFrame) -> list[str]:
    """Return the columns that rules can use: all numeric columns except the id and the label."""
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [
        name
        for name, dtype in vectors.dtypes
        if dtype in numeric_types and name not in ("request_id", "label")
    ]


def applicable_rules(rules: Sequence[Rule], vectors: DataFrame) -> list[Rule]:
    """Return the rules that have a threshold and whose feature exists in ``vectors``."""
    features = set(feature_columns(vectors))
    return [
        rule
        for rule in rules
        if rule.feature in features and rule.threshold is not None
    ]


def fired_indices(
    rules: Sequence[Rule], indices: Sequence[int] | None = None
) -> Column:
    """Return the indices of the ``rules`` that fire on a row, optionally limited to ``indices``."""
    indices = range(len(rules)) if indices is None else indices
    exprs = [f"IF({rules[index].condition}, {index}, -1)" for index in indices]
    return F.expr(f"array_remove(array({', '.join(exprs) or -1}), -1)")


def as_literal(rules: Sequence[Rule], *fields: str) -> Column:
    """Convert rules to a literal array of structs with the given string fields, then ``weight``."""
    records = [
        {name: getattr(rule, name) for name in (*fields, "weight")} for rule in rules
    ]
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    return typed_literal(records, f"array<struct<{fields_ddl}, weight: int>>")


def catalogue(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return the rules as a DataFrame, including each rule's catalogue group."""
    rows = [
        (r.rule_id, CATALOGUE_GROUPS.get(r.category, r.category), r.category)
        + (r.feature, r.threshold, r.severity, r.weight)
        for r in rules
    ]
    return create_literal_table(
        spark,
        rows,
        "rule_id string, rule_group string, category string, "
        "feature string, threshold double, severity string, weight int",
    )
