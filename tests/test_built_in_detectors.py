"""Regression tests that pin the built-in rules and patterns to catch any change to them.

Expected values are deliberately duplicated rather than imported. Attack strings are synthetic.
"""

import math

from reqsift.operators.signatures import patterns
from reqsift.plans import engine, signatures
from tests.comparing import collect_sorted_tuples
from tests.traffic import add_rows, make_vector

# Maps each category to its (rule ID, feature, threshold, weight) tuples.
RULES = {
    "SQL Injection": [
        ("942100", "query_has_sqli", 2.5, 5),
        ("942200", "body_has_sqli", 2.5, 5),
        ("942300", "cookie_has_sqli", 0.5, 5),
        ("942400", "query_num_special", 0.5, 3),
    ],
    "XSS": [
        ("941100", "query_has_xss", 6.41, 5),
        ("941200", "body_has_xss", 6.44, 5),
        ("941300", "cookie_has_xss", 0.5, 5),
    ],
    "Path Traversal": [
        ("930100", "query_has_traversal", 12.33, 5),
        ("930200", "body_has_traversal", 12.82, 5),
    ],
    "Encoding Evasion": [
        ("920100", "query_has_encoding", 0.86, 3),
        ("920200", "body_has_encoding", 0.85, 3),
        ("920300", "url_has_double_encoding", 2.998, 3),
        ("920400", "url_num_percent", 0.44, 2),
        ("920500", "query_num_percent", 0.44, 2),
        ("920600", "body_num_percent", 0.44, 2),
    ],
    "Protocol Anomaly": [
        ("920700", "content_length_mismatch", 0.5, 3),
        ("920800", "post_no_content_type", 0.5, 2),
        ("920900", "get_with_body", 0.5, 2),
    ],
    "Scanner": [
        ("913100", "url_has_risky_ext", 0.07, 3),
        ("913200", "method_suspicious", 0.5, 3),
    ],
    "Entropy Anomaly": [
        ("980100", "url_entropy", 1.704, 2),
        ("980200", "query_entropy", 1.9, 2),
        ("980300", "body_entropy", 1.876, 2),
    ],
}

# (category, regex, text matching only this pattern, near miss), ordered by pattern number.
PATTERNS = [
    ("SQL Injection", r"%27|'|--|%23|#", "a--b", "a-b"),
    ("SQL Injection", r"(?i)union\s+select", "UNION\tselect", "unionselect"),
    ("SQL Injection", r"(?i)or\s+1=1", "fOR 1=1", "or 1=2"),
    (
        "SQL Injection",
        r"(?i)select\s+.*\s+from|insert\s+into|drop\s+table|update\s+.*\s+set|(exec|declare)[\s(]",
        "Drop  Table",
        "select from",
    ),
    ("XSS", r"<script>", "<script>", "<SCRIPT>"),
    ("XSS", r"(?i)javascript:", "JavaScript:", "javascript :"),
    ("XSS", r"<img.*onerror=", "<img/onerror=", "<IMG/onerror="),
    ("XSS", r"(?i)<(svg|iframe|body|input)", "<Body", "< body"),
    ("XSS", r"(?i)(alert|prompt|confirm)\(", "Prompt(", "prompt ("),
    ("XSS", r"(?i)\son[a-z]+=", "a onClick=", "aonclick="),
    (
        "CRLF Injection",
        r"(?i)(%0d|%0a|\r|\n)(set-cookie|content-length|location):",
        "\rLocation:",
        "\r location:",
    ),
    ("Parameter Tampering", r"\.\*\?", ".*?", ".*"),
    ("Parameter Tampering", r"id=\d+[^0-9&]", "id=12x", "id=12&"),
    ("Path Traversal", r"\.\./", "../", "./"),
    ("Path Traversal", r"\.\.\\", "..\\", ".\\"),
    ("Path Traversal", r"%2e%2e%2f", "%252e%252e%252f", "%252E%252E%252F"),
]


def test_each_rule_fires_only_above_its_threshold(spark, tmp_path):
    rules = [
        (category, *rule)
        for category, rule_group in RULES.items()
        for rule in rule_group
    ]
    rows, expected = [], []
    for request_id, (category, rule_id, feature, threshold, weight) in enumerate(
        rules, 1
    ):
        rows.append(make_vector(-request_id, **{feature: threshold}))
        rows.append(
            make_vector(request_id, **{feature: math.nextafter(threshold, math.inf)})
        )
        expected.append((request_id, rule_id, category, weight))
    audit = engine.rule_match_audit(spark, add_rows(tmp_path, test_vectors=rows))
    assert (
        collect_sorted_tuples(
            audit.select("request_id", "rule_id", "category", "weight")
        )
        == expected
    )


def test_no_unexpected_rules_fire(spark, tmp_path):
    extreme_vector = dict.fromkeys(make_vector(0), 99.0) | {"request_id": 1, "label": 1}
    scored = engine.score_requests(
        spark, add_rows(tmp_path, test_vectors=[extreme_vector])
    )
    assert collect_sorted_tuples(scored.select("rules_fired", "score")) == [(23, 77)]


def test_v1_and_v2_contain_expected_patterns():
    assert list(patterns(2).values()) == [regex for _, regex, _, _ in PATTERNS]
    assert list(patterns(1)) == [1, 2, 3, 5, 6, 7]


def test_each_pattern_matches_attack_but_not_near_miss(spark, tmp_path):
    rows, expected = [], []
    for pattern_no, (category, _, attack, near_miss) in enumerate(PATTERNS, 1):
        rows += [
            {"request_id": pattern_no, "body": attack},
            {"request_id": -pattern_no, "body": near_miss},
        ]
        expected.append((pattern_no, pattern_no, category))
    matches = signatures.signature_matches_v2(
        spark, add_rows(tmp_path, parsed_requests=rows)
    )
    assert (
        collect_sorted_tuples(matches.select("request_id", "pattern_no", "category"))
        == expected
    )
