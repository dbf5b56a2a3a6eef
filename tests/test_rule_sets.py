"""Tests for both rule table execution strategies, and for rule optimization against brute force."""

import itertools
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reqsift.operators import firings, rule_sets
from reqsift.plans import site_rules
from reqsift.sources.schemas import FEATURES
from tests.comparing import collect_sorted_tuples
from tests.traffic import add_rows, make_df, make_site_rule, make_vector


@pytest.fixture(params=["odd_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def build_rule_hit_matrix(data_dir, rule_set=None):
    """Return the rules sorted by ID, a boolean hit matrix (training rows x rules), and labels."""
    vectors = pd.read_parquet(Path(data_dir) / "train_vectors.parquet")
    rules = pd.read_parquet(Path(data_dir) / "site_rules.parquet").sort_values(
        "rule_id"
    )
    rules = rules[rules.rule_set == rule_set] if rule_set else rules
    values = (
        vectors[list(FEATURES)].reindex(columns=rules.feature).to_numpy(dtype=float)
    )
    return rules, values > rules.threshold.to_numpy(), vectors.label.to_numpy()


def test_evaluates_max_number_of_compiled_rules(spark):
    num_rules = firings.MAX_COMPILED_RULES
    rules = [
        make_site_rule(f"{n:06d}", FEATURES[n % 50], n, rule_set=f"{n % 2}")
        for n in range(num_rules)
    ]
    vectors_df = make_df(spark, "test_vectors", [make_vector(1, url_length=1e6)])
    verdicts_df = rule_sets.verdicts(
        vectors_df.repartition(1), make_df(spark, "site_rules", rules)
    )
    assert collect_sorted_tuples(verdicts_df.select("rule_set", "rules_fired")) == [
        ("0", num_rules // 50),
        ("1", 0),
    ]


def test_greedy_selection_matches_brute_force(spark, data):
    rules, hits, labels = build_rule_hit_matrix(data)
    expected = []
    while True:
        true_positives = hits[labels == 1].sum(axis=0)
        false_positives = hits[labels == 0].sum(axis=0)
        best_idx = np.argmax(true_positives - false_positives)
        if true_positives[best_idx] <= false_positives[best_idx]:
            break
        selected = (
            rules.rule_id.iloc[best_idx],
            true_positives[best_idx],
            false_positives[best_idx],
        )
        expected.append((len(expected) + 1, *selected))
        hits, labels = hits[~hits[:, best_idx]], labels[~hits[:, best_idx]]
    assert expected
    assert (
        collect_sorted_tuples(site_rules.greedy_rule_selection(spark, data)) == expected
    )


def test_weight_tuning_matches_brute_force(spark, data):
    rules, hits, labels = build_rule_hit_matrix(data, "standard")
    initial_weights = [
        {"CRITICAL": 5, "HIGH": 3, "MEDIUM": 2}.get(name, 1) for name in rules.severity
    ]

    def count_errors(weights):
        return int(((hits @ np.array(weights) >= 5) != labels).sum())

    weights = initial_weights
    while True:
        updates = itertools.product(range(len(weights)), [0, 1, 2, 3, 5])
        best_weights = min(
            ([*weights[:i], weight, *weights[i + 1 :]] for i, weight in updates),
            key=count_errors,
        )
        if count_errors(best_weights) >= count_errors(weights):
            break
        weights = best_weights
    assert weights != initial_weights
    assert collect_sorted_tuples(site_rules.tune_rule_weights(spark, data)) == [
        (*row, count_errors(initial_weights), count_errors(weights))
        for row in zip(rules.rule_id, initial_weights, weights, strict=True)
    ]


def test_learned_weights_reach_same_loss_as_newtons_method(spark, data):
    rules, hits, labels = build_rule_hit_matrix(data, "standard")
    inputs = np.column_stack([hits, np.ones(len(hits))])
    l2_penalty = np.append(np.full(len(rules), 0.0005), 0)

    def objective(weights):
        margins = inputs @ weights
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty @ weights**2
        )

    newton_weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ newton_weights))
        gradient = (
            inputs.T @ (probs - labels) / len(labels) + 2 * l2_penalty * newton_weights
        )
        hessian = inputs.T * (probs * (1 - probs)) @ inputs / len(labels)
        newton_weights -= np.linalg.solve(hessian + np.diag(2 * l2_penalty), gradient)

    rows_by_term = {
        row.term: row for row in site_rules.learn_rule_weights(spark, data).collect()
    }
    ordered_rows = [rows_by_term.pop(term) for term in [*rules.rule_id, "intercept"]]
    assert not rows_by_term
    assert [row.fired_rows for row in ordered_rows] == inputs.sum(axis=0).tolist()
    assert (
        objective(np.array([row.weight for row in ordered_rows]))
        < objective(newton_weights) + 1e-5
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [0, 1, 1]])
def test_optimizers_handle_rules_that_never_fire(spark, tmp_path, labels):
    vectors = [
        make_vector(request_id, label) for request_id, label in enumerate(labels)
    ]
    data_dir = add_rows(
        tmp_path, train_vectors=vectors, site_rules=[make_site_rule("1", "url_length")]
    )
    assert site_rules.greedy_rule_selection(spark, data_dir).isEmpty()
    assert collect_sorted_tuples(site_rules.tune_rule_weights(spark, data_dir)) == [
        ("1", 3, 3, *[sum(labels)] * 2)
    ]
    rule, intercept = collect_sorted_tuples(
        site_rules.learn_rule_weights(spark, data_dir)
    )
    assert (rule, intercept[:2]) == (("1", 0, 0.0), ("intercept", len(labels)))
    assert np.isfinite(intercept[2])
