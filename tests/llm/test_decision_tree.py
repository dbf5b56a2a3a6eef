"""Tests for decision trees, checked against an exhaustive split search."""

import numpy as np
import pytest

from reqsift.llm import decision_tree


def gini_impurity(labels, is_low):
    sides = labels[is_low], labels[~is_low]
    return sum(len(side) * side.mean() * (1 - side.mean()) for side in sides)


@pytest.mark.parametrize("seed", range(5))
def test_every_split_minimises_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, [2, 5, 30, 1], (300, 4)).astype(np.float32)
    labels = (
        rng.random(300)
        < (features[:, 0] + features[:, 1] / 4 + (features[:, 2] % 7 > 2)) / 3
    )

    def check_subtree(node, features, labels):
        splits = [
            column <= value for column in features.T for value in np.unique(column)
        ]
        impurities = [
            gini_impurity(labels, split)
            for split in splits
            if 5 <= split.sum() <= len(features) - 5
        ]
        assert node.value == labels.mean()
        assert bool(node.low) == bool(impurities and 0 < labels.mean() < 1)
        if node.low:
            is_low = features[:, node.feature] <= node.threshold
            assert gini_impurity(labels, is_low) == pytest.approx(min(impurities))
            check_subtree(node.low, features[is_low], labels[is_low])
            check_subtree(node.high, features[~is_low], labels[~is_low])

    check_subtree(
        decision_tree.fit_tree(features, labels, max_depth=99, min_leaf=5),
        features,
        labels,
    )


def test_pruning_keeps_true_split_and_removes_overfitted_splits():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 10, (2_000, 3)).astype(np.float32)
    true_labels = features[:, 1] > 6
    unpruned = decision_tree.fit_tree(
        features, true_labels ^ (rng.random(2_000) < 0.1), 20, 1
    )
    pruned = decision_tree.prune(unpruned, features, true_labels)
    assert (decision_tree.predict(unpruned, features).round() != true_labels).any()
    assert (pruned.feature, pruned.threshold) == (1, 6.5)
    assert pruned.low.low is None and pruned.high.low is None


def test_boosted_stumps_learn_majority_function():
    features = np.random.default_rng(2).integers(0, 2, (3_000, 7)).astype(np.float32)
    labels = features.sum(axis=1) > 3
    trees = decision_tree.fit_boosted_trees(
        features[:2_000], labels[:2_000], count=60, max_depth=1, min_leaf=5
    )
    assert np.array_equal(
        decision_tree.predict_proba(trees, features[2_000:]) > 0.5, labels[2_000:]
    )
