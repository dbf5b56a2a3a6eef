"""Binary decision trees for small datasets, which a Spark task can apply to its in-memory rows.

An MLlib tree would need one Spark row per block, plus a shuffle to reassemble the pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Features with more distinct values than this are split only at quantiles.
BINS = 48
_ROWS_PER_SAMPLE = 10_000
_QUANTISATION_STEP = 2.0**-16


@dataclass(frozen=True)
class Tree:
    """A node that routes a row to ``low`` if its ``feature`` is <= ``threshold``, else to ``high``.

    ``value`` is the mean target of the node's training rows. A leaf has no children.
    """

    value: float
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def divide(
        self, rows: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split row indices into those routed to ``low`` and those routed to ``high``."""
        is_low = rows[indices, self.feature] <= np.float64(self.threshold)
        return indices[is_low], indices[~is_low]


def _split_thresholds(column: np.ndarray) -> np.ndarray:
    values, counts = np.unique(column.astype(float), return_counts=True)
    lower_idx = np.arange(len(values) - 1)
    if len(values) > BINS:
        # Dampen the counts so that one dominant value does not use up the bins.
        cum_weights = np.cumsum(np.sqrt(counts))
        lower_idx = np.unique(
            cum_weights.searchsorted(np.linspace(0, cum_weights[-2], BINS - 1))
        )
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def fit_tree(
    rows: np.ndarray, targets: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by greedily minimising squared error (Gini impurity for boolean targets).

    Ties go to the feature with the fewest distinct values, then to the first feature. Empty input
    yields a tree that always predicts 1.
    """
    if not len(rows):
        return Tree(1.0)
    thresholds = [_split_thresholds(column) for column in rows.T]
    feature_order = np.argsort(
        [len(candidates) for candidates in thresholds], kind="stable"
    )
    bin_ids = np.empty(rows.shape, np.intp)
    for pos, feature in enumerate(feature_order):
        bin_ids[:, pos] = (
            thresholds[feature].searchsorted(rows[:, feature]) + BINS * pos
        )

    def sum_per_side(
        node_bins: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        low_sums = (
            np.bincount(node_bins, weights, BINS * len(feature_order))
            .reshape(-1, BINS)
            .cumsum(axis=1)
        )
        return np.stack([low_sums, low_sums[:, -1:] - low_sums])

    def find_best_split(indices: np.ndarray, leaf: Tree) -> Tree | None:
        node_bins = bin_ids[indices].ravel()
        sizes = sum_per_side(node_bins)
        sums = sum_per_side(
            node_bins, targets[indices].astype(float).repeat(len(feature_order))
        )
        gains = (sums**2 / np.maximum(sizes, 1)).sum(axis=0)
        gains[sizes.min(axis=0) < min_leaf] = -1
        pos = gains.max(axis=1).argmax()
        if (gain := gains[pos].max()) < 0:
            return None
        # Thresholds with no rows between them tie on gain; the middle one is the most robust.
        best = np.flatnonzero(gains[pos] == gain)
        feature = int(feature_order[pos])
        return Tree(
            leaf.value, feature, float(thresholds[feature][best[len(best) // 2]])
        )

    def build_node(indices: np.ndarray, depth: int) -> Tree:
        leaf = Tree(float(targets[indices].mean()))
        can_split = depth < max_depth and (targets[indices] != leaf.value).any()
        if not (split := can_split and find_best_split(indices, leaf)):
            return leaf
        low, high = (
            build_node(subset, depth + 1) for subset in split.divide(rows, indices)
        )
        return replace(split, low=low, high=high)

    return build_node(np.arange(len(rows)), 0)


def prune(tree: Tree, rows: np.ndarray, labels: np.ndarray) -> Tree:
    """Prune on held-out rows, keeping only splits that fix more than one misclassification."""

    def prune_node(node: Tree, indices: np.ndarray) -> tuple[Tree, int]:
        errors = np.count_nonzero(labels[indices] != (node.value >= 0.5))
        if node.low and errors:
            children = map(
                prune_node, (node.low, node.high), node.divide(rows, indices)
            )
            (low, high), child_costs = zip(*children, strict=True)
            if (cost := sum(child_costs) + 1) < errors:
                return replace(node, low=low, high=high), cost
        return Tree(node.value), errors

    return prune_node(tree, np.arange(len(rows)))[0] if len(rows) else tree


def predict(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    predictions = np.empty(len(rows))
    stack = [(tree, np.arange(len(rows)))]
    while stack:
        node, indices = stack.pop()
        if not node.low:
            predictions[indices] = node.value
        elif len(indices):
            stack += zip((node.low, node.high), node.divide(rows, indices), strict=True)
    return predictions


def predict_proba(trees: Sequence[Tree], rows: np.ndarray) -> np.ndarray:
    """Return each row's positive-class probability, using trees from ``fit_boosted_trees``."""
    return _votes_to_probability(
        sum((predict(tree, rows) for tree in trees), np.zeros(len(rows)))
    )


def _votes_to_probability(votes: np.ndarray) -> np.ndarray:
    return _quantise(0.5 + 0.5 * np.tanh(votes))


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round to a fixed step so that sums are exact and training is reproducible across CPUs."""
    return np.rint(values / _QUANTISATION_STEP) * _QUANTISATION_STEP


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, count: int, max_depth: int, min_leaf: int
) -> tuple[Tree, ...]:
    """Fit ``count`` boosted trees, each on a sample favouring uncertain or misclassified rows."""
    trees = []
    votes = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(count):
        probs = _votes_to_probability(votes)
        weights = np.maximum(4 * probs * (1 - probs), np.abs(labels - probs))
        sample_rates = weights * _ROWS_PER_SAMPLE / max(weights.sum(), _ROWS_PER_SAMPLE)
        in_sample = rng.random(len(rows)) < sample_rates
        residuals = _quantise((labels - probs)[in_sample] / weights[in_sample])
        trees.append(fit_tree(rows[in_sample], residuals, max_depth, min_leaf))
        votes += predict(trees[-1], rows)
    return tuple(trees)
