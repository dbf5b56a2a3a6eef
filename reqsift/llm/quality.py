"""Document quality scoring, learned from pairwise preferences with the Bradley-Terry model.

A text's *strength* is a sum of piecewise linear functions of its signals. One text is preferred to
another with probability sigmoid(difference of their strengths), so the weights minimise a logistic
loss on feature differences. Preferences determine strength only up to an additive constant, so a
final calibration fits a slope and intercept that map it to the probability that a text is good.

The signals are surface features: character, repetition and line statistics. They do not capture
meaning or word order, so labels that mark incoherent text or false statements cannot be learned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.arrays import to_list_array
from reqsift.llm.frames import (
    materialise,
    deterministic_uniform,
    with_text_derived_columns,
)
from reqsift.llm.quality_signals import SIGNALS, compute_signals
from reqsift.operators.ranking import top_per_group
from reqsift.sources.tables import repartition_across_cores

KNOT_QUANTILES = (0.0, 0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 1.0)
# Round strengths so that their exact histogram stays small for any number of documents.
STRENGTH_DECIMALS = 3

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Knots and weights of the strength function, and its linear calibration to log odds."""

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self, signals: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength of each row of signals."""
        return (_piecewise_linear_features(signals, self.knots) @ self.weights).round(
            STRENGTH_DECIMALS
        )


def _piecewise_linear_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each signal as its relative position in each knot interval, clipped to [0, 1]."""
    ramps = (signals[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-9
    )
    return ramps.clip(0, 1).reshape(len(signals), knots[1:].size)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with backtracking.

    Return the w minimising sum(sample_weight * log(1 + exp(-features @ w))) + penalty * |w|^2 / 2.
    """

    def loss(w: np.ndarray) -> float:
        return sample_weight @ np.logaddexp(0, -(features @ w)) + penalty * (w @ w) / 2

    w = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        residual = _sigmoid(-(features @ w))
        hessian = (
            features.T * (sample_weight * residual * (1 - residual))
        ) @ features + penalty * np.eye(len(w))
        step = np.linalg.solve(
            hessian, features.T @ (sample_weight * residual) - penalty * w
        )
        while loss(w + step) > loss(w):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _fit_bradley_terry(
    better: np.ndarray, worse: np.ndarray, penalty: float
) -> QualityModel:
    all_signals = (
        np.vstack([better, worse]) if len(better) else np.zeros((1, len(SIGNALS)))
    )
    knots = np.quantile(all_signals, KNOT_QUANTILES, axis=0)
    differences = _piecewise_linear_features(
        better, knots
    ) - _piecewise_linear_features(worse, knots)
    sample_weight = np.full(len(differences), 1 / max(1, len(differences)))
    return QualityModel(knots, _fit_logistic(differences, sample_weight, penalty))


def _with_signals(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column with its array of signals."""

    def extract_signals(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                compute_signals(texts).ravel(), np.full(len(texts), len(SIGNALS))
            )
        ]

    return with_text_derived_columns(
        df, extract_signals, f"{column} array<double>", column
    )


def _to_signal_matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))


def train_on_pairs(
    pairs: DataFrame, max_pairs: int = 30_000, penalty: float = 3e-4
) -> QualityModel:
    """Train on a sample of at most ``max_pairs`` pairs of ``better`` and ``worse`` texts.

    The resulting score is the probability of being preferred to the average text in the sample.
    """
    shuffled = pairs.select("better", "worse").orderBy(
        deterministic_uniform(0, "better", "worse")
    )
    pair_signals = _with_signals(
        _with_signals(repartition_across_cores(shuffled.limit(max_pairs)), "better"),
        "worse",
    )
    table = pair_signals.toArrow()
    better = _to_signal_matrix(table, "better")
    worse = _to_signal_matrix(table, "worse")
    model = _fit_bradley_terry(better, worse, penalty)
    mean_strength = model.strength(np.vstack([better, worse])).sum() / max(
        1, 2 * len(table)
    )
    return QualityModel(model.knots, model.weights, intercept=-mean_strength)


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    max_pairs: int = 30_000,
    penalty: float = 3e-4,
) -> QualityModel:
    """Train on at most ``max_pairs`` random pairs of a good document and a bad one.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 or 0; other rows are ignored, and a document
    with both labels appears in both classes. At most ``rows_per_label`` documents are sampled per
    class. If either class is missing, every text scores the smoothed fraction of good labels.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    )
    valid_labels = valid_labels.dropna().filter(F.col("quality").isin(0, 1)).distinct()
    class_counts = dict(valid_labels.groupBy("quality").count().collect())
    shuffled = valid_labels.orderBy(deterministic_uniform(0, "doc_id"), "doc_id")
    samples = [
        shuffled.filter(F.col("quality") == label).limit(rows_per_label)
        for label in (0, 1)
    ]
    examples = docs.select("doc_id", "text").join(
        F.broadcast(samples[0].union(samples[1])), "doc_id"
    )
    # doc_id is not necessarily unique, so deduplicate to one row per id and label.
    example_signals = top_per_group(
        _with_signals(examples, "text"), ["doc_id", "quality"], ["text"], 1
    )
    table = example_signals.toArrow().sort_by("doc_id")
    signals = _to_signal_matrix(table, "text")
    quality = table["quality"].to_numpy()

    good = signals[quality == 1]
    bad = signals[quality == 0]
    rng = np.random.default_rng(0)
    num_pairs = min(max_pairs, len(good) * len(bad))
    model = _fit_bradley_terry(
        rng.choice(good, num_pairs), rng.choice(bad, num_pairs), penalty
    )
    return _calibrate(
        model,
        signals,
        quality,
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)]),
    )


def _calibrate(
    model: QualityModel,
    signals: np.ndarray,
    quality: np.ndarray,
    class_counts: np.ndarray,
) -> QualityModel:
    """Calibrate strength to log odds, reweighting the sample to the full class distribution."""
    features = np.column_stack([model.strength(signals), np.ones(len(signals))])
    sample_weight = (class_counts / np.maximum(np.bincount(quality, minlength=2), 1))[
        quality
    ]
    slope, intercept = _fit_logistic(
        features * (2 * quality - 1)[:, None], sample_weight, penalty=0.01
    )
    return QualityModel(model.knots, model.weights, slope, intercept)


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``strength`` and a ``score`` in [0, 1], computed from each row's full ``text``.

    Scores depend only on the text, so identical texts tie. Null text is scored as an empty string.
    Existing columns with these names are replaced, and empty input produces empty output.
    """

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        strength = model.strength(compute_signals(texts))
        return [strength, _sigmoid(model.slope * strength + model.intercept)]

    return with_text_derived_columns(docs, score_texts, "strength double, score double")


def with_quantile_flag(scored: DataFrame, quantile: float) -> DataFrame:
    """Add a ``kept`` flag for rows whose ``strength`` is at or above the exact ``quantile``.

    At most a ``quantile`` fraction of rows is rejected; ties at the threshold are all kept. Any
    existing ``kept`` column is replaced. The input is materialised, so select only needed columns.
    """
    if not 0 <= quantile < 1:
        raise ValueError(f"quantile must be at least 0 and below 1, not {quantile}")
    scored = materialise(scored)
    histogram = scored.groupBy("strength").count().toArrow().sort_by("strength")
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    threshold = 0.0
    if len(cumulative_counts):
        threshold = histogram["strength"][
            cumulative_counts.searchsorted(quantile * cumulative_counts[-1], "right")
        ].as_py()
    return scored.withColumn("kept", F.col("strength") >= threshold)
