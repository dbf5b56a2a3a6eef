"""Tests for quality scores on held-out rows and for signals against hand-computed values."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from reqsift.llm import jobs, quality
from reqsift.llm.frames import is_held_out
from reqsift.llm.quality_signals import SIGNALS, compute_signals
from reqsift.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    prose,
    with_clashing_columns,
)


def make_corrupted_text(rng):
    """Generate low-quality text by corrupting synthetic prose."""
    words = prose(rng, rng.randint(20, 90)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)]
    )


def make_labelled_docs(count):
    rng = random.Random(1)
    docs = [
        (n, prose(rng, rng.randint(20, 90)) if n % 4 else make_corrupted_text(rng))
        for n in range(count)
    ]
    return docs, [(n, int(n % 4 > 0)) for n in range(count)]


def test_per_class_recall_on_held_out_sample_documents(spark, sample_data):
    scored_df = jobs.score_quality(spark, sample_data).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_data, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.85
        )


def test_signals_match_hand_computed_values():
    empty_signals, text_signals = compute_signals(pa.array(["", "Ab ab ab 12.\n#\n#"]))
    assert not empty_signals.any()
    assert dict(zip(SIGNALS, text_signals, strict=True)) == pytest.approx(
        {
            "letter_share": 5 / 16,
            "capital_share": 1 / 16,
            "digit_share": 2 / 16,
            "space_share": 5 / 16,
            "punctuation_share": 1 / 16,
            "symbol_share": 2 / 16,
            "log_words": math.log(7),
            "log_word_length": math.log(1 + 11 / 6),
            "short_word_share": 1,
            "vocabulary_growth": math.log(5) / math.log(7),
            "top_word_share": 2 / 6,
            "stutter_share": 2 / 6,
            "distinct_pair_share": 1,
            "log_line_words": math.log(3),
            "distinct_line_share": 2 / 3,
            "closed_line_share": 1 / 3,
        }
    )


def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(spark, tmp_path):
    docs, labels = make_labelled_docs(150)
    held_out_ids = {
        row.doc_id for row in make_df(spark, docs).filter(is_held_out()).collect()
    }
    docs += [*enumerate(EDGE_CASE_TEXTS, 1_000), docs[1], (None, "no id")]
    labels += [(1, None), (None, 1), (2, 7), labels[3], (9_999, 1)]
    data_dir = write_data_folder(tmp_path, documents=docs, labels=labels)
    baseline = jobs.score_quality(spark, data_dir).toArrow()
    scores = dict(
        zip(baseline["doc_id"].to_pylist(), baseline["score"].to_pylist(), strict=True)
    )
    assert len(baseline) == len(docs) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1_000] == scores[1_001]
    altered_labels = [
        (doc_id, 0 if doc_id in held_out_ids else label) for doc_id, label in labels
    ]
    assert_same_rows(
        jobs.score_quality(spark, write_data_folder(tmp_path, labels=altered_labels)),
        baseline,
    )


def test_learns_ranking_from_preference_pairs_only(spark):
    rng = random.Random(2)
    pairs = [(prose(rng, 60), make_corrupted_text(rng)) for _ in range(60)] + [
        (None, None)
    ]
    model = quality.train_on_pairs(
        spark.createDataFrame(pairs, "better string, worse string")
    )
    docs_df = with_clashing_columns(
        make_df(spark, make_labelled_docs(40)[0]), "score", "strength"
    )
    rows = quality.with_scores(docs_df, model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 > 0) for row in rows)


def test_weights_match_gradient_descent_on_bradley_terry_loss(spark):
    rng, penalty = random.Random(3), 0.05
    pairs = [
        (prose(rng, 60), make_corrupted_text(rng))[:: 1 if n % 5 else -1]
        for n in range(40)
    ]
    pairs_df = spark.createDataFrame(pairs, "better string, worse string")
    model = quality.train_on_pairs(pairs_df, penalty=penalty)
    pair_signals = (
        compute_signals(pa.array(texts)) for texts in zip(*pairs, strict=True)
    )
    better, worse = (
        quality._piecewise_linear_features(signals, model.knots)
        for signals in pair_signals
    )
    weights = np.zeros(better.shape[1])
    for _ in range(6_000):
        win_probs = np.exp(better @ weights) / (
            np.exp(better @ weights) + np.exp(worse @ weights)
        )
        weights += 0.1 * (
            (1 - win_probs) @ (better - worse) / len(pairs) - penalty * weights
        )
    assert np.allclose(model.weights, weights, atol=1e-6)


@pytest.mark.parametrize(
    ("quantile", "cut"), [(0, 0), (0.1, 1), (0.3, 1), (0.4, 4), (0.99, 9)]
)
def test_quantile_cutoff_is_exact_and_keeps_ties_together(spark, quantile, cut):
    strengths = [-3.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    scored_df = spark.createDataFrame(
        pa.table({"strength": strengths, "kept": ["own"] * 10})
    )
    kept_flags = [
        row[1]
        for row in collect_sorted_tuples(
            quality.with_quantile_flag(scored_df, quantile)
        )
    ]
    assert kept_flags == [False] * cut + [True] * (10 - cut)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1)]
)
def test_scores_are_constant_without_both_label_classes(
    spark, tmp_path, labels, low, high
):
    data_dir = write_data_folder(
        tmp_path, documents=make_labelled_docs(8)[0], labels=labels
    )
    (score,) = {row.score for row in jobs.score_quality(spark, data_dir).collect()}
    assert low <= score <= high


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        jobs.score_quality(
            spark, write_data_folder(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
