"""Tests for language identification on held-out rows, with a set-based reference for its kernel."""

import random
import string
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest

from reqsift.llm import jobs, language
from reqsift.llm.frames import is_held_out
from reqsift.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    write_data_folder,
    make_df,
    make_multilingual_docs,
    prose,
    with_clashing_columns,
)


def make_labelled_rows(count):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), [10, 3, 1], k=count)
    return [
        (n, prose(rng, rng.randint(3, 80), lang), lang) for n, lang in enumerate(langs)
    ]


def normalized_spectra(texts):
    ngram_presence = np.vstack(
        [
            passages.present
            for passages in language.extract_passage_features(pa.array(texts))
        ]
    )
    return ngram_presence / np.sqrt(ngram_presence.sum(axis=1, keepdims=True))


@pytest.fixture(scope="module")
def learned(spark, sample_data):
    return language.train(
        read_table(spark, sample_data, "documents").filter(~is_held_out())
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xa"), (7, "123", "digits"), (8, "kamo", None)]
    return language.train(
        make_df(spark, make_labelled_rows(400) + invalid_rows), rows_per_language=60
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_data):
    predictions = jobs.identify_languages(spark, sample_data)
    rows = predictions.join(
        read_table(spark, sample_data, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_kernel_equals_normalised_shared_ngram_count():
    texts = ["kamori tune", "tune sha kamo kamo", "schün ко"]
    encoded = [text.encode() for text in texts]
    ngram_sets = [
        {b[i : i + n] for n in (1, 2, 3, 4) for i in range(len(b) - n + 1)}
        for b in encoded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(
        language.regression_scores(pa.array(texts), normalized_spectra(texts).T),
        expected,
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    _, texts, langs = zip(*(rows := make_labelled_rows(60)), strict=True)
    fitted = language.train(make_df(spark, rows[:40]), landmarks=120, ridge=0.3)
    kernel = normalized_spectra(texts) @ normalized_spectra(texts[:40]).T
    targets = np.array(langs[:40])[:, None] == np.array(fitted.languages)
    expected = kernel @ np.linalg.solve(kernel[:40] + 0.3 * np.eye(40), targets)
    assert np.allclose(
        language.regression_scores(pa.array(texts), fitted.weights), expected, atol=1e-5
    )


def test_distinguishes_300_languages(spark):
    rows = make_multilingual_docs(300, 3)
    predictions = language.predict_language(
        make_df(spark, rows[::3]), language.train(make_df(spark, rows[1::3]))
    )
    assert collect_sorted_tuples(predictions.select("doc_id", "lang_pred")) == [
        (r[0], r[2]) for r in rows[::3]
    ]


def test_filter_keeps_texts_when_labels_share_a_language(spark):
    rng = random.Random(4)
    docs = make_df(spark, [(n, prose(rng, 200), f"xa-{n % 9}") for n in range(400)])
    fitted = language.train(docs.filter("doc_id < 300"), landmarks=36)
    assert language.filter_by_language(docs, fitted).count() == 400


def test_ties_resolve_to_first_language(spark):
    tied_model = language.LanguageModel(
        ("aa", "bb"), np.ones((language.NUM_HASH_BUCKETS, 2), "f4"), np.ones(2)
    )
    assert (
        language.predict_language(make_df(spark, [(1, "kamo")]), tied_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_rows(120)
    held_out_ids = {
        row.doc_id for row in make_df(spark, rows).filter(is_held_out()).collect()
    }
    expected = jobs.identify_languages(
        spark, write_data_folder(tmp_path, documents=rows)
    ).toArrow()
    mislabelled_rows = [
        (n, text, "wrong" if n in held_out_ids else lang) for n, text, lang in rows
    ]
    actual = jobs.identify_languages(
        spark, write_data_folder(tmp_path, documents=mislabelled_rows)
    )
    assert_same_rows(actual, expected)


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(2)
    long_text = "0123456789 " * 30_000 + prose(rng, 40, "xb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 🌰 !!"),
        (4, long_text),
        *[(None, prose(rng, 9, "xc"))] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, rows), "score", "lang_pred")
    predictions = collect_sorted_tuples(
        language.predict_language(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert predictions[:3] == [(n, "und", 0.0) for n in (1, 2, 3)]
    assert [row[1] for row in predictions[3:]] == ["xb", "xc", "xc"] and predictions[
        4
    ] == predictions[5]


def test_filter_rejects_unknown_scripts_and_keeps_rows_unchanged(spark, model):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, 30)),
        (2, prose(rng, 30, "xb")),
        (3, "漢字仮名交じり文"),
        (4, None),
    ]
    docs = with_clashing_columns(make_df(spark, rows), "score", "lang_pred")
    assert collect_sorted_tuples(
        language.filter_by_language(docs, model)
    ) == collect_sorted_tuples(docs.filter("doc_id < 3"))
    assert (
        language.filter_by_language(docs, model, languages=["xb"]).first().doc_id == 2
    )


def test_filter_keeps_text_and_rejects_noise_regardless_of_length(spark, learned):
    english_text = " ".join(" ".join(topics.values()).split()) * 2
    noise = "".join(
        random.Random(5).choices(string.ascii_lowercase + "    ", k=500_000)
    )
    sizes = (2_000, 20_000, 200_000, 500_000)
    rows = [
        row
        for size in sizes
        for row in ((size, english_text[:size]), (-size, noise[:size]))
    ]
    filtered = language.filter_by_language(make_df(spark, rows), learned)
    assert collect_sorted_tuples(filtered.select("doc_id")) == list(zip(sizes))


def test_filter_rejects_unknown_languages_in_known_script(spark, sample_data, learned):
    docs = read_table(spark, sample_data, "documents")
    # A Polish sentence and random keystrokes, both written for this test.
    unknown_rows = [
        (
            1,
            "Jest to krótki tekst po polsku, który opowiada o jeziorach, lasach i długiej zimie.",
        ),
        (2, "qzxv kjhw pqmz xkcd wvvq zzrt bnmq hjkl qwrt"),
    ]
    assert (
        language.filter_by_language(make_df(spark, unknown_rows), learned).collect()
        == []
    )
    held_out_docs = docs.filter(is_held_out()).filter("length(text) >= 40")
    assert (
        language.filter_by_language(held_out_docs, learned).count()
        == held_out_docs.count()
        > 100
    )


def test_empty_training_set_predicts_undetermined_and_skips_score_filter(spark, model):
    empty_model = language.train(make_df(spark, []))
    docs = make_df(spark, [(1, "kamo"), (2, "1")])
    assert (
        collect_sorted_tuples(
            language.predict_language(docs, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        language.filter_by_language(docs, empty_model).select("doc_id")
    ) == [(1,)]
    assert language.predict_language(make_df(spark, []), model).collect() == []
