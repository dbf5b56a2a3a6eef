"""Tests for data mixing that recompute expected token totals from the returned sampling rates."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from reqsift.llm import domains, jobs, mixing
from reqsift.llm.mixing import MixtureTargets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    write_data_folder,
    make_df,
    make_multilingual_docs,
    prose,
    random_han_text,
    with_clashing_columns,
)


def make_skewed_corpus(count):
    """Build rows skewed towards one language and source. Every tenth text is unlabelled and ends in `xb`."""
    rng, rows = random.Random(1), []
    for n in range(count):
        (lang,) = rng.choices(list(SYLLABLES), [6, 3, 1])
        text = prose(rng, 20, lang) + " " + prose(rng, 20, lang if n % 10 else "xb")
        rows.append(
            (
                n,
                text,
                lang if n % 10 else None,
                rng.choice(["web"] * 4 + ["books", None]),
            )
        )
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        make_df(spark, make_skewed_corpus(900)), "rate", "copies", "tokens"
    )


@pytest.fixture(scope="module")
def model(docs):
    return domains.train(docs, "lang")


def totals(plan_df):
    plan_pdf = plan_df.toArrow().to_pandas()
    sampled_shares = plan_pdf.rate * plan_pdf.tokens / plan_pdf.tokens.sum()
    by_source = sampled_shares.groupby(plan_pdf.source.fillna("none")).sum().to_dict()
    return (
        plan_pdf,
        sampled_shares.to_numpy() @ np.vstack(plan_pdf.posteriors),
        by_source,
    )


def test_posteriors_are_one_hot_for_monolingual_text_and_uniform_for_null_text(
    spark, model
):
    rng = random.Random(2)
    rows = [*enumerate(prose(rng, 50, lang) for lang in model.domains), (3, None)]
    scored_rows = sorted(domains.with_posteriors(make_df(spark, rows), model).collect())
    assert [row.tokens for row in scored_rows] == [50, 50, 50, 0]
    assert np.allclose(
        [row.posteriors for row in scored_rows], [*np.eye(3), [1 / 3] * 3], atol=0.01
    )


def test_expected_tokens_meet_both_domain_and_source_targets(docs, model):
    targets = MixtureTargets(
        {"xa": 1, "xb": 2, "xc": 1}, {"web": 3, "books": 2}, budget=0.8, max_rate=6
    )
    plan_pdf, by_domain, by_source = totals(mixing.plan(docs, model, targets))
    assert by_domain == pytest.approx([0.2, 0.4, 0.2], abs=0.003)
    assert by_source == pytest.approx(
        {"web": 0.48, "books": 0.32, "none": 0}, abs=0.003
    )
    assert (
        plan_pdf.rate.between(0, 6).all()
        and ((plan_pdf.copies - plan_pdf.rate).abs() < 1).all()
    )
    assert plan_pdf.copies.sum() == pytest.approx(plan_pdf.rate.sum(), rel=0.05)


def test_infeasible_targets_are_approximated_with_warning(docs, model, caplog):
    targets = MixtureTargets({"xc": 1}, smoothing=1, budget=0.5, max_rate=1)
    plan_pdf, _, _ = totals(mixing.plan(docs, model, targets))
    assert (plan_pdf.rate[np.vstack(plan_pdf.posteriors)[:, 2] > 0.99] == 1).all()
    assert "misses its targets" in caplog.text and set(plan_pdf.outcome) == {
        mixing.OUT_OF_REACH
    }
    with pytest.raises(ValueError, match="Weights must"):
        mixing.plan(docs, model, MixtureTargets({"unheard of": 1}))


def test_unconverged_fit_reports_outcome_with_target_and_expected_totals(docs, model):
    targets = MixtureTargets(
        {"xa": 1, "xb": 2, "xc": 1}, {"web": 3, "books": 2}, budget=0.8, max_rate=6
    )
    plan_pdf, by_domain, by_source = totals(
        mixing.plan(docs, model, replace(targets, max_steps=1))
    )
    assert set(plan_pdf.outcome) == {mixing.UNCONVERGED}
    domain_totals = plan_pdf.groupby("domain")[
        ["domain_wanted", "domain_expected"]
    ].max()
    assert np.allclose(
        domain_totals.T / plan_pdf.tokens.sum(), [[0.2, 0.4, 0.2], by_domain]
    )
    web_totals = plan_pdf[plan_pdf.source == "web"][
        ["source_wanted", "source_expected"]
    ]
    assert np.allclose(web_totals / plan_pdf.tokens.sum(), [0.48, by_source["web"]])


def test_closest_feasible_totals_match_dense_solver(spark, model):
    docs_df = make_df(spark, make_skewed_corpus(90))
    sources = ["web", "books", None]
    targets = MixtureTargets(
        {"xb": 1, "xc": 2}, {"web": 1, "books": 1}, max_rate=2, tolerance=1e-6
    )
    plan_pdf = totals(mixing.plan(docs_df, model, targets))[0]
    source_one_hot = [
        [row_source == source for source in sources]
        for row_source in plan_pdf.source.replace(np.nan, None)
    ]
    matrix = (
        np.hstack([np.vstack(plan_pdf.posteriors), source_one_hot]).T
        * plan_pdf.tokens.to_numpy()
    )
    target_tokens = plan_pdf.tokens.sum() * np.array([0, 1 / 3, 2 / 3, 1 / 2, 1 / 2, 0])

    rates = np.zeros(len(plan_pdf))
    weights = 1 / matrix.sum(axis=1)
    for _, (i, column) in product(range(600), enumerate(matrix.T)):
        step = (
            (weights * column)
            @ (target_tokens - matrix @ rates)
            / ((weights * column) @ column)
        )
        rates[i] = min(max(rates[i] + step, 0), 2)
    assert matrix @ plan_pdf.rate == pytest.approx(
        matrix @ rates, abs=0.002 * plan_pdf.tokens.sum()
    )


def test_equal_weights_give_equal_packed_token_shares_including_scripts_without_spaces(
    spark,
):
    rng = random.Random(5)
    langs = ["xa", "xa", "xb", "xc", "zh"] * 400
    lang_lengths = ((lang, rng.randint(5, 60)) for lang in langs)
    texts = [
        random_han_text(rng, n) if lang == "zh" else prose(rng, n, lang)
        for lang, n in lang_lengths
    ]
    docs_df = make_df(
        spark, [(n, texts[n], lang, "web") for n, lang in enumerate(langs)]
    )
    targets = MixtureTargets(dict.fromkeys(langs, 1), budget=0.5, max_rate=1)
    mixed_df = mixing.resample_to_mixture(
        docs_df, domains.train(docs_df, "lang"), targets, jobs.tokenizer_file()
    )
    token_counts = Counter()
    for piece in jobs.packed_pieces(mixed_df).collect():
        token_counts[langs[piece.doc_id]] += piece.length
    assert token_counts == pytest.approx(
        dict.fromkeys(langs, token_counts.total() / 4), rel=0.01
    )


def test_meets_targets_for_300_domains(spark):
    docs_df = make_df(spark, make_multilingual_docs(300, 2))
    weights = {f"l{i:03d}": 1 + i % 3 for i in range(300)}
    plan_pdf, by_domain, _ = totals(
        mixing.plan(docs_df, domains.train(docs_df, "lang"), MixtureTargets(weights))
    )
    assert by_domain == pytest.approx(np.array([*weights.values()]) / 600, rel=0.01)
    assert set(plan_pdf.outcome) == {mixing.MET}


def test_tied_posteriors_resolve_to_first_domain(spark, model):
    assert mixing.plan(make_df(spark, [(1, "")]), model).first().domain == "xa"


def test_resampled_row_counts_match_planned_copies(docs, model):
    planned_copies = {
        row.doc_id: row.copies for row in mixing.plan(docs, model).collect()
    }
    mixed_df = mixing.resample_to_mixture(docs, model)
    assert mixed_df.columns == docs.columns and max(planned_copies.values()) > 1
    assert Counter(mixed_df.collect()) == Counter(
        {row: planned_copies[row.doc_id] for row in docs.collect()}
    )


@pytest.mark.parametrize(
    "targets", [MixtureTargets(), MixtureTargets(budget=0.5, max_rate=1.0)]
)
def test_thousands_of_equal_sources_get_equal_rates(spark, targets):
    text = prose(random.Random(3), 20, "xa")
    rows = [(n, text, "xa", f"site {n}") for n in range(2_000)]
    plan_df = mixing.plan(
        make_df(spark, rows), domains.train(make_df(spark, rows), "lang"), targets
    )
    rates = totals(plan_df)[0].rate
    assert len(rates) == 2_000
    assert (rates.min(), rates.max()) == pytest.approx((targets.budget, targets.budget))


@pytest.mark.parametrize("is_salted", [False, True], ids=["broadcast", "salted"])
def test_source_shares_are_proportional_to_sqrt_of_size(
    spark, model, monkeypatch, is_salted
):
    if is_salted:
        monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    texts = [prose(random.Random(4), 50, lang) for lang in model.domains]
    sizes = {"web": 400, None: 9, "": 4} | {
        f"site {n}": 1 + n % 2 for n in range(1_200)
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n, text, None, source)
        for n, (source, text) in enumerate(product(sources, texts))
    ]
    plan_pdf, _, by_source = totals(mixing.plan(make_df(spark, rows), model))
    sqrt_sizes = {
        "none" if source is None else source: size**0.5
        for source, size in sizes.items()
    }
    expected_shares = {
        source: sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    assert sorted(plan_pdf.doc_id) == list(range(len(rows)))
    assert by_source == pytest.approx(expected_shares, rel=0.01)


def test_sample_domain_shares_are_proportional_to_sqrt_of_size(spark, sample_data):
    plan_pdf = jobs.plan_mixture(spark, sample_data).toArrow().to_pandas()
    weights = plan_pdf.groupby("domain").tokens.sum() ** 0.5
    sampled_shares = (plan_pdf.rate * plan_pdf.tokens).groupby(
        plan_pdf.domain
    ).sum() / plan_pdf.tokens.sum()
    assert np.allclose(sampled_shares, weights / weights.sum(), atol=0.005)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [*enumerate(EDGE_CASE_TEXTS), *[(None, "kamo ri", "xa", "web")] * 2],
    ],
    ids=["empty", "no tokens", "odd"],
)
def test_assigns_rate_to_every_row_of_edge_case_tables(spark, tmp_path, rows):
    plan_rows = jobs.plan_mixture(
        spark, write_data_folder(tmp_path, documents=rows)
    ).collect()
    assert len(plan_rows) == len(rows) and all(0 <= row.rate <= 4 for row in plan_rows)
