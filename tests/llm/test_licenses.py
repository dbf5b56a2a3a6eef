"""Tests for the license scan, using reference SQL and synthetic or modified notices."""

import random
import re

import pytest

from reqsift.llm import jobs, jobs_sql, licenses
from reqsift.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    with_clashing_columns,
)

LICENSE_TEMPLATE = LicenseTemplate(
    "toy",
    "anyone may [copy this toy] and hand it on to friends or family, but [never for money]",
)


def matches(spark, texts, templates=TEMPLATES):
    docs = with_clashing_columns(
        make_df(spark, list(enumerate(texts))), "matches", "n_words"
    )
    rows = sorted(
        licenses.with_license_matches(docs, templates)
        .select("doc_id", "matches")
        .collect()
    )
    return [
        [(m.label, m.start, m.length, m.coverage) for m in row.matches] for row in rows
    ]


def scan_license_base_columns(spark, data_dir):
    return jobs.scan_licenses(spark, data_dir).drop("labels", "score")


def test_sample_documents_match_reference_sql(spark, sample_data):
    assert_matches_sql(
        scan_license_base_columns(spark, sample_data),
        jobs_sql.BASE_LICENSE_MATCHES_SQL,
        sample_data,
    )


def test_edge_case_documents_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "UNDER the",
        "MIT_License",
        "apache license",
        "version 2",
        "cc",
        "by-NC",
        "cc by nc",
    ]
    fragments += ["é", " ", "K", "İ", "\x7f", "20"]
    texts = [
        rng.choice(" \n/").join(rng.choices(fragments, k=n % 30)) for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "word " * 100_000 + "cc by nc",
        "under the",
        "mit license",
        "cc by ncé",
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (None, "cc by nc")]
    data_dir = write_data_folder(tmp_path, documents=rows)
    assert_matches_sql(
        scan_license_base_columns(spark, data_dir),
        jobs_sql.BASE_LICENSE_MATCHES_SQL,
        data_dir,
    )


def test_every_built_in_template_matches_its_own_text(spark):
    results = matches(
        spark, [f"two words {template.wording}" for template in TEMPLATES]
    )
    for template, hits in zip(TEMPLATES, results, strict=True):
        assert {(label, start, coverage) for label, start, _, coverage in hits} == {
            (template.label, 2, 1)
        }


def test_tolerates_edits_only_outside_key_phrases(spark):
    notice = LICENSE_TEMPLATE.wording.replace("[", "").replace("]", "")
    edits = [("friends", "pals"), ("friends", "all good friends"), ("anyone may ", "")]
    edits += [
        ("never", "also"),
        ("this toy", "this old toy"),
        ("hand it on to", "a b c d"),
    ]
    results = matches(
        spark, [notice.replace(*edit) for edit in edits], [LICENSE_TEMPLATE]
    )
    for hits, (length, matched_words) in zip(
        results, [(17, 16), (17, 17), (15, 15)], strict=False
    ):
        assert hits == [("toy", 0, length, pytest.approx(matched_words / 17))]
    assert results[3:] == [[], [], []]


def test_matches_when_any_word_outside_key_phrases_is_replaced(spark):
    words = "alpha beta gamma extraordinary delta key epsilon zeta eta theta".split()
    template = LicenseTemplate("greek", " ".join(words).replace("key", "[key]"))
    texts = [" ".join([*words[:n], "lost", *words[n + 1 :]]) for n in range(len(words))]
    assert list(map(len, matches(spark, texts, [template]))) == [
        word != "key" for word in words
    ]


def test_indexed_search_matches_brute_force_sliding_window(spark):
    rng = random.Random(2)
    template_words = re.findall(r"\w+", LICENSE_TEMPLATE.wording)

    def matches_near(words, positions, start):
        offsets = range(start - 3, start + 4)
        return any(
            all(words.get(pos + offset) == template_words[pos] for pos in positions)
            for offset in offsets
        )

    def find_reference_matches(text):
        words = dict(enumerate(text.split()))
        for start in range(-len(template_words), len(words)):
            coverage = sum(
                matches_near(words, [pos], start) for pos in range(len(template_words))
            ) / len(template_words)
            has_key_phrases = matches_near(words, [2, 3, 4], start) and matches_near(
                words, [14, 15, 16], start
            )
            if coverage >= 0.8 and has_key_phrases:
                yield max(start, 0), round(coverage, 9)

    def make_mutated_notice():
        choices = ([word, "", "x", f"{word} to x"] for word in template_words)
        words = (rng.choices(options, [30, 1, 1, 1])[0] for options in choices)
        return "y " * rng.randrange(6) + " ".join(words)

    texts = [make_mutated_notice() for _ in range(300)]
    results = matches(spark, texts, [LICENSE_TEMPLATE])
    assert 100 < sum(map(bool, results)) < 250
    for text, hits in zip(texts, results, strict=True):
        expected = set(find_reference_matches(text))
        assert (
            bool(hits) == bool(expected)
            and {(hit[1], hit[3]) for hit in hits} <= expected
        )


def test_report_includes_labels_beyond_base_set(spark, tmp_path):
    rows = [(1, "All rights reserved. CC BY-NC, cc by nc."), (2, "No notice here.")]
    report = jobs.scan_licenses(
        spark, write_data_folder(tmp_path, documents=rows)
    ).collect()
    assert sorted(map(tuple, report)) == [
        (1, 9, 2, 3, 6, "cc-by-nc", "all-rights-reserved,cc-by-nc", 1.0),
        (2, 3, 0, None, None, "", "", 0.0),
    ]


def test_empty_documents_or_templates_return_no_matches(spark):
    assert matches(spark, []) == []
    assert matches(spark, ["cc by nc"], []) == [[]]
    with pytest.raises(ValueError, match="has no words"):
        matches(spark, [], [LicenseTemplate("void", "!!")])
