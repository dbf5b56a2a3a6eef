"""Tests that text functions match their Python equivalents on synthetic adversarial input."""

import itertools
import math
import re
from collections import Counter
from urllib.parse import unquote

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqsift.functions import kernels, search, text
from reqsift.operators import features, signatures, site_signatures
from tests.traffic import FRAGMENTS, make_df, make_signature

EDGE_CASE_FRAGMENTS = (
    *FRAGMENTS,
    "\x00",
    "ſ",
    "K",
    "İ",
    "ı",
    "\u0301",
    "𝐀",
    "²",
    "unıon ſelect",
    "and",
    "1=1",
)
adversarial_texts = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=6
    ).map("".join),
    min_size=50,
    max_size=200,
)
hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)
EDGE_CASE_PAIRS = [
    "".join(pair) for pair in itertools.product(EDGE_CASE_FRAGMENTS, repeat=2)
]


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


@hypothesis_settings
@given(adversarial_texts)
def test_percent_decode_matches_unquote(spark, texts):
    assert evaluate(spark, text.percent_decode, texts) == list(map(unquote, texts))


def test_percent_decode_handles_utf8_boundary_sequences(spark):
    boundary_bytes = "00 41 80 8f 90 9F a0 BF c0 C2 e0 e1 ED ef f0 F1 f4 f5".split()
    texts = [
        "".join(f"%{byte}" for byte in sequence)
        for size in range(1, 5)
        for sequence in itertools.product(boundary_bytes, repeat=size)
    ]
    assert evaluate(spark, text.percent_decode, texts) == list(map(unquote, texts))


@hypothesis_settings
@given(adversarial_texts)
def test_entropy_matches_shannon_formula(spark, texts):
    expected = [
        sum(
            count / len(value) * math.log2(len(value) / count)
            for count in Counter(value).values()
        )
        for value in texts
    ]
    assert evaluate(spark, text.entropy, texts) == pytest.approx(
        expected, abs=0.0000501
    )


def test_entropy_of_null_empty_or_constant_text_is_positive_zero(spark):
    for texts in ([None, "", "aaa"], [None, ""]):
        assert set(map(repr, evaluate(spark, text.entropy, texts))) == {"0.0"}


def test_entropy_is_computed_per_text_across_sort_chunks():
    texts = ["\U0010ffff\x00", None, "abcd"] * kernels.TEXTS_PER_SORT
    assert (
        kernels.entropy(pa.array(texts)).tolist()
        == [1.0, 0.0, 2.0] * kernels.TEXTS_PER_SORT
    )


def test_strip_is_blank_and_count_characters_match_python(spark):
    def apply_text_functions(column):
        counts = (text.count_characters(column, chars) for chars in ("%", "'\"(-\\"))
        return F.struct(text.strip(column), text.is_blank(column), *counts)

    expected = [
        (
            value.strip(),
            not value.strip(),
            value.count("%"),
            sum(c in "'\"(-\\" for c in value),
        )
        for value in EDGE_CASE_PAIRS
    ]
    assert [
        tuple(row.values())
        for row in evaluate(spark, apply_text_functions, EDGE_CASE_PAIRS)
    ] == expected


def test_built_in_patterns_match_python_re(spark):
    patterns = signatures.patterns(2)
    texts = [
        *EDGE_CASE_PAIRS,
        "<img \ronerror=",
        "<img \nonerror=",
        "id=٣x",
        "union\xa0select",
    ]
    expected = [
        [
            pattern_id
            for pattern_id, regex in patterns.items()
            if re.search(regex, value)
        ]
        for value in texts
    ]
    assert (
        evaluate(spark, lambda column: search.matching_ids(column, patterns), texts)
        == expected
    )


def test_sql_tokens_respect_unicode_word_boundaries(spark):
    token_regex = re.compile(r"(?i)'|--|;|\b(or|and|union|select|exec|1=1)\b")
    actual = evaluate(
        spark,
        lambda column: features.has_attack_tokens(column, "sqli"),
        EDGE_CASE_PAIRS,
    )
    assert actual == [
        token_regex.search(value) is not None for value in EDGE_CASE_PAIRS
    ]


def test_site_patterns_ignore_only_ascii_case(spark):
    def matches_pattern(column):
        return search.matches_any(column, ["(?i)ask"], search.ASCII)

    assert evaluate(spark, matches_pattern, ["ASK", "aſk", "as\u212a", None]) == [
        True,
        False,
        False,
        False,
    ]


def test_case_flag_does_not_leak_between_patterns():
    actual = kernels.search_any(pa.array(["A", "B", "b"]), ["(?i)a", "b"])
    assert actual.tolist() == [True, False, True]


def test_long_whitespace_runs_do_not_overflow_or_hang(spark):
    patterns = {1: r"(?i)('|%27)( |\+|%20)*or", 2: signatures.patterns(2)[4]}
    texts = ["'" + " " * 500_000 + "or", "select" + " " * 500_000]
    assert evaluate(
        spark, lambda column: search.matching_ids(column, patterns), texts
    ) == [[1], []]


def test_supports_patterns_exceeding_re2_repeat_limit():
    texts = pa.array(["a" * 1500, "a" * 1499 + "B", None])
    hits = kernels.find_matching_pattern_ids(texts, {7: "(?i)A{1500}", 9: "(?i)b"})
    assert hits.to_pylist() == [[7], [9], []]


@pytest.mark.parametrize(
    "pattern",
    ["x(a|bb){1001,}y", "x[a{]{999,1002}?y", r"x(a{40}){25,26}\{?y", "(?i)xA{0,1001}y"],
)
def test_large_repeat_counts_match_python_re(pattern):
    texts = [
        f"x{'a' * count}y" for count in (0, 998, 999, 1000, 1001, 1002, 1003, 1040)
    ]
    expected = [re.search(pattern, value) is not None for value in texts]
    assert kernels.search_any(pa.array(texts), [pattern]).tolist() == expected


def test_large_repeat_count_avoids_catastrophic_backtracking():
    texts = pa.array(["a" * 5_000 + "c" * 1_100, "aa" + "b" * 1_001])
    assert kernels.search_any(texts, ["(a+)+b{1001}"]).tolist() == [False, True]


@pytest.mark.parametrize("pattern", ["((a{999}){999}){999}", "a(?=b)"])
def test_unsupported_pattern_error_includes_signature_id(spark, pattern):
    signatures_df = make_df(
        spark,
        "site_signatures",
        [make_signature(1, "fine"), make_signature(77, pattern)],
    )
    with pytest.raises(ValueError, match="signature_id 77"):
        site_signatures.with_flag(make_df(spark, "raw_requests", []), signatures_df)


def test_searches_are_batched_across_decoding_passes(monkeypatch):
    calls = []
    original_search_any = kernels.search_any
    monkeypatch.setattr(
        kernels,
        "search_any",
        lambda *args: calls.append(1) or original_search_any(*args),
    )
    texts, decoded_once = (
        pa.array(["%" + "25" * depth + "41"]) for depth in (15_000, 14_999)
    )
    (result,) = kernels.percent_decode_until_stable(
        texts, decoded_once, ["%2541"], {}
    ).to_pylist()
    assert tuple(result.values()) == (15_001, "A", 14_999) and len(calls) < 100


def test_supports_pattern_count_above_automaton_limit():
    patterns = {pattern_id: f"<{pattern_id}>" for pattern_id in range(100)}
    assert kernels.find_matching_pattern_ids(
        pa.array(["<99><3>", ""]), patterns
    ).to_pylist() == [[3, 99], []]


def test_decoding_has_no_depth_limit(spark):
    texts = ["%" + "25" * 300 + "3Cb", "<b%41", "100%", ""]
    results = evaluate(spark, lambda column: search.decode_fully(column, ["<b"]), texts)
    assert [tuple(result.values()) for result in results] == [
        (301, "<b", 301),
        (1, "<bA", 0),
        (0, "100%", None),
        (0, "", None),
    ]
