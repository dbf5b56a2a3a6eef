"""Test spelling variant grouping against an all-pairs comparison. Misspellings are synthetic."""

import random
from collections import Counter

import pytest

from reqsift.llm import jobs, jobs_sql, spelling
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpus import make_df, with_clashing_columns


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) > len(shorter) + 1:
        return False
    edit_index = next(
        (i for i in range(len(shorter)) if shorter[i] != longer[i]), len(shorter)
    )
    return (
        longer[edit_index + 1 :]
        == shorter[edit_index + (len(shorter) == len(longer)) :]
    )


def brute_force_variant_groups(counts, ratio=10):
    neighbors = {
        word: [other for other in counts if within_one_edit(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and counts[best] >= ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def collect_variant_groups(spark, counts, **options):
    words = make_df(spark, list(enumerate(Counter(counts).elements()))).selectExpr(
        "text AS word"
    )
    return collect_sorted_tuples(
        spelling.group_variants(with_clashing_columns(words, "n", "rank"), **options)
    )


def test_sample_documents_match_reference_sql(spark, sample_data):
    actual_df = jobs.group_spellings(spark, sample_data)
    assert_matches_sql(actual_df, jobs_sql.SPELLING_VARIANTS_SQL, sample_data)


def test_dense_vocabulary_with_doubled_letters_ties_and_chains_matches_brute_force(
    spark,
):
    rng = random.Random(1)
    words = ("".join(rng.choices("aab$￮🌰", k=rng.randint(1, 6))) for _ in range(900))
    counts = {word: rng.choice([1, 1, 1, 2, 2, 4, 5, 9, 20]) for word in words}
    expected = brute_force_variant_groups(counts, ratio=2)
    assert any(
        correction and correction != root for _, correction, root, *_ in expected
    )
    assert (
        collect_variant_groups(
            spark, counts | {None: 3}, min_length=1, min_count=1, ratio=2
        )
        == expected
    )


def test_long_words_are_compared_without_truncation(spark):
    rng = random.Random(2)
    limit = spelling.LITERAL_CHARACTERS
    word = "".join(rng.choices("abé", k=20_000))
    counts = {
        word: 20,
        word[:-1]: 2,
        word[:9_000] + "x" + word[9_001:]: 2,
        word[1:-1] + "x": 2,
    }
    counts |= {word[:size]: size for size in range(limit - 2, limit + 4)}
    counts |= {"x" + word[1:size]: 2 for size in range(limit - 2, limit + 4)}
    assert collect_variant_groups(spark, counts) == brute_force_variant_groups(counts)


def test_length_count_and_ratio_thresholds_are_inclusive(spark):
    counts = {
        "morning": 200,
        "mornings": 20,
        "mornxngs": 2,
        "warning": 2,
        "moaning": 21,
    }
    assert collect_variant_groups(spark, counts | {"mornin": 900, "morming": 1}) == [
        ("moaning", None, "moaning", 21, 1, None),
        ("morning", None, "morning", 200, 2, None),
        ("mornings", "morning", "morning", 20, 2, 200),
        ("mornxngs", "mornings", "morning", 2, 1, 20),
        ("warning", None, "warning", 2, 0, None),
    ]


def test_extracts_maximal_letter_runs_from_full_text(spark):
    rows = [(1, None), (2, ""), (3, "ÉTÉ×Ab it's Ōk 4x4"), (4, " " * 300_000 + "End")]
    docs = with_clashing_columns(
        make_df(spark, [*rows, (None, "so"), (None, "so")]), "word"
    )
    expected = [(3, "it"), (3, "ÉtÉ×ab"), (4, "end"), (None, "so"), (None, "so")]
    assert collect_sorted_tuples(spelling.extract_words(docs, min_length=2)) == expected


def test_empty_input_returns_no_rows_and_still_validates_ratio(spark):
    assert collect_variant_groups(spark, {}) == []
    with pytest.raises(ValueError, match="must exceed 1"):
        collect_variant_groups(spark, {}, ratio=1)
