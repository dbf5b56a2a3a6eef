"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reqsift.llm import bag_minhash, components, jobs, near_dedup
from reqsift.llm.near_dedup import NearDedupSettings
from reqsift.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    random_han_text,
    with_clashing_columns,
)


def bag(text, shingle_size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    )


def multiset_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(rows):
    bags = {doc_id: bag(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        if (
            right_id not in clusters[left_id]
            and multiset_jaccard(bags[left_id], bags[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_adversarial_corpus():
    """Build noisy variants, an edit chain, near-duplicates among texts sharing a passage, and repetitive texts."""
    rng = random.Random(1)
    original = prose(rng, 150)
    passage = prose(rng, 100)
    chain = [prose(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(120)
    ]
    overlapping = [f"{passage} {prose(rng, rng.randint(12, 40))}" for _ in range(90)]
    overlapping += [apply_random_edits(rng, text, 1) for text in overlapping[:15]]
    repetitive = [
        "one two three four five " * repeats for repeats in (10, 11, 30, 31, 100)
    ]
    return list(
        enumerate(
            [
                *variants,
                *chain,
                *overlapping,
                *repetitive,
                *EDGE_CASE_TEXTS,
                "A",
                "a b",
                "A  B",
            ]
        )
    )


@pytest.mark.parametrize(
    "counts",
    [((1, 1, 0), (0, 1, 1)), ((3, 5, 1), (4, 9, 0)), ((1000, 7, 2), (600, 300, 2))],
)
def test_minhash_match_rate_estimates_multiset_jaccard(counts):
    texts = ["a " * a + "b " * b + "c " * c for a, b, c in counts]
    left, right = bag_minhash.minhash_signatures(
        bag_minhash.shingle_bags(pa.array(texts), 1), 20_000
    )
    expected = multiset_jaccard(*(bag(text, 1) for text in texts))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.012)


def test_signature_is_independent_of_other_texts_in_batch():
    def compute_signatures(texts):
        return bag_minhash.minhash_signatures(
            bag_minhash.shingle_bags(pa.array(texts), 5), 64
        )

    texts = [prose(random.Random(n), n * n) for n in range(1, 30, 4)]
    assert np.array_equal(
        compute_signatures(texts),
        np.vstack([compute_signatures([text]) for text in texts]),
    )


def test_sample_documents_match_brute_force(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    assert collect_sorted_tuples(
        jobs.find_near_copies(spark, small_data)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("tile_texts", [2_048, 6])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, session_options, tile_texts
):
    session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = make_adversarial_corpus()
    marked_df = near_dedup.mark_near_duplicates(
        make_df(spark, rows), NearDedupSettings(tile_texts=tile_texts)
    )
    assert collect_sorted_tuples(marked_df) == brute_force_clusters(rows)


def test_pairs_in_same_bucket_are_compared_across_tiles(spark):
    docs_df = make_df(spark, make_adversarial_corpus())
    untiled_settings, tiled_settings = (
        NearDedupSettings(bands=1, band_rows=1, tile_texts=size) for size in (2_048, 4)
    )
    expected = collect_sorted_tuples(
        near_dedup.mark_near_duplicates(docs_df, untiled_settings)
    )
    assert (
        collect_sorted_tuples(near_dedup.mark_near_duplicates(docs_df, tiled_settings))
        == expected
    )


def make_templated_docs(count, min_suffix_words):
    """Build documents from a shared template followed by text that few other documents contain."""
    rng = random.Random(4)
    template = prose(rng, 174)
    lines = [prose(rng, 12, "xc") for _ in range(count // 3)]
    suffixes = (
        prose(rng, rng.randint(min_suffix_words, 40), "xb") for _ in range(count)
    )
    return list(
        enumerate(f"{template} {rng.choice(lines)} {suffix}" for suffix in suffixes)
    )


@pytest.mark.parametrize("fewest", [18, 1], ids=["none near", "the short ones near"])
def test_verified_text_count_scales_linearly_with_templated_docs(
    spark, monkeypatch, fewest
):
    verified_counts = []
    original_verify = near_dedup._verified_links

    def count_and_verify(tiles_df, *args):
        verified_counts[-1] += tiles_df.count()
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", count_and_verify)
    for num_docs in (300, 2_400):
        verified_counts.append(0)
        rows = make_templated_docs(num_docs, fewest)
        marked_df = near_dedup.mark_near_duplicates(
            make_df(spark, rows), NearDedupSettings(tile_texts=32)
        )
        assert num_docs > 300 or collect_sorted_tuples(
            marked_df
        ) == brute_force_clusters(rows)
    assert verified_counts[0] <= 10 * 300 and verified_counts[1] <= 10 * 2_400


def test_finds_near_duplicates_in_scripts_without_spaces(spark):
    text, unrelated_text = (
        random_han_text(random.Random(seed), 2_000) for seed in (5, 6)
    )
    rows = list(enumerate([text, text[:900] + "川" + text[901:], unrelated_text]))
    assert [
        row[1]
        for row in collect_sorted_tuples(
            near_dedup.mark_near_duplicates(make_df(spark, rows))
        )
    ] == [0, 0, 2]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(14)]
    rng = random.Random(2)
    prefix = prose(rng, 30_000)
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts += [f"{prefix} {prose(rng, 9_000)}", prefix, f"{prefix} end"]
    marked_df = near_dedup.mark_near_duplicates(make_df(spark, list(enumerate(texts))))
    assert [row[1] for row in collect_sorted_tuples(marked_df)] == [0, 0, 2, 3, 4, 4]


def test_keeps_one_unchanged_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (None, "A"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, rows), "kept", "class_id", "text_key", "buckets"
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (2, "a"),
        (2, "b"),
        (4, None),
        (None, "c"),
    ]
    marked_df = near_dedup.mark_near_duplicates(docs_df).filter("kept").drop("kept")
    assert collect_sorted_tuples(marked_df) == [
        (2, 2, 1),
        (2, 2, 3),
        (4, 4, 2),
        (None, None, 2),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_dedup.mark_near_duplicates(make_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 600)),
        (77, 77),
    ]
    roots_df = components.roots(spark.createDataFrame(edges, "one long, other long"))
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 600), 999)
    ]
    assert collect_sorted_tuples(roots_df) == expected
