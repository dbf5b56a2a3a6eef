"""Test repeat detection against brute-force window counts and suffix arrays against a naive sort."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import anchors, jobs, repeats, suffix_array
from reqsift.llm.repeats import RepeatSettings
from reqsift.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, with_clashing_columns

BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 97, 98, 255]), min_size=12, max_size=90
).map(bytes)


def brute_force_repeats(rows, window_size):
    """Return the ID, repeated spans and remaining bytes of each document."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window_size] for t in texts for i in range(len(t) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\0+", keep_mask)
        )
        results.append((doc_id, spans, bytes(compress(text, keep_mask))))
    return results


def collect_marked_spans(docs, repeat_settings=RepeatSettings()):
    rows = repeats.mark_repeats(docs, repeat_settings).collect()
    return Counter(
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept_bytes)) for r in rows
    )


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS, st.integers(1, 12), st.randoms(use_true_random=False))
def test_two_stage_sort_matches_naive_order_and_lcp_lengths(text, depth, rng):
    offsets = [i for i in range(len(text) - depth + 1) if rng.random() < 0.7]
    data = np.frombuffer(text, np.uint8)
    order = suffix_array.sort_suffixes(
        data, np.isin(np.arange(len(text)), offsets), depth
    )
    prefixes = [text[i : i + depth] for i in order]
    assert sorted(order) == offsets and prefixes == sorted(prefixes)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert (
        suffix_array.common_prefix_lengths(data, order, depth).tolist() == lcp_lengths
    )


def test_full_depth_sort_returns_suffix_array():
    data = np.frombuffer(b"mississippi", np.uint8)
    order = suffix_array.sort_suffixes(data, np.ones(11, bool), depth=11)
    assert order.tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]


@settings(deadline=None)
@given(BYTE_STRINGS, st.integers(1, 10))
def test_duplicate_windows_share_an_anchor_with_multiple_uses(text, anchor_bytes):
    text, window_size = text + text[:15], 10
    is_window = np.arange(len(text)) <= len(text) - window_size
    runs = anchors.stretches(
        np.frombuffer(text, np.uint8), is_window, window_size, anchor_bytes, 0
    )
    seen = {}
    for i, anchor in zip(
        is_window.nonzero()[0], runs.anchors.repeat(runs.windows), strict=True
    ):
        if (window := text[i : i + window_size]) in seen:
            assert (
                seen[window] == anchor and runs.uses[runs.anchors == anchor].sum() > 1
            )
        seen[window] = anchor


def test_sample_documents_match_brute_force(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeats(rows, 200):
        removed = sum(length for _, length in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, removed + len(kept_bytes), removed, len(spans), digest)
        )
    assert collect_sorted_tuples(
        jobs.find_repeated_passages(spark, small_data)
    ) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1 << 16, 600])
def test_finds_all_repeats_regardless_of_block_size(
    spark, session_options, block_bytes
):
    session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(1)
    duplicate = prose(rng, 12, "xc")
    line = "-- a line that is common --"
    passage = prose(rng, 9, "xb")

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 14)))

    texts = [duplicate] * 70 + [make_noise() + line + make_noise() for _ in range(120)]
    texts += [prose(rng, 5) + passage + prose(rng, 5) for _ in range(20)]
    texts += [
        "ab" * 21,
        "cd" * 20 + "c",
        "z" * 41,
        "y" * 40,
        "q" * 300 + "a",
        passage[:20],
    ]
    rows = list(enumerate(texts))
    actual = collect_marked_spans(make_df(spark, rows), RepeatSettings(40, block_bytes))
    assert actual == Counter(brute_force_repeats(rows, 40))


def test_edge_case_rows_and_long_texts_match_brute_force(spark):
    rng = random.Random(2)
    duplicate, at_min, below_min, split_text = (
        prose(rng, 60)[:size] for size in (250, 200, 199, 300)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 60_000) + at_min,
        at_min,
        below_min,
        below_min,
        split_text,
    ]
    rows = [*enumerate([*texts, split_text[:150], split_text[150:]]), (0, "again")]
    rows += [(None, duplicate), (None, duplicate), (None, prose(rng, 60))]
    docs = with_clashing_columns(
        make_df(spark, rows), "spans", "kept_bytes", "row_key", "start"
    )
    assert collect_marked_spans(docs) == Counter(brute_force_repeats(rows, 200))


def test_removes_every_span_from_long_text_with_many_repeats(spark):
    unique_segments = [
        hashlib.sha256(str(i).encode()).hexdigest() for i in range(30_000)
    ]
    text = "".join(f"{segment}{' ' * 41}" for segment in unique_segments)
    ((_, spans, kept_bytes),) = collect_marked_spans(
        make_df(spark, [(1, text)]), RepeatSettings(40)
    )
    assert (1, spans, kept_bytes) == brute_force_repeats([(1, text)], 40)[0] and len(
        spans
    ) == 30_000


def test_drop_repeats_preserves_utf8_boundaries_and_columns(spark):
    rows = [(1, "one é0123456789ö end"), (2, "©0123456789ü"), (3, None), (4, "� stays")]
    docs = with_clashing_columns(make_df(spark, rows), "spans")
    deduplicated_df = repeats.drop_repeats(docs, RepeatSettings(min_bytes=10))
    assert deduplicated_df.columns == docs.columns
    assert [row[1] for row in collect_sorted_tuples(deduplicated_df)] == [
        "one  end",
        "",
        None,
        "� stays",
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_marked_spans(make_df(spark, []))
