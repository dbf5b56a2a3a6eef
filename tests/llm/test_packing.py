"""Tests that sequence packing round-trips the tokenizer's token ids exactly."""

import os
import random
import zlib
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reqsift.llm import jobs, packing, tokens
from reqsift.llm.packing import PackingSettings
from reqsift.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, with_clashing_columns

SPACES = " \t\n\r\x0b\x0c\x1c\x85\xa0 "
EDGE_CASE_FRAGMENTS = [
    *SPACES,
    "'s",
    "'",
    "é",
    "́",
    "Σ",
    "İ",
    "12",
    "!?",
    "<|endoftext|>",
    "Word",
]


def tokenizer_file(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(texts, name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def checked_group_lengths(pieces, group_col, position_col):
    """Return the total length of each group, asserting that its pieces are contiguous and non-empty."""
    totals = {}
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece[group_col], piece[position_col])
    )
    for key, group_pieces in groupby(sorted_pieces, lambda piece: piece[group_col]):
        totals[key] = 0
        for piece in group_pieces:
            assert piece[position_col] == totals[key] and piece.length > 0
            totals[key] += piece.length
    return totals


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file()).read_text()
    assert tokens.encodes_words_independently(tokenizer_json)
    return tokens.WordEncoder(tokenizer_json), tokens.TextEncoder(tokenizer_json)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_word, by_text = (
        [array.tolist() for array in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert by_word == by_text


def test_word_encoder_matches_text_encoder_on_latin_letters_and_symbols(encoders):
    characters = [*map(chr, range(0x180))]
    texts = [f"{c} {c}s Ab{c} {c}{c}. a{c}b? x.{c}" for c in characters]
    by_word, by_text = (
        [array.tolist() for array in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert by_word == by_text


def test_differencing_returns_expected_loads():
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [16, 14]
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [11, 11, 8]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 9))
def test_differencing_assigns_each_item_exactly_once(lengths, num_bins):
    bins = packing.partition_by_differencing(lengths, num_bins)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(lengths))
    )
    assert len(bins) == min(num_bins, len(lengths))
    assert all(load == sum(lengths[item] for item in items) for load, items in bins)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=7), st.integers(1, 3))
def test_differencing_stays_within_approximation_bound(lengths, num_bins):
    assignments = product(range(num_bins), repeat=len(lengths))
    optimal_load = min(
        np.bincount(assignment, lengths).max() for assignment in assignments
    )
    max_load = packing.partition_by_differencing(lengths, num_bins)[0][0]
    assert (
        optimal_load <= max_load <= optimal_load * (4 * num_bins - 1) / (3 * num_bins)
    )
    assert max_load == optimal_load or len(lengths) > num_bins + 2


def test_packs_sample_documents_losslessly_with_high_fill_rate(spark, small_data):
    texts_by_id = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    token_ids = dict(zip(texts_by_id, expected_ids(texts_by_id.values()), strict=True))
    pieces = jobs.pack_sequences(spark, small_data).collect()
    assert checked_group_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
    sequence_lengths = list(
        checked_group_lengths(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 4_096 and np.mean(sequence_lengths) >= 0.95 * 4_096


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_assembled_sequences(spark, name):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 60)) for _ in range(80))]
    docs_df = with_clashing_columns(
        make_df(spark, list(enumerate(texts))), "ids", "start", "length"
    )
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file(name), 2, PackingSettings(64, pool_bytes=3_600)
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 9, 64).collect()
    }
    restored_ids = [[] for _ in texts]
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored_ids[piece.doc_id] += token_ids[piece.offset :][: piece.length].tolist()
    assert restored_ids == expected_ids(texts, name)
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 64 - row.tokens
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [9] * padding


def test_splits_documents_further_only_when_fill_rate_would_be_low(spark):
    def pack(num_words):
        docs_df = make_df(spark, [(n, "a " * num_words) for n in range(200)]).coalesce(
            1
        )
        return packing.pack_documents(
            docs_df, tokenizer_file(), 2, PackingSettings(64)
        ).collect()

    assert len(pack(31)) == 200
    assert (
        np.mean(list(checked_group_lengths(pack(32), "sequence_id", "offset").values()))
        >= 0.96 * 64
    )


def test_small_partitions_are_packed_into_one_sequence(spark):
    docs_df = spark.range(300, numPartitions=20).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    pieces = jobs.packed_pieces(docs_df).collect()
    assert list(checked_group_lengths(pieces, "sequence_id", "offset").values()) == [
        1_200
    ]


def test_sequence_ids_are_unique_when_pools_share_a_task_or_overflow(spark):
    docs_df = spark.range(300).selectExpr("least(id, 99) AS doc_id", "'a b c' AS text")
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file(), 2, PackingSettings(pool_bytes=690)
    )
    sequence_lengths = checked_group_lengths(
        pieces_df.coalesce(1).collect(), "sequence_id", "offset"
    ).values()
    assert sum(sequence_lengths) == 1_200 and max(sequence_lengths) == 80


def test_packing_is_independent_of_file_layout_and_batch_size(
    spark, session_options, tmp_path
):
    rng = random.Random(2)
    docs_df = make_df(
        spark, [(n % 150, prose(rng, rng.randint(1, 90))) for n in range(200)] * 2
    )

    def write_and_pack(num_files):
        docs_df.repartition(num_files).write.parquet(str(tmp_path / str(num_files)))
        stored_df = spark.read.parquet(str(tmp_path / str(num_files)))
        return collect_sorted_tuples(
            packing.pack_documents(
                stored_df, tokenizer_file(), 2, PackingSettings(256, 3_000)
            )
        )

    single_file_pieces = write_and_pack(1)
    session_options({"spark.sql.shuffle.partitions": "3"})
    session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert write_and_pack(4) == single_file_pieces


def test_packs_duplicate_rows_and_null_ids_regardless_of_row_order(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (1, "c")]
    forward_pieces, reversed_pieces = (
        collect_sorted_tuples(
            jobs.packed_pieces(make_df(spark, input_rows).coalesce(1))
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_pieces == reversed_pieces
    assert [row[:3] for row in forward_pieces] == [
        (1, 0, 2),
        (1, 0, 3),
        (1, 0, 3),
        (None, 0, 1),
    ]
    assert jobs.packed_pieces(make_df(spark, [])).collect() == []
