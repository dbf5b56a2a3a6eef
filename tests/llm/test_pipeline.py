"""End-to-end pipeline tests on a synthetic corpus with injected edge cases."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    write_data_folder,
    make_df,
    make_multilingual_docs,
    prose,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    langs = rng.choices(["xa", "xb"], [4, 1], k=400)
    clean_rows = [
        (
            n,
            prose(rng, 120, lang),
            lang if n % 9 else None,
            rng.choice(["web"] * 4 + [None]),
        )
        for n, lang in enumerate(langs)
    ]
    invalid_rows = [(500, None), (501, ""), (502, "12 34"), (None, None)]
    exact_duplicates = [(-1, *clean_rows[1][1:]), clean_rows[2]]
    near_duplicates = [
        (600, clean_rows[3][1] + " more", "xa", "web"),
        (601, clean_rows[4][1].upper()),
    ]
    docs_df = make_df(
        spark, clean_rows + invalid_rows + exact_duplicates + near_duplicates
    )
    docs_df = with_clashing_columns(docs_df, "score", "kept", "rate", "tokens", "ids")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").collect()

    def read_stage_output(stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{stage}.parquet"))
        assert stage_df.columns == docs_df.columns
        return sorted(stage_df.collect())

    assert [row.doc_id for row in read_stage_output("language_id")] == sorted(
        [-1, 2, *range(400), 600, 601]
    )
    assert [row.doc_id for row in read_stage_output("exact_dedup")] == [
        *range(400),
        600,
        601,
    ]
    assert [row[:4] for row in read_stage_output("near_dedup")] == clean_rows
    mixed_rows = read_stage_output("mixing")
    assert 160 <= len(mixed_rows) == len(set(mixed_rows)) <= 240
    assert (
        0.25 <= sum(row.source is None for row in mixed_rows) / len(mixed_rows) <= 0.42
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in mixed_rows}


def test_300_languages_and_very_long_text_pass_filters(spark, tmp_path):
    rows = make_multilingual_docs(300, 6)
    words = rows[0][1].split()
    rows.append((-1, " ".join(random.Random(2).choices(words, k=90_000)), None, "web"))
    data_dir = write_data_folder(tmp_path, documents=rows)
    assert corpus_pipeline.run(spark, data_dir, tmp_path / "out").count() > 300
    assert spark.read.parquet(
        str(tmp_path / "out" / "near_dedup.parquet")
    ).count() == len(rows)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, documents=[])).collect()
        == []
    )
