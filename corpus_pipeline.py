"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
but the last returns a subset of its input rows with all columns unchanged, including extra ones.
Inputs may contain nulls in any column and duplicate rows, and empty input produces empty output.
Texts are never truncated or filtered by length. Any number of languages and sources is supported.
"""

from pyspark.sql import DataFrame, SparkSession

from reqsift.llm import domains, exact_dedup, language, mixing, near_dedup
from reqsift.llm.frames import is_held_out
from reqsift.llm.jobs import packed_pieces, tokenizer_file
from reqsift.sources.tables import read_table, table_path
from reqsift.sources.workspace import new_temp_path

# Keep half of the tokens, so small domains and sources can be upweighted without repeating data.
MIXTURE_TARGETS = mixing.MixtureTargets(budget=0.5, max_rate=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the ``lang`` labels."""
    return language.filter_by_language(
        docs, language.train(docs.filter(~is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ``doc_id`` in each group."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ``doc_id`` in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to ``MIXTURE_TARGETS``, weighting sources and languages by sqrt(token count)."""
    model = domains.train(docs.filter(~is_held_out()), "lang")
    return mixing.resample_to_mixture(docs, model, MIXTURE_TARGETS, tokenizer_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the document pieces with their positions in packed sequences of 4,096 token ids."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to ``<stage>.parquet``.

    ``output_dir`` must not already contain those tables. It defaults to a new directory under the
    cluster's shared checkpoint directory.
    """
    base_dir = output_dir or new_temp_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(base_dir, name))
        docs = read_table(spark, base_dir, name)
    return docs
