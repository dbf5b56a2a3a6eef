"""Spark jobs that each apply one corpus operator to a full table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.llm import (
    domains,
    exact_dedup,
    language,
    licenses,
    main_text,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    repeats,
    spelling,
    warc,
    whitening,
)
from reqsift.llm.frames import is_held_out, materialise
from reqsift.llm.html_examples import generate_example_pages
from reqsift.llm.license_templates import BASE_TEMPLATES
from reqsift.sources.tables import read_table, read_tables
from reqsift.sources.workspace import new_temp_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def score_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.3, quantile: float = 0.15
) -> DataFrame:
    """Train a quality model on ``labels``, excluding the 20% holdout, and score every document.

    ``predicted`` is 1 when ``score >= min_score``. ``kept`` is false for the bottom ``quantile``.
    """
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    model = quality.train_on_labels(docs, labels.filter(~is_held_out()))
    scored = quality.with_scores(docs, model).select("doc_id", "score", "strength")
    return quality.with_quantile_flag(scored, quantile).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
        "strength",
        "kept",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and return record metadata.

    ``output_dir`` must not exist yet; it defaults to a new path in the shared workspace. Revisit
    records report the payload size and digest of the archived response they refer to.
    """
    archive_dir = output_dir or new_temp_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_columns)
    headers = materialise(records.drop("payload", "archive", "date"))
    resolved = warc.resolve_revisits(headers, tuple(payload_columns))
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "record_id"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.predict_language(
        docs, language.train(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document mentions.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover base template matches only,
    while ``labels`` covers all templates. ``score`` is the highest coverage of any match.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return licenses.with_license_matches(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the ``TOKENIZER`` path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_documents(
        docs, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the built-in example pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.train(generate_example_pages(spark))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def plan_mixture(
    spark: SparkSession,
    data_dir: str,
    domain_column: str = "lang",
    domain_weights: Sequence[str] = (),
    source_weights: Sequence[str] = (),
    budget: float = mixing.MixtureTargets.budget,
    max_rate: float = mixing.MixtureTargets.max_rate,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target domain and source mix.

    Weights use the format ``name=number`` and default to the square root of the current sizes.
    Domains default to languages; ``domain`` is a document's most likely domain. Token counts use
    the same token IDs as ``pack_sequences``. The last columns report how well the targets were met.
    """

    def parse_weights(weights: Sequence[str]) -> dict[str, float] | None:
        return {
            name: float(value) for name, value in (w.rsplit("=", 1) for w in weights)
        } or None

    weights = parse_weights(domain_weights), parse_weights(source_weights)
    targets = mixing.MixtureTargets(*weights, budget=budget, max_rate=max_rate)
    docs = read_table(spark, data_dir, "documents")
    model = domains.train(docs.filter(~is_held_out()), domain_column)
    plan_df = mixing.plan(docs, model, targets, tokenizer_file(tokenizer_dir))
    posterior = F.array_max("posteriors").alias("posterior")
    return plan_df.select(
        [posterior if name == "posteriors" else name for name in plan_df.columns]
    )


def find_near_copies(
    spark: SparkSession,
    data_dir: str,
    settings: near_dedup.NearDedupSettings = near_dedup.NearDedupSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )


def find_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and return each query's ``k`` nearest neighbours by inner product.

    The queries are the rows whose ``vec_id`` is divisible by ``query_every``.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_graphs(vectors), queries, k)


def find_exact_copies(
    spark: SparkSession, data_dir: str, keep: str = "largest"
) -> DataFrame:
    """Group exact duplicates by text and flag the document to keep in each group."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_exact_duplicates(docs, keep, columns=("doc_id", digest))
    return marked.select("doc_id", *exact_dedup.RESULT_COLUMNS, "text_sha256")


def group_spellings(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10.0,
) -> DataFrame:
    """Map each word to a much more frequent spelling at edit distance 1, if there is one."""
    words = spelling.extract_words(read_table(spark, data_dir, "documents"), min_length)
    return spelling.group_variants(words, min_length, min_count, ratio)


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Project all embeddings onto their top principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors, components)
    return whitening.whiten(vectors, model).select("vec_id", "whitened")


def find_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    settings: repeats.RepeatSettings = repeats.RepeatSettings(),
) -> DataFrame:
    """Return per-document stats on corpus-wide duplicate spans and a hash of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.mark_repeats(docs, settings).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
