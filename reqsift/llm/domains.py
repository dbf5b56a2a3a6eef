"""A naive Bayes classifier that gives each text a posterior over domains."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.arrays import to_list_array, iter_row_chunks
from reqsift.llm.frames import map_batches, sample_per_label, with_text_derived_columns
from reqsift.llm.tokens import broadcast_encoder
from reqsift.llm.words import EncodedWords, split_lowercase_words

NUM_HASH_BUCKETS = 1 << 16
# Fallback domain for all texts when the model was trained without any labelled rows.
UNLABELLED = "unlabelled"

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Domains sorted by name, and the per-domain log-likelihood of each word hash bucket."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray


def _hash_words(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    words = split_lowercase_words(texts)
    return words, (words.hashes() % NUM_HASH_BUCKETS).astype(np.intp)


def train(
    examples: DataFrame, label_col: str, rows_per_domain: int = 2_000
) -> DomainModel:
    """Train a model to predict ``label_col`` from ``text``, on up to ``rows_per_domain`` rows each.

    ``doc_id`` is only used to seed the sample. Unlabelled rows are ignored. The number of domains
    is unlimited, but each adds 256 kB to the model.
    """
    examples_df = examples.withColumn(label_col, F.col(label_col).cast("string"))
    sample_df, label_counts = sample_per_label(examples_df, label_col, rows_per_domain)
    domains = tuple(label_counts) or (UNLABELLED,)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            labels = (
                pc.index_in(chunk["label"], pa.array(domains))
                .to_numpy()
                .astype(np.int64)
            )
            words, buckets = _hash_words(chunk["text"])
            cell_counts = np.unique(
                labels[words.owners] * NUM_HASH_BUCKETS + buckets, return_counts=True
            )
            yield pa.record_batch(list(cell_counts), ["cell", "words"])

    partial_counts = map_batches(sample_df, count_words, "cell long, words long")
    totals = partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    counts = np.zeros((len(domains), NUM_HASH_BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["words"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return DomainModel(domains, np.log(frequencies + _SMOOTHING / NUM_HASH_BUCKETS))


def with_posteriors(
    docs: DataFrame, model: DomainModel, tokenizer_file: str | None = None
) -> DataFrame:
    """Add the ``tokens`` count of the full ``text``, and its ``posteriors`` in model domain order.

    The count matches packing, including the end token; without a tokenizer it is the word count.
    Words are far from independent, so the log-likelihood is divided by the square root of the word
    count. A mixed-domain text thus gets a share of each domain. A text without words gets a uniform
    posterior.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    encoder = tokenizer_file and broadcast_encoder(docs.sparkSession, tokenizer_file)

    def score_texts(texts: pa.Array) -> list:
        words, buckets = _hash_words(texts)
        sums = [
            np.bincount(words.owners, domain[buckets], len(texts))
            for domain in model_bc.value
        ]
        logits = np.column_stack(sums) / np.sqrt(np.maximum(words.counts, 1))[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        token_counts = encoder().encode(texts)[1] + 1 if encoder else words.counts
        return [
            token_counts,
            to_list_array(posteriors.ravel(), np.full(*posteriors.shape)),
        ]

    return with_text_derived_columns(
        docs, score_texts, "tokens long, posteriors array<double>"
    )
