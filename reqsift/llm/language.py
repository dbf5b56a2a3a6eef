"""Language identification by kernel ridge regression on a string kernel.

The kernel of two passages is the number of distinct n-grams of one to four UTF-8 bytes that they
share (the blended-spectrum presence kernel), normalised so that self-similarity is 1. N-grams are
hashed into ``NUM_HASH_BUCKETS`` buckets. Presence features saturate with length, so a long text is
split into equal passages and their kernels are averaged. This keeps scores independent of length.

Each language gets a one-vs-rest regression, fitted in the span of a few landmark passages (the
Nystrom method). The normal equations are summed across tasks. Since the kernel is an inner product,
the landmarks and their coefficients are precomputed into a 256 kB weight vector per language.
Scoring a batch of passages is then a single matrix product and needs no shuffle.
"""

import string
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    owners,
    positions_in_runs,
    iter_row_chunks,
)
from reqsift.llm.frames import (
    sample_per_label,
    materialise,
    sum_matrices,
    with_text_derived_columns,
)
from reqsift.llm.words import keep_ascii
from reqsift.sources.tables import repartition_across_cores

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 16
NUM_HASH_BUCKETS = 1 << HASH_BITS
PASSAGE_BYTES = 2_048
MIN_LANDMARKS = 4

_LETTER = r"\p{L}"
_PASSAGES_PER_PRODUCT = 16
_BUCKETS_PER_PRODUCT = 4_096
# Multiples of this unit sum exactly, so a score does not depend on the other texts in its batch.
_WEIGHT_UNIT = 2.0**-30
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their regression weights for each n-gram hash bucket.

    ``typical`` holds each regression's mean score on the training texts of its own language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    typical: np.ndarray


class PassageFeatures(NamedTuple):
    """A batch of passages: source text index, fraction of its letters, and bucket presence mask."""

    owners: np.ndarray
    shares: np.ndarray
    present: np.ndarray


def extract_passage_features(texts: pa.Array) -> Iterator[PassageFeatures]:
    """Yield features in batches. Case is ignored; ASCII digits and punctuation count as spaces."""
    data, bounds = flatten_bytes(
        keep_ascii(pc.utf8_lower(texts), string.ascii_lowercase)
    )
    sizes = np.diff(bounds)
    text_idx = owners(counts := -(-sizes // PASSAGE_BYTES))
    starts = (
        bounds[text_idx]
        + positions_in_runs(counts) * sizes[text_idx] // counts[text_idx]
    )
    ends = np.minimum(
        np.append(starts, len(data))[1:] + MAX_NGRAM_LENGTH - 1, bounds[text_idx + 1]
    )
    letter_counts = np.add.reduceat(data != ord(" "), starts, dtype=np.uint16)
    shares = (
        letter_counts / np.maximum(np.bincount(text_idx, letter_counts), 1)[text_idx]
    )
    for offset in range(0, len(starts), _PASSAGES_PER_PRODUCT):
        batch = slice(offset, offset + _PASSAGES_PER_PRODUCT)
        present = np.zeros((len(starts[batch]), NUM_HASH_BUCKETS), dtype=bool)
        for row, start, end in zip(present, starts[batch], ends[batch], strict=True):
            _mark_ngrams(row, data[start:end])
        yield PassageFeatures(text_idx[batch], shares[batch], present)


def _mark_ngrams(slots: np.ndarray, passage: np.ndarray) -> None:
    ngrams = passage.astype(np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        slots[((ngrams * _GOLDEN_RATIO) >> (32 - HASH_BITS)).astype(np.intp)] = True
        ngrams = (ngrams[:-1] << 8) | passage[length:]


def _project_features(
    texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply each text's mean feature vector by a matrix, read by bucket via ``get_rows``."""
    products = np.zeros((len(texts), get_rows(np.arange(0)).shape[1]))
    for text_idx, shares, present in extract_passage_features(texts):
        matrix = get_rows(active_buckets := np.flatnonzero(present.any(axis=0)))
        features = present.take(active_buckets, axis=1).astype(matrix.dtype)
        scales = shares / features.sum(axis=1) ** 0.5
        np.add.at(products, text_idx, scales[:, None] * (features @ matrix))
    return products


def train(
    examples: DataFrame,
    rows_per_language: int = 2_000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, on up to ``rows_per_language`` rows per label.

    ``doc_id`` only seeds the sample. The ``landmarks`` are split evenly across any number of
    languages, with at least ``MIN_LANDMARKS`` each. Rows with no language or no letters are
    ignored; if no rows remain, the model is empty.
    """
    sample = sample_per_label(examples, "lang", rows_per_language)[0]
    sample = materialise(
        repartition_across_cores(sample.filter(F.col("text").rlike(_LETTER)))
    )
    label_counts = dict(sorted(sample.groupBy("label").count().collect()))
    if not label_counts:
        return LanguageModel(
            (), np.zeros((NUM_HASH_BUCKETS, 0), np.float32), np.zeros(0)
        )
    bits, scales = _build_landmarks(
        sample, max(MIN_LANDMARKS, landmarks // len(label_counts))
    )
    gram, moments = _normal_equations(sample, tuple(label_counts), bits, scales)

    blocks = np.arange(NUM_HASH_BUCKETS).reshape(-1, _BUCKETS_PER_PRODUCT)
    unpack = partial(_unpack_landmark_bits, bits, len(scales))
    kernel = np.outer(scales, scales) * sum(
        part.T @ part for part in map(unpack, blocks)
    )
    solution = np.linalg.solve(
        gram + ridge * kernel + 1e-6 * np.eye(len(scales)), moments
    )
    scaled_weights = (
        unpack(block) @ (scales[:, None] * solution / _WEIGHT_UNIT) for block in blocks
    )
    weights = np.vstack(
        [np.float32(np.rint(part) * _WEIGHT_UNIT) for part in scaled_weights]
    )
    mean_scores = (moments * solution).sum(axis=0) / list(label_counts.values())
    return LanguageModel(tuple(label_counts), weights, mean_scores)


def _build_landmarks(
    sample: DataFrame, per_language: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a landmark bitset per hash bucket, and each landmark's kernel normalisation factor.

    The passage with the most letters serves as a text's landmark.
    """

    def pack_landmark_bits(texts: pa.Array) -> list[pa.Array]:
        bits = np.zeros((len(texts), NUM_HASH_BUCKETS // 8), np.uint8)
        max_shares = np.zeros(len(texts))
        for passages in extract_passage_features(texts):
            for text_idx, share, present in zip(*passages, strict=True):
                if share > max_shares[text_idx]:
                    bits[text_idx], max_shares[text_idx] = np.packbits(present), share
        return [to_binary_array(bits, np.arange(len(texts) + 1))]

    landmark_df = sample.filter(F.col("place") <= per_language)
    rows = (
        with_text_derived_columns(landmark_df, pack_landmark_bits, "bits binary")
        .select("bits")
        .collect()
    )
    packed = np.frombuffer(
        b"".join(sorted({bytes(row.bits) for row in rows})), np.uint8
    )
    present = np.unpackbits(packed).reshape(-1, NUM_HASH_BUCKETS)
    return (
        np.packbits(present, axis=0).T.copy(),
        np.maximum(present.sum(axis=1), 1) ** -0.5,
    )


def _unpack_landmark_bits(
    bits: np.ndarray, count: int, slots: np.ndarray
) -> np.ndarray:
    return np.unpackbits(bits[slots], axis=1, count=count).astype(np.float32)


def _normal_equations(
    sample: DataFrame, languages: tuple[str, ...], bits: np.ndarray, scales: np.ndarray
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot targets Y."""
    num_landmarks = len(scales)
    bits_bc = sample.sparkSession.sparkContext.broadcast(bits)

    def aggregate_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        kernel = scales * _project_features(
            chunk["text"], partial(_unpack_landmark_bits, bits_bc.value, num_landmarks)
        )
        labels = pc.index_in(chunk["label"], pa.array(languages)).to_numpy()
        return kernel.T @ np.hstack(
            [kernel, labels[:, None] == np.arange(len(languages))]
        )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(aggregate_chunk, iter_row_chunks([batch])))

    return np.hsplit(
        sum_matrices(
            sample, aggregate_batch, (num_landmarks, num_landmarks + len(languages))
        ),
        [num_landmarks],
    )


def regression_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the raw regression score for each text and language."""
    return _project_features(texts, lambda slots: weights[slots].astype(np.float64))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest raw score, and a ``score`` from 0 to 1.

    ``score`` is the raw score divided by that language's training mean, so similar languages are
    not penalised for splitting the raw score between them.

    Each row is scored independently on its full ``text``, so duplicate rows get identical results.
    Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model is empty. Existing columns with the same names are replaced.
    """
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    mean_scores = np.append(model.typical, 1)
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_batch(texts: pa.Array) -> list:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        undetermined = np.where(has_letter, -np.inf, np.inf)
        scores = np.column_stack(
            [regression_scores(texts, weights_bc.value), undetermined]
        )
        best = scores.argmax(axis=1)
        return [
            labels.take(best),
            has_letter * (scores.max(axis=1) / mean_scores[best]).clip(0, 1),
        ]

    return with_text_derived_columns(
        docs, predict_batch, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model. Text in an unseen script scores near 0,
    but an unseen language in a known script gets a partial score from its letters alone, so
    ``min_score`` must be well above 0. Texts without letters are always dropped. An empty model
    keeps all other rows.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    allowed_languages = list(model.languages if languages is None else languages)
    scored_df = predict_language(docs.select(F.struct("*").alias("row"), "text"), model)
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return scored_df.filter(is_accepted).select("row.*")
