"""Language-agnostic, document-level text features for the quality model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsift.llm.arrays import owners
from reqsift.llm.words import EncodedWords, encode, split_words

SIGNALS = (
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "log_line_words",
    "distinct_line_share",
    "closed_line_share",
)

_PROSE_PUNCTUATION = list(".,;:?'\"-()")
_SENTENCE_ENDS = list('.!?"。')


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per non-null text. An empty text yields all zeros."""
    words = split_words(texts)
    columns = [
        *_character_shares(texts),
        *_word_signals(words),
        *_line_signals(texts, words),
    ]
    return np.column_stack(columns)


def _character_shares(texts: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    class_masks = [
        np.char.isalpha(alphabet) & ~np.char.isupper(alphabet),
        np.char.isupper(alphabet),
        np.char.isdigit(alphabet),
        np.char.isspace(alphabet),
        np.isin(alphabet, _PROSE_PUNCTUATION),
    ]
    num_classes = len(class_masks) + 1
    char_classes = np.select(
        class_masks, range(len(class_masks)), len(class_masks)
    ).astype(np.uint8)[code_points]
    counts = np.bincount(
        owners(lengths) * num_classes + char_classes, minlength=len(texts) * num_classes
    )
    return counts.reshape(-1, num_classes).T / np.maximum(lengths, 1)


def _mean_per_text(words: EncodedWords, values: np.ndarray) -> np.ndarray:
    return np.bincount(words.owners, values, len(words.counts)) / np.maximum(
        words.counts, 1
    )


def _distinct_and_mode_counts(
    words: EncodedWords, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct code count and the frequency of its most common code."""
    num_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(words.owners * num_codes + codes, return_counts=True)
    mode_counts = np.zeros(len(words.counts), dtype=np.int64)
    np.maximum.at(mode_counts, keys // num_codes, counts)
    return np.bincount(keys // num_codes, minlength=len(words.counts)), mode_counts


def _word_signals(words: EncodedWords) -> list[np.ndarray]:
    word_counts = np.maximum(words.counts, 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    vocab_size = len(words.vocabulary)
    previous_codes = np.where(
        np.diff(words.owners, prepend=-1), vocab_size, np.roll(words.codes, 1)
    )
    distinct_words, mode_counts = _distinct_and_mode_counts(words, words.codes)
    distinct_bigrams, _ = _distinct_and_mode_counts(
        words, previous_codes.astype(np.int64) * vocab_size + words.codes
    )
    return [
        np.log1p(words.counts),
        np.log1p(_mean_per_text(words, lengths)),
        _mean_per_text(words, lengths <= 3),
        np.log1p(distinct_words) / np.log1p(word_counts),
        mode_counts / word_counts,
        _mean_per_text(words, previous_codes == words.codes),
        distinct_bigrams / word_counts,
    ]


def _line_signals(texts: pa.Array, words: EncodedWords) -> list[np.ndarray]:
    lines = encode(pc.split_pattern(texts, "\n"))
    line_counts = np.maximum(lines.counts, 1)
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.vocabulary), -1)
    ends_sentence = pc.is_in(last_chars, pa.array(_SENTENCE_ENDS)).to_numpy(
        zero_copy_only=False
    )
    distinct_lines, _ = _distinct_and_mode_counts(lines, lines.codes)
    return [
        np.log1p(words.counts / line_counts),
        distinct_lines / line_counts,
        _mean_per_text(lines, ends_sentence[lines.codes]),
    ]
