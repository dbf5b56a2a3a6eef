"""Licence notice detection using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across
templates. Enough words are indexed that every match must contain at least one. Each occurrence of
an indexed word generates the candidate start offsets that roughly align it with the template, and
these offsets are deduplicated. A candidate matches if enough of the template's IDF weight is found
at the expected relative positions and all its key phrases match word for word.

The index is proportional to the templates in size and is sent to every task; texts are never
shuffled.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reqsift.llm.arrays import to_list_array, offsets, find_runs
from reqsift.llm.frames import with_text_derived_columns
from reqsift.llm.license_templates import TEMPLATES, LicenseTemplate
from reqsift.llm.words import EncodedWords, encode, keep_ascii

MATCH_TYPE = (
    "struct<label: string, template: int, start: long, length: long, coverage: double>"
)

_UNKNOWN_WORD = -1
_WORDS_PER_CHECK = 1 << 18


@dataclass(frozen=True)
class _IndexedTemplate:
    """An encoded template. Matching words may be shifted by up to ``slack`` positions."""

    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]
    slack: int


@dataclass(frozen=True)
class _TemplateIndex:
    """An inverted index. ``postings`` maps each rare word to (template index, position) pairs."""

    vocabulary: pa.Array
    labels: pa.Array
    entries: list[_IndexedTemplate]
    postings: dict[int, list[tuple[int, int]]]
    min_coverage: float


def _words(texts: pa.Array) -> EncodedWords:
    normalised = keep_ascii(texts, string.ascii_lowercase + string.digits)
    return encode(pc.ascii_split_whitespace(normalised))


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[slice]]:
    parts = _words(pa.array(re.split(r"[][]", template.wording)))
    words = parts.vocabulary.take(parts.codes).to_pylist()
    bounds = offsets(parts.counts)
    if not words:
        raise ValueError(f"A template of {template.label!r} has no words")
    key_phrases = [
        slice(*span) for span in zip(bounds[1:-1:2], bounds[2::2], strict=True)
    ]
    return words, key_phrases or [slice(0, len(words))]


def _build_index(
    templates: Sequence[LicenseTemplate], min_coverage: float, slack: int
) -> _TemplateIndex:
    parsed = [_parse_template(template) for template in templates]
    doc_freq = Counter(word for words, _ in parsed for word in set(words))
    word_to_code = {word: code for code, word in enumerate(sorted(doc_freq))}
    entries, postings = [], defaultdict(list)
    for words, key_phrases in parsed:
        idf = np.array([math.log1p(len(parsed) / doc_freq[word]) for word in words])
        weights = idf / idf.sum()
        is_exact = key_phrases == [slice(0, len(words))]
        idf_order = np.lexsort(([-len(word) for word in words], -idf))
        max_missing = np.count_nonzero(
            np.cumsum(weights[idf_order]) <= 1 - min_coverage + 1e-9
        )
        codes = np.array([word_to_code[word] for word in words])
        for position in idf_order[: 1 if is_exact else max_missing + 1]:
            postings[word_to_code[words[position]]].append((len(entries), position))
        entries.append(
            _IndexedTemplate(codes, weights, key_phrases, 0 if is_exact else slack)
        )
    labels = pa.array([template.label for template in templates], pa.string())
    return _TemplateIndex(
        pa.array(list(word_to_code), pa.string()),
        labels,
        entries,
        postings,
        min_coverage,
    )


def _find_candidate_starts(
    index: _TemplateIndex, codes: np.ndarray, hit_positions: np.ndarray
) -> dict[int, np.ndarray]:
    """Return each template's distinct candidate start offsets, given the indexed word positions."""
    candidates = defaultdict(list)
    sorted_hits = hit_positions[np.argsort(codes[hit_positions])]
    for run_start, count in zip(*find_runs(codes[sorted_hits]), strict=True):
        for template_id, position in index.postings[codes[sorted_hits[run_start]]]:
            slack = index.entries[template_id].slack
            for shift in range(-slack, slack + 1):
                candidates[template_id].append(
                    sorted_hits[run_start : run_start + count] - position + shift
                )
    return {
        template_id: np.unique(np.concatenate(starts))
        for template_id, starts in candidates.items()
    }


def _score_windows(
    entry: _IndexedTemplate, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's coverage (0 if a key phrase is missing) and exactly aligned weight."""
    is_match = sliding_window_view(windows, len(entry.words), axis=1) == entry.words
    has_phrases = [
        is_match[:, :, phrase].all(axis=2).any(axis=1) for phrase in entry.key_phrases
    ]
    coverage = np.all(has_phrases, axis=0) * (
        is_match.any(axis=1) @ entry.weights
    ).round(9)
    return coverage, is_match[:, entry.slack] @ entry.weights


def _find_template_matches(
    entry: _IndexedTemplate, codes: np.ndarray, starts: np.ndarray, min_coverage: float
) -> Iterator[tuple[int, float]]:
    """Yield (start, coverage) per match, keeping the best-aligned start within the slack window."""
    window_offsets = np.arange(-entry.slack, len(entry.words) + entry.slack)
    best = None
    for chunk in np.array_split(
        starts, 1 + len(starts) * len(window_offsets) // _WORDS_PER_CHECK
    ):
        coverage, alignment = _score_windows(
            entry, codes[chunk[:, None] + window_offsets]
        )
        for i in np.flatnonzero(coverage >= min_coverage):
            candidate = (alignment[i], chunk[i], coverage[i])
            if best and chunk[i] - best[1] > 2 * entry.slack:
                yield best[1:]
                best = None
            best = max(best or candidate, candidate)
    if best:
        yield best[1:]


def _scan_texts(texts: pa.Array, index: _TemplateIndex) -> list:
    words = _words(texts)
    # Pad between texts so that a match cannot span two of them.
    padding = max(
        (len(entry.words) + 2 * entry.slack for entry in index.entries), default=0
    )
    text_starts = offsets(words.counts)[:-1] + padding * np.arange(1, len(texts) + 1)
    index_codes = (
        pc.index_in(words.vocabulary, index.vocabulary)
        .fill_null(_UNKNOWN_WORD)
        .to_numpy()
    )
    codes = np.full(
        len(words.codes) + padding * (len(texts) + 1), _UNKNOWN_WORD, dtype=np.int32
    )
    positions = np.arange(len(words.codes)) + padding * (words.owners + 1)
    codes[positions] = index_codes[words.codes]
    hit_positions = positions[np.isin(index_codes, list(index.postings))[words.codes]]

    match_rows = sorted(
        (start, template_id, start + len(index.entries[template_id].words), coverage)
        for template_id, starts in _find_candidate_starts(
            index, codes, hit_positions
        ).items()
        for start, coverage in _find_template_matches(
            index.entries[template_id], codes, starts, index.min_coverage
        )
    )
    table = np.array(match_rows, dtype=float).reshape(-1, 4)
    starts, template_ids, ends = table[:, :3].astype(np.int64).T
    text_idx = np.searchsorted(text_starts, starts + padding, side="right") - 1
    relative_starts = np.maximum(starts - text_starts[text_idx], 0)
    lengths = (
        np.minimum(ends - text_starts[text_idx], words.counts[text_idx])
        - relative_starts
    )
    matches = pa.StructArray.from_arrays(
        [
            index.labels.take(template_ids),
            template_ids,
            relative_starts,
            lengths,
            table[:, 3],
        ],
        ["label", "template", "start", "length", "coverage"],
    )
    return [
        words.counts,
        to_list_array(matches, np.bincount(text_idx, minlength=len(texts))),
    ]


def with_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of all template matches in the full ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    match has a ``label``, a ``template`` index, a zero-based ``start`` and a ``length`` in words,
    and a ``coverage``: the fraction of the template's IDF weight found within ``slack`` words of
    the expected position. Matches are sorted by position, then template index, and may overlap.

    Null or empty texts have no words and no matches. Rows are scanned independently, including
    duplicates. Existing columns with the same names are replaced. Empty input gives empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    index = _build_index(templates, min_coverage, slack)
    schema = f"n_words long, matches array<{MATCH_TYPE}>"
    return with_text_derived_columns(
        docs, lambda texts: _scan_texts(texts, index), schema
    )
