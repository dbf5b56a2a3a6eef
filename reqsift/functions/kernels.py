"""Text-processing kernels that run on Arrow batches inside Spark tasks.

This module is pickled by value for executors, so it must not import anything from this package.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATTERNS_PER_AUTOMATON = 32
MAX_UNROLLED_CHARACTERS = 100_000
CHARACTERS_PER_SEARCH = 1 << 22
CODE_POINT_BITS = 21
# The text index must fit alongside a code point in a 32-bit sort key.
TEXTS_PER_SORT = 1 << (32 - CODE_POINT_BITS)

_REGEX_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\.|{(\d+)(,?)(\d*)}\??|.", re.DOTALL
)
_PERCENT_ESCAPE = "%[0-9a-fA-F]{2}"


def replace_characters(texts: pa.Array, replacements: Mapping[str, str]) -> pa.Array:
    """Apply single-character replacements. The characters being replaced must be non-ASCII."""
    if pc.all(pc.string_is_ascii(texts), min_count=0).as_py():
        return texts
    for character, replacement in replacements.items():
        texts = pc.replace_substring(texts, character, replacement)
    return texts


def search_any(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the texts that match any pattern. Nulls never match."""
    matches = np.zeros(len(texts), dtype=bool)
    for group in batched(patterns, PATTERNS_PER_AUTOMATON):
        matches |= _search_combined_patterns(texts, group)
    return matches


def find_matching_pattern_ids(texts: pa.Array, patterns: Mapping[int, str]) -> pa.Array:
    """Return the ids of the patterns that match each text, in the order of ``patterns``."""
    matched_rows = np.flatnonzero(search_any(texts, list(patterns.values())))
    matched_texts = texts.take(matched_rows)
    matches = np.zeros((len(matched_rows), len(patterns)), dtype=bool)
    for index, pattern in enumerate(patterns.values()):
        matches[:, index] = search_any(matched_texts, [pattern])
    sizes = np.zeros(len(texts) + 1, dtype=np.int32)
    sizes[matched_rows + 1] = matches.sum(axis=1)
    ids = np.fromiter(patterns, dtype=np.int64)[matches.nonzero()[1]]
    return pa.ListArray.from_arrays(sizes.cumsum(dtype=np.int32), ids)


def _search_combined_patterns(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    try:
        matches = pc.match_substring_regex(
            texts, "|".join(f"(?:{regex})" for regex in patterns)
        )
    except pa.ArrowInvalid as exc:
        if len(patterns) > 1:
            return np.any(
                [_search_combined_patterns(texts, [regex]) for regex in patterns],
                axis=0,
            )
        if "repetition" not in str(exc):
            raise
        matches = pc.match_substring_regex(texts, _unroll_repeats(patterns[0]))
    return matches.fill_null(False).to_numpy(zero_copy_only=False)


def _unroll_repeats(pattern: str) -> str:
    """Expand counted repetitions, since RE2 limits repeat counts to 1,000."""
    groups = [[]]
    for token in _REGEX_TOKEN.finditer(pattern):
        if token[1]:
            atom = f"(?:{groups[-1].pop()})"
            low = int(token[1])
            high = int(token[3] or token[1])
            if sum(map(len, groups[-1])) + len(atom) * high > MAX_UNROLLED_CHARACTERS:
                raise ValueError("its repeat counts are too large")
            suffix = (
                f"{atom}*" if token[2] and not token[3] else f"{atom}?" * (high - low)
            )
            groups[-1].append(f"(?:{atom * low}{suffix})")
        elif token[0] == "(":
            groups.append(["("])
        elif token[0] == ")":
            group = "".join(groups.pop())
            groups[-1].append(f"{group})")
        else:
            groups[-1].append(token[0])
    return "".join(groups[0])


def entropy(texts: pa.Array) -> np.ndarray:
    """Compute the base-2 Shannon entropy of each text's code points; 0 for null or empty text."""
    texts, entropies = texts.fill_null(""), np.zeros(len(texts))
    for start in range(0, len(texts), TEXTS_PER_SORT):
        chunk = slice(start, start + TEXTS_PER_SORT)
        entropies[chunk] = _entropy_by_sorting(texts[chunk])
    return entropies


def _entropy_by_sorting(texts: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(texts).to_numpy()
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
    key_prefixes = np.arange(len(texts), dtype=np.uint32) << CODE_POINT_BITS
    keys, counts = np.unique(
        np.repeat(key_prefixes, lengths) | code_points, return_counts=True
    )
    text_ids = (keys >> CODE_POINT_BITS).astype(np.intp)
    probabilities = counts / lengths[text_ids]
    return np.bincount(text_ids, -probabilities * np.log2(probabilities), len(texts))


def frequent_values(
    batches: Iterable[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    """Count the values that make up at least ``share`` of a batch's non-null rows, per column."""
    for batch in batches:
        for name in batch.column_names:
            non_null = batch[name].drop_null()
            values, row_counts = non_null.value_counts().flatten()
            names = pa.repeat(pa.scalar(name, values.type), len(values))
            counts = pa.record_batch(
                {"column_name": names, "value": values, "rows": row_counts}
            )
            yield counts.filter(
                pc.greater_equal(row_counts, int(share * len(non_null)))
            )


def percent_decode_until_stable(
    texts: pa.Array,
    decoded_once: pa.Array,
    patterns: Sequence[str],
    replacements: Mapping[str, str],
) -> pa.Array:
    """Percent-decode each text until it is stable, recording the first pass that matches a pattern.

    ``decoded_once`` is null for texts without an escape. Only texts that still have one after that
    pass are decoded here, and the results of multiple passes are searched in batches.
    """
    no_hit = np.iinfo(np.int32).max
    passes = decoded_once.is_valid().to_numpy(zero_copy_only=False).astype(np.int32)

    def matches_pattern(candidates: pa.Array) -> np.ndarray:
        return search_any(replace_characters(candidates, replacements), patterns)

    first_hit = np.select(
        [matches_pattern(texts), matches_pattern(decoded_once)], [0, 1], no_hit
    )
    is_nested = search_any(decoded_once, [_PERCENT_ESCAPE])
    final_texts = []

    def iter_unsearched_passes() -> Iterator[tuple[int, int, str]]:
        for row in np.flatnonzero(is_nested):
            text = decoded_once[row].as_py()
            while (decoded := unquote(text)) != text:
                text, passes[row] = decoded, passes[row] + 1
                if first_hit[row] == no_hit:
                    yield row, passes[row], text
            final_texts.append(text)

    for chunk in _chunk_passes(iter_unsearched_passes()):
        rows, pass_numbers, candidates = zip(*chunk, strict=True)
        matches = matches_pattern(pa.array(candidates, texts.type))
        np.minimum.at(
            first_hit, np.array(rows)[matches], np.array(pass_numbers)[matches]
        )
    stable = pc.coalesce(decoded_once, texts)
    stable = pc.replace_with_mask(
        stable, pa.array(is_nested), pa.array(final_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [passes, stable, pa.array(first_hit, pa.int32(), first_hit == no_hit)],
        names=["rounds", "decoded_text", "first_hit_round"],
    )


def _chunk_passes(
    passes: Iterable[tuple[int, int, str]],
) -> Iterator[list[tuple[int, int, str]]]:
    chunk, char_count = [], 0
    for decode_pass in passes:
        chunk.append(decode_pass)
        char_count += len(decode_pass[-1])
        if char_count >= CHARACTERS_PER_SEARCH:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
