"""Group spelling variants using a permuterm index.

Each word gets a terminator, and the index stores all of its rotations in sorted order. Consider the
rotation that puts a given character last. Words with a substitution at that position are exactly
those whose rotations share the preceding prefix, and the word with that character deleted is the
prefix itself. Each edit therefore maps to an index *range* whose words are all neighbours.

A range holds at most one word per character, so there are no hot keys. Scanning a range gives each
word its neighbour count and most frequent neighbour, with one row per word and no pairwise join.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsift.llm.frames import map_batches, materialise, sanitise_text

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
# Longer prefixes are stored as digests so that index size stays linear in word length.
LITERAL_CHARACTERS = 40

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# These two bytes never occur in valid UTF-8.
_TERMINATOR, _DIGESTED = b"\xff", b"\xfe"
_ENTRIES_PER_BATCH = 1 << 15
# What follows the range prefix in a rotation: nothing, or one character. Deleting a character that
# repeats the previous one gives the same word as deleting that one, so it must not count twice.
_NOTHING, _CHARACTER, _DOUBLED = range(3)


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z are lowercased. Texts are not truncated, and null or empty texts produce no words.
    Input rows are not deduplicated. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        sanitise_text(), F.lit(f"[{letters}]{{{max(1, min_length)},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def group_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per distinct word.

    Each input row is one occurrence of ``word``, and ``n`` is its count. Words that are null,
    shorter than ``min_length`` code points or rarer than ``min_count`` are excluded. Two words of
    any length are neighbours if their Levenshtein distance is 1, measured in code points.

    ``form`` is the most frequent neighbour (ties broken by code-point order) if it is at least
    ``ratio`` times as frequent as the word, and null otherwise. ``root`` is the last word in the
    chain of forms. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if ratio <= 1:
        raise ValueError(
            f"ratio must exceed 1, so that forms cannot go in circles, not {ratio}"
        )
    word = F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    counts = words.groupBy(word).agg(F.count("*").alias("n"))
    counts = counts.filter(
        (F.char_length("word") >= min_length) & (F.col("n") >= min_count)
    )
    # Rank by descending frequency, breaking ties by word, so the lowest rank is the best candidate.
    ordered = counts.orderBy(F.desc("n"), "word")
    vocabulary = materialise(
        ordered.withColumn("rank", F.monotonically_increasing_id())
    )

    neighbours = _count_neighbors(_build_rotation_index(vocabulary)).groupBy("rank")
    neighbours = neighbours.agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )
    forms = vocabulary.select("rank", "word", "n").toDF("best", "form", "form_n")
    meets_ratio = F.col("form_n") >= ratio * F.col("n")
    variants = materialise(
        vocabulary.join(neighbours.join(forms, "best"), "rank", "left").select(
            "word",
            F.when(meets_ratio, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_ratio, F.col("form_n")).alias("form_n"),
        )
    )
    return _propagate_roots(variants).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _build_rotation_index(vocabulary: DataFrame) -> DataFrame:
    """Build the sorted index, keying each rotation both with and without its last character."""

    def generate_rotations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            entry for row in rows for entry in _index_entries(row["word"], row["rank"])
        )
        entry_type = pa.struct(
            {"prefix": pa.binary(), "rest": pa.int8(), "rank": pa.int64()}
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    partitioned = vocabulary.select("word", "rank").repartition("rank")
    entries = map_batches(
        partitioned, generate_rotations, "prefix binary, rest tinyint, rank long"
    )
    return entries.repartitionByRange("prefix").sortWithinPartitions("prefix", "rank")


def _index_entries(word: str, rank: int) -> Iterator[tuple[bytes, int, int]]:
    for prefix in _rotation_prefixes(word, skipped=0):
        yield prefix, _NOTHING, rank
    for i, prefix in enumerate(_rotation_prefixes(word, skipped=1)):
        yield prefix, _DOUBLED if i and word[i] == word[i - 1] else _CHARACTER, rank


def _rotation_prefixes(word: str, skipped: int) -> Iterator[bytes]:
    """Yield each rotation of a word in order, without its last ``skipped`` characters."""
    offsets = range(len(word) + 1 - skipped)
    if len(word) - skipped <= LITERAL_CHARACTERS:
        return (
            word[i + skipped :].encode() + _TERMINATOR + word[:i].encode()
            for i in offsets
        )
    heads = _prefix_digests(word)
    tails = [*_prefix_digests(word[::-1])][::-1]
    return (
        _DIGESTED + tail + head
        for head, tail in zip(heads, tails[skipped:], strict=False)
    )


def _prefix_digests(word: str) -> Iterator[bytes]:
    """Yield a digest of every prefix of a word, starting with the empty prefix."""
    hasher = hashlib.blake2b(digest_size=16)
    yield hasher.digest()
    for character in word:
        hasher.update(character.encode())
        yield hasher.digest()


def _count_neighbors(index: DataFrame) -> DataFrame:
    """Return the neighbour count (``near``) and ``best`` rank per word in each multi-word range."""
    rank_window = Window.partitionBy("prefix").orderBy("rank")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rest, rank = F.col("rest"), F.col("rank")
    ranges = index.select(
        "rank",
        "rest",
        F.count_if(rest == _NOTHING).over(full_window).alias("shorter"),
        F.count_if(rest != _NOTHING).over(full_window).alias("longer"),
        F.count_if(rest == _CHARACTER).over(full_window).alias("insertions"),
        F.first(rank).over(full_window).alias("first"),
        F.lead(rank).over(rank_window).alias("next"),
    )
    deletions = F.when(rest == _CHARACTER, F.col("shorter")).otherwise(0)
    neighbour_count = F.when(rest == _NOTHING, F.col("insertions")).otherwise(
        F.col("longer") - 1 + deletions
    )
    best_rank = F.when(rank == F.col("first"), F.col("next")).otherwise(F.col("first"))
    return ranges.select(
        "rank", neighbour_count.alias("near"), best_rank.alias("best")
    ).filter(F.isnotnull("best"))


def _propagate_roots(variants: DataFrame) -> DataFrame:
    """Propagate roots from forms to their variants, one level per iteration.

    Counts drop by at least the ratio at each level, so few iterations are needed. Pointer jumping
    would skew the join by putting all words of a root under one key, whereas a form only matches
    its direct neighbours.
    """
    children = variants.filter(F.isnotnull("form"))
    levels = [variants.filter(F.isnull("form")).withColumn("root", F.col("word"))]
    remaining = children.count()
    while remaining:
        parents = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(materialise(children.join(parents, "form")))
        remaining -= levels[-1].count()
    return reduce(DataFrame.unionByName, levels)
