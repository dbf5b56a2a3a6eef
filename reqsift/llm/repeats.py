"""Corpus-wide exact substring deduplication using suffix arrays sharded by content.

A *window* is a substring of ``min_bytes`` bytes within one document. Identical windows have the
same anchor (see ``anchors``), so the corpus suffix array can be built in independent shards.

1. Count the anchors. A segment whose anchor occurs only once has no duplicates and is filtered out.
2. Extract the remaining segments as *fragments* and shuffle them by anchor.
3. Each task sorts the suffixes of a few hundred kilobytes of fragments at a time (see
   ``suffix_array``). A window is repeated if it shares ``min_bytes`` with an adjacent suffix.
4. Split skewed anchors, such as those of large duplicate clusters or boilerplate lines, into
   blocks. Each block emits its own repeats and forwards one copy of each distinct window. These are
   re-anchored on longer substrings, eventually the whole window, for the next iteration.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.llm import anchors, suffix_array
from reqsift.llm.anchors import Stretches
from reqsift.llm.arrays import (
    flatten_bytes,
    iter_row_chunks,
    find_runs,
    rebatch_by_group,
)
from reqsift.llm.frames import salted_join, map_batches, materialise, unpack_rows

# Composite document key: a hash of the id and text, and a non-null hash of the id alone.
_DOCUMENT_KEY = ["row_key", "id_key"]
_SEGMENT_FIELDS = "windows long, anchor long, uses long"
_FRAGMENT_SCHEMA = (
    f"row_key long, id_key long, start long, {_SEGMENT_FIELDS}, text binary"
)
_FRAGMENTS_PER_BATCH = 8_192
_BLOCKS_PER_SORT = 4


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length (``min_bytes``) and target fragment block size (``block_bytes``)."""

    min_bytes: int = 200
    block_bytes: int = 1 << 16

    def __post_init__(self):
        if not 2 <= self.min_bytes <= self.block_bytes / 4:
            raise ValueError(
                "min_bytes must be at least 2, and at most a quarter of block_bytes"
            )


def mark_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``spans`` (maximal runs of repeated bytes in ``text``) and ``kept_bytes`` (the rest).

    A byte is repeated if it is in a window that also occurs at another position in any document,
    including overlapping positions in the same one. Every occurrence is marked, so no tie-breaking
    is needed. Each span has a 0-based ``start`` and a ``length``, in UTF-8 bytes of the full,
    untruncated text.

    Null text is treated as empty and has no spans. Every row is a document, even with a null or
    duplicate ``doc_id``, so duplicate rows count as repeats of each other. Existing columns with an
    output column's name are overwritten. Empty input returns an empty DataFrame.
    """
    kept_bytes = F.array_join(_unrepeated_pieces(), "").cast("binary")
    marked = _with_spans(docs, settings).withColumn("kept_bytes", kept_bytes)
    return unpack_rows(marked, {name: F.col(name) for name in ("spans", "kept_bytes")})


def drop_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, keeping all rows.

    Partial UTF-8 characters at span boundaries are also removed. Texts without spans, including
    nulls, are unchanged.
    """
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")
    trimmed = F.transform(
        _unrepeated_pieces(),
        lambda piece: F.btrim(F.make_valid_utf8(piece), replacement),
    )
    text = F.when(F.size("spans") > 0, F.array_join(trimmed, "")).otherwise(
        F.col("row.text")
    )
    deduped = _with_spans(docs, settings).withColumn(
        "row", F.col("row").withField("text", text)
    )
    return deduped.select("row.*")


def _text_bytes(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def _document_key() -> list[Column]:
    row_key = F.xxhash64("doc_id", _text_bytes("text"))
    return [row_key.alias("row_key"), F.xxhash64("doc_id").alias("id_key")]


def _unrepeated_pieces() -> Column:
    """Return the parts of ``row.text`` outside ``spans``, as strings that may be invalid UTF-8."""
    spans = F.col("spans").cast("array<struct<start: int, length: int>>")
    starts = F.array_prepend(
        F.transform(spans, lambda span: span["start"] + span["length"]), 0
    )

    def extract_pieces(content: Column) -> Column:
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )

    # Bind the text to a lambda argument so that it is copied once instead of once per piece.
    return F.transform(F.array(_text_bytes("row.text")), extract_pieces)[0].cast(
        "array<string>"
    )


def _with_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Pack each input row into a ``row`` struct and add its repeated ``spans``."""
    texts = docs.select(*_document_key(), _text_bytes("text").alias("text"))
    spans = materialise(
        _merge_spans(_repeated_windows(texts, settings), settings.min_bytes)
    )
    joined = docs.select(F.struct("*").alias("row"), *_document_key()).join(
        spans, _DOCUMENT_KEY, "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _repeated_windows(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the document key, ``start`` and ``windows`` count of each run of repeated windows."""
    list_anchors = partial(_list_anchors, settings=settings)
    segments = map_batches(texts, list_anchors, f"row_key long, {_SEGMENT_FIELDS}")
    candidates = _shared_anchor_segments(materialise(segments), settings).groupBy(
        "row_key"
    )
    candidates = materialise(
        candidates.agg(F.collect_set(F.struct("anchor", "blocks")).alias("shared"))
    )
    extract = partial(_extract_fragments, settings=settings)
    fragments = map_batches(
        texts.join(candidates, "row_key"), extract, f"{_FRAGMENT_SCHEMA}, blocks long"
    )

    results = []
    while True:
        output = materialise(
            _sort_shards(fragments, settings, next_turn=len(results) + 1)
        )
        results.append(
            output.filter(F.isnull("anchor")).select(*_DOCUMENT_KEY, "start", "windows")
        )
        forwarded = output.filter(F.isnotnull("anchor"))
        if not forwarded.count():
            return reduce(DataFrame.union, results)
        fragments = _shared_anchor_segments(forwarded, settings)


def _shared_anchor_segments(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Keep segments whose anchor is used more than once, adding its block count as ``blocks``."""
    total_bytes = F.sum(F.col("windows") + settings.min_bytes - 1)
    num_blocks = F.ceil(total_bytes / settings.block_bytes).alias("blocks")
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("uses").alias("size"), num_blocks
    )
    shared_anchors = materialise(anchor_stats.filter(F.col("size") > 1))
    return salted_join(segments, shared_anchors, "anchor", "size", "row_key").drop(
        "size"
    )


def _sort_shards(
    fragments: DataFrame, settings: RepeatSettings, next_turn: int
) -> DataFrame:
    """Return runs of repeated windows (with a null anchor) and fragments for the next iteration."""

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "unit"):
            unit_starts = find_runs(batch["unit"].to_numpy())[0]
            shard_ids = flatten_bytes(batch["text"])[1][unit_starts] // bytes_per_sort
            for start, end in pairwise(
                [*unit_starts[find_runs(shard_ids)[0]], len(batch)]
            ):
                yield from _sort_shard(batch[start:end], settings, next_turn)

    bytes_per_sort = _BLOCKS_PER_SORT * settings.block_bytes
    block_id = F.pmod(F.xxhash64("row_key", "start"), "blocks")
    ordered = fragments.repartition("anchor", block_id).sortWithinPartitions("anchor")
    # Fragments of a split anchor do not have to share a shard, which keeps shard size bounded.
    unit = F.when(F.col("blocks") == 1, F.col("anchor")).otherwise(
        F.monotonically_increasing_id()
    )
    return map_batches(
        ordered.withColumn("unit", unit), sort_partition, _FRAGMENT_SCHEMA
    )


def _merge_spans(runs: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent window runs into maximal byte ``spans``."""
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = runs.withColumn("end", F.col("start") + F.col("windows") + width - 1)
    with_span_ids = intervals.withColumn(
        "opens", F.col("start") > prev_max_end
    ).withColumn("span", F.count_if("opens").over(doc_window))
    spans = with_span_ids.groupBy(*_DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    return spans.groupBy(_DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


class _TextBuffer:
    """Concatenated ``text`` of documents or fragments, with a mask of valid window starts."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.rows, self.width = rows, width
        self.data, self.bounds = flatten_bytes(rows["text"])
        sizes = np.diff(self.bounds)
        window_counts = np.maximum(sizes - width + 1, 0)
        run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
        self.is_window = np.repeat(np.tile([True, False], len(rows)), run_lengths)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def stretches(self, is_window: np.ndarray, turn: int) -> Stretches:
        """Group windows into segments. Longer anchors are more selective but give more segments."""
        lengths = (max(1, self.width // 3), self.width - self.width // 6, self.width)
        return anchors.stretches(
            self.data, is_window, self.width, lengths[min(turn, 2)], turn
        )

    def located(self, starts: np.ndarray, window_counts: np.ndarray) -> dict:
        """Return the document key, document offset and window count columns for window runs."""
        row_idx = self.owners(starts)
        offset = (
            self.rows["start"].to_numpy()[row_idx]
            if "start" in self.rows.column_names
            else 0
        )
        doc_key = {name: self.rows[name].take(row_idx) for name in _DOCUMENT_KEY}
        return doc_key | {
            "start": offset + starts - self.bounds[row_idx],
            "windows": window_counts,
        }

    def fragments(
        self, segments: Stretches, **extra_cols: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        data = self.data.tobytes()
        for offset in range(0, len(segments.starts), _FRAGMENTS_PER_BATCH):
            chunk = slice(offset, offset + _FRAGMENTS_PER_BATCH)
            starts, window_counts, keys, uses = segments.take(chunk)
            slices = map(
                slice,
                starts.tolist(),
                (starts + window_counts + self.width - 1).tolist(),
            )
            text = pa.array([data[byte_slice] for byte_slice in slices], pa.binary())
            columns = self.located(starts, window_counts) | {
                "anchor": keys,
                "uses": uses,
                "text": text,
            }
            yield pa.record_batch(
                columns | {name: values[chunk] for name, values in extra_cols.items()}
            )


def _list_anchors(
    batches: Iterable[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_chunks(batches):
        buffer = _TextBuffer(rows, settings.min_bytes)
        starts, window_counts, keys, uses = buffer.stretches(buffer.is_window, turn=0)
        row_keys = rows["row_key"].take(buffer.owners(starts))
        yield pa.record_batch(
            {
                "row_key": row_keys,
                "windows": window_counts,
                "anchor": keys,
                "uses": uses,
            }
        )


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_chunks(batches):
        buffer = _TextBuffer(rows, settings.min_bytes)
        shared = rows["shared"].flatten()
        segments = buffer.stretches(buffer.is_window, turn=0)
        indices = pc.index_in(segments.anchors, shared.field("anchor"))
        matched = segments.take(indices.is_valid().to_numpy(zero_copy_only=False))
        yield from buffer.fragments(
            matched, blocks=shared.field("blocks").take(indices.drop_null())
        )


def _sort_shard(
    fragments: pa.RecordBatch, settings: RepeatSettings, next_turn: int
) -> Iterator[pa.RecordBatch]:
    width = settings.min_bytes
    shard = _TextBuffer(fragments, width)
    order = suffix_array.sort_suffixes(shard.data, shard.is_window, width)
    equals_next = suffix_array.common_prefix_lengths(shard.data, order, width) == width

    is_repeated = np.zeros(len(shard.data), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    starts, sizes = find_runs(is_repeated)
    run_cols = shard.located(starts[is_repeated[starts]], sizes[is_repeated[starts]])
    nulls = partial(pa.nulls, len(run_cols["start"]))
    null_cols = {
        "anchor": nulls(pa.int64()),
        "uses": nulls(pa.int64()),
        "text": nulls(pa.binary()),
    }
    yield pa.record_batch(run_cols | null_cols)

    if (is_split := fragments["blocks"].to_numpy() > 1).any():
        # Forward the first occurrence of each distinct window to keep the fragment count low.
        is_forwarded = np.zeros(len(shard.data), bool)
        is_forwarded[
            np.minimum.reduceat(order, np.flatnonzero(np.append(True, ~equals_next)))
        ] = True
        is_forwarded &= np.repeat(is_split, np.diff(shard.bounds))
        yield from shard.fragments(shard.stretches(is_forwarded, next_turn))
