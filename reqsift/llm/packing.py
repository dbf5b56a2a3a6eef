"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned by id and text into pools of bounded size, each tokenised and packed
by one task. A document first fills as many full sequences as it can. The remainders in a pool are
then partitioned into balanced bins by multiway differencing, starting with the fewest bins that
could hold them and adding one whenever a bin exceeds the capacity. Each bin becomes a sequence.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.arrays import (
    BYTES_PER_TEXT,
    to_binary_array,
    offsets,
    owners,
    positions_in_runs,
    find_runs,
    spans,
)
from reqsift.llm.frames import map_batches, sanitise_text
from reqsift.llm.tokens import TextEncoder, broadcast_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
ID_BYTES = 4

_get_load = itemgetter(0)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing pools of about ``pool_bytes`` of text into ``capacity``-token sequences.

    Documents that fit in a sequence are not split unless the pool's padding fraction would exceed
    ``max_padding``, excluding the padding needed to round up to a whole sequence.
    """

    capacity: int = 4_096
    pool_bytes: int = 1 << 22
    max_padding: float = 0.02


def partition_by_differencing(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_bins`` balanced (load, items) bins, by descending load.

    Every item starts as its own partial partition. The two with the largest imbalance are merged,
    pairing the most loaded bins of one with the least loaded of the other, until one partition
    remains. Empty bins are implicit.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left_bins), (_, _, right_bins) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        left_split = num_bins - len(right_bins)
        right_split = num_bins - len(left_bins)
        bin_pairs = zip(
            left_bins[left_split:], reversed(right_bins[right_split:]), strict=True
        )
        combined_bins = [
            (left[0] + right[0], left[1] + right[1]) for left, right in bin_pairs
        ]
        merged = sorted(
            left_bins[:left_split] + right_bins[:right_split] + combined_bins,
            key=_get_load,
            reverse=True,
        )
        min_load = _get_load(merged[-1]) if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_load - _get_load(merged[0]), tiebreaker, merged))
    return heap[0][2] if heap else []


def _split_documents(
    doc_lengths: np.ndarray, capacity: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into full sequences, then pieces of at most ``max_length`` tokens.

    Return the document index and length of each piece.
    """
    full_counts, remainders = np.divmod(doc_lengths, capacity)
    piece_counts = full_counts + (remainders + max_length - 1) // max_length
    doc_idx = owners(piece_counts)
    remainder_idx = positions_in_runs(piece_counts) - full_counts[doc_idx]
    return doc_idx, np.where(
        remainder_idx < 0,
        capacity,
        np.minimum(max_length, remainders[doc_idx] - remainder_idx * max_length),
    )


def _plan_packing(
    doc_lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the document index and length of each piece, and the piece indices of each bin."""
    capacity = max_length = settings.capacity
    min_bins = (doc_lengths % capacity).sum() / capacity
    max_bins = min_bins + settings.max_padding * doc_lengths.sum() / capacity
    while True:
        doc_idx, piece_lengths = _split_documents(doc_lengths, capacity, max_length)
        partial_pieces = np.flatnonzero(piece_lengths < capacity)
        for num_bins in range(math.ceil(min_bins), math.ceil(max_bins) + 1):
            bins = partition_by_differencing(
                piece_lengths[partial_pieces].tolist(), num_bins
            )
            if not bins or _get_load(bins[0]) <= capacity:
                full_bins = np.flatnonzero(piece_lengths == capacity)[:, None]
                return (
                    doc_idx,
                    piece_lengths,
                    [*full_bins, *(partial_pieces[sorted(items)] for _, items in bins)],
                )
        max_length = max(1, max_length * 3 // 4)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch per ``pool``, splitting oversized pools into chunks of about ``size`` bytes."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        pool_id, bytes_read = None, 0
        for rows in (batch[span] for batch in batches for span in spans(batch["pool"])):
            row_bytes = pc.binary_length(rows["text"]).to_numpy() + BYTES_PER_TEXT
            byte_offsets = offsets(row_bytes) + (
                bytes_read if rows["pool"][0] == pool_id else 0
            )
            pool_id = rows["pool"][0]
            bytes_read = byte_offsets[-1]
            for start, count in zip(*find_runs(byte_offsets[:-1] // size), strict=True):
                yield (pool_id, byte_offsets[start] // size), rows.slice(start, count)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in group])


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: TextEncoder,
    eos_id: int,
    first_sequence_id: int,
    settings: PackingSettings,
) -> pa.RecordBatch:
    token_ids, doc_lengths = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, np.cumsum(doc_lengths), eos_id)
    doc_lengths = doc_lengths + 1
    doc_idx, piece_lengths, bins = _plan_packing(doc_lengths, settings)
    piece_offsets = offsets(piece_lengths)
    packed_order = np.concatenate(bins)
    piece_counts = np.array([len(pieces) for pieces in bins])
    packed_offsets = offsets(piece_lengths[packed_order])
    sequence_ids = np.empty_like(piece_lengths)
    sequence_offsets = np.empty_like(piece_lengths)
    sequence_ids[packed_order] = first_sequence_id + owners(piece_counts)
    sequence_offsets[packed_order] = packed_offsets[:-1] - np.repeat(
        packed_offsets[offsets(piece_counts)[:-1]], piece_counts
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_idx),
            "start": piece_offsets[:-1] - offsets(doc_lengths)[doc_idx],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "ids": to_binary_array(token_ids.astype("<u4", copy=False), piece_offsets),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise and pack documents into ``PIECE_SCHEMA`` rows, with ``ids`` as little-endian uint32.

    A document's tokens are its full ``text`` followed by ``eos_id``; each token is in exactly one
    piece. ``start`` is the piece's token position in its document, and ``offset`` its position in
    the sequence. Sequence ids are unique but not consecutive. The result is independent of row
    order, file layout and partitioning; ties in piece length are broken by ``doc_id`` and text.

    A null or empty text yields only the EOS token. Every row is a separate document, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored. Empty input produces no pieces.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool in _iter_pools(batches, 2 * settings.pool_bytes):
            first_sequence_id = max(next_sequence_id, pool["pool"][0].as_py() << 32)
            pieces = _pack_pool(
                pool, get_encoder(), eos_id, first_sequence_id, settings
            )
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    rows = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    total_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("long") + BYTES_PER_TEXT)).first()[0]
        or 1
    )
    num_pools = math.ceil(total_bytes / settings.pool_bytes)
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "text"), num_pools).cast("int")
    partitioned = rows.withColumn("pool", pool_id).repartitionById(
        num_partitions, "pool"
    )
    return map_batches(
        partitioned.sortWithinPartitions("pool", "doc_id", "text"),
        pack_pools,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4_096
) -> DataFrame:
    """Return each sequence's unpadded length (``tokens``), piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    target_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(capacity)
        * ID_BYTES
    )
    padded = F.rpad(
        token_ids, target_bytes.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    piece_offsets = F.col("pieces.offset").alias("offsets")
    return grouped.select("sequence_id", "tokens", piece_offsets, padded.alias("ids"))
