"""Array helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
# Counted on top of each text, which bounds the number of texts in a chunk too.
BYTES_PER_TEXT = 64


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, about ``size`` bytes each, with null as empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + BYTES_PER_TEXT, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, end in pairwise([0, *cuts, len(texts)]):
        yield texts[start:end]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of rows whose non-null ``column`` holds about ``size`` bytes."""
    for batch in filter(len, batches):
        done = 0
        for texts in chunks(batch[column], size):
            yield batch.slice(done, len(texts))
            done += len(texts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets that divide them."""
    _, bounds, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * width),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as a list column."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of these sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def owners(sizes: np.ndarray) -> np.ndarray:
    """The number of its run for each element of consecutive runs of these sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    opens = np.ones(len(values), dtype=bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def spans(values: pa.Array) -> list[slice]:
    """The runs of equal integers in a column."""
    starts, sizes = find_runs(values.to_numpy())
    return list(map(slice, starts.tolist(), (starts + sizes).tolist()))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned 64-bit keys (the SplitMix64 finaliser)."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key``, so that no group spans two of them.

    The caller must have bounded the size of a group.
    """
    held = []
    for batch in filter(len, batches):
        last = find_runs(batch[key].to_numpy())[0][-1]
        if last or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)
