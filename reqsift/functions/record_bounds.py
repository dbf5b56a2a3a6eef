"""Detect multiline CSV record boundaries across independently processed blocks.

A line with an odd number of quotes is *odd*. A multiline record must span from one odd line to the
next, and is accepted if it has the expected number of unquoted commas and its first line did not
end the previous record. The only unknown for a block is therefore whether it starts inside a
record. Each block is labelled for both cases, and per-block summaries then resolve which applies.

This module is pickled by value for executors, so it must not import anything from this package.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SUMMARY_TYPE = pa.struct(
    {
        "file_uri": pa.string(),
        **dict.fromkeys(
            ("split", "modified_micros", "lines", "first_odd", "last_odd"), pa.int64()
        ),
        **dict.fromkeys(("head_commas", "tail_commas"), pa.int64()),
        **dict.fromkeys(("may_open", "may_open_if_entered"), pa.bool_()),
    }
)
LABELLED_LINES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("block", "place", "start", "start_if_entered"), pa.int64()),
        "line": pa.string(),
        "summary": BLOCK_SUMMARY_TYPE,
    }
)
LINKED_BLOCKS_SCHEMA = pa.schema(
    {
        "file_uri": pa.string(),
        **dict.fromkeys(
            ("block", "modified_micros", "lines", "first_odd", "last_odd"), pa.int64()
        ),
        **dict.fromkeys(("offset", "entered_at"), pa.int64()),
        "leaves_open": pa.bool_(),
    }
)


def label_blocks(
    batches: Iterable[pa.RecordBatch], commas: int
) -> Iterator[pa.RecordBatch]:
    """Label lines given in scan order, yielding one ``LABELLED_LINES_SCHEMA`` batch per block.

    A block is a batch of lines from a single file split. ``start`` is the index within the block of
    the first line of a multiline record. The block's ``summary`` is stored on its first line. The
    first line of a file is the header and never starts a record.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    previous_source = None
    for batch in filter(len, batches):
        run_ends = (
            pc.run_end_encode(batch[key]).run_ends for key in ("file_uri", "split")
        )
        for start, end in pairwise([0, *np.union1d(*run_ends)]):
            lines = batch[start:end]
            (source,) = (
                lines[:1].select(["file_uri", "split", "modified_micros"]).to_pylist()
            )
            is_odd = lines["is_odd"].to_numpy(zero_copy_only=False, writable=True)
            is_odd[0] &= source["split"] > 0 or source == previous_source
            starts, summary = _label_record_starts(
                lines, np.flatnonzero(is_odd), commas
            )
            summaries = [
                pa.array([source | summary], BLOCK_SUMMARY_TYPE),
                pa.nulls(len(lines) - 1, BLOCK_SUMMARY_TYPE),
            ]
            positions = np.full(len(lines), next(block_ids)), np.arange(len(lines))
            columns = [*positions, *starts, lines["line"], pa.concat_arrays(summaries)]
            yield pa.record_batch(columns, schema=LABELLED_LINES_SCHEMA)
            previous_source = source


def _label_record_starts(
    lines: pa.RecordBatch, odd_idx: np.ndarray, commas: int
) -> tuple[list[pa.Array], dict]:
    # Null means the line cannot open or continue a record, so fill it with too many commas to match.
    opening, continuing = (
        lines[name].fill_null(commas + 1).to_numpy() for name in ("opens", "continues")
    )
    cum_commas = np.cumsum(continuing, dtype=np.int64)
    valid_spans = opening[odd_idx[:-1]] + np.diff(cum_commas[odd_idx]) == commas
    starts = []
    summary = {"lines": len(lines), "head_commas": cum_commas[-1]}
    for field, may_open in (("may_open", True), ("may_open_if_entered", False)):
        start = np.full(len(lines), -1)
        for (first, last), is_valid in zip(
            pairwise(odd_idx.tolist()), valid_spans.tolist(), strict=True
        ):
            if is_record := may_open and is_valid:
                start[first : last + 1] = first
            may_open = not is_record
        starts.append(pa.array(start, mask=start < 0))
        summary[field] = may_open
    if len(odd_idx):
        summary |= {
            "first_odd": odd_idx[0],
            "last_odd": odd_idx[-1],
            "head_commas": cum_commas[odd_idx[0]],
        }
        summary["tail_commas"] = (
            opening[odd_idx[-1]] + cum_commas[-1] - cum_commas[odd_idx[-1]]
        )
    return starts, summary


def link_blocks(summaries: pa.Table, commas: int) -> pa.Table:
    """Resolve records that span the blocks of one file, returning a ``LINKED_BLOCKS_SCHEMA`` table.

    ``offset`` is the number of lines before the block. If the block starts inside a record,
    ``entered_at`` is that record's first line number. ``leaves_open`` is true if the block's last
    odd line starts a record.
    """
    blocks = summaries.sort_by(
        [("split", "ascending"), ("block", "ascending")]
    ).to_pylist()
    offset, start_block, pending_blocks = 0, None, []
    for block in blocks:
        block |= {"offset": offset, "leaves_open": False}
        offset += block["lines"]
        pending_blocks.append(block)
        if block["last_odd"] is None:
            continue
        head_commas = sum(pending["head_commas"] for pending in pending_blocks)
        if (
            starts_in_record := start_block
            and start_block["tail_commas"] + head_commas == commas
        ):
            start_block["leaves_open"] = True
            for pending in pending_blocks:
                pending["entered_at"] = (
                    start_block["offset"] + start_block["last_odd"] + 1
                )
        may_open = block["may_open_if_entered" if starts_in_record else "may_open"]
        start_block, pending_blocks = block if may_open else None, []
    return pa.Table.from_pylist(blocks, LINKED_BLOCKS_SCHEMA)
