"""Exact deduplication by sorting on content.

The normalised bytes are range-partitioned on sampled splitters, Spark's external sort makes equal
texts adjacent, and each text is compared in full with its neighbour. Hashes never decide equality.

A splitter (partition boundary) is a text prefix, with a digest and the id as tie-breakers. It stays
small regardless of text length and can fall inside a duplicate group, so a very large group is
spread over as many tasks as needed. Runs that touch the boundary of a sorted batch are merged
afterwards, using one row per run.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.llm.frames import map_batches, materialise, unpack_rows

SPLITTER_BYTES = 48
RESULT_COLUMNS = ("keep_id", "group_size", "kept")

_RUN_FIELDS = (
    "keep_id long, group_size long, kept boolean, edge_run long, edge_content binary"
)

Normaliser = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase and trim the text, and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Normaliser = unchanged,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return ``columns`` for every row, plus ``keep_id``, ``group_size`` and ``kept``.

    Among rows with equal ``text``, exactly one is marked as kept: the row with the ``"smallest"``
    or ``"largest"`` ``doc_id``, with ties broken arbitrarily. Null text is treated as empty, and
    null ids rank last. Existing columns with a result column's name are replaced. Empty input
    yields an empty result.
    """
    marked_df = _group_duplicates(docs, keep, normalise, columns)
    return unpack_rows(marked_df, {name: F.col(name) for name in RESULT_COLUMNS})


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with all columns unchanged."""
    return (
        _group_duplicates(docs, keep, normalise, ("*",)).filter("kept").select("row.*")
    )


def _group_duplicates(
    docs: DataFrame, keep: str, normalise: Normaliser, columns: Sequence[Column | str]
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def id_sort_key(doc_id: Column) -> Column:
        rank = doc_id if keep == "smallest" else F.bitwise_not(doc_id)
        return F.struct(doc_id.isNull().alias("is_null"), rank.alias("rank"))

    def dedup_key(text: str) -> Column:
        return normalise(F.coalesce(F.col(text).cast("string"), F.lit(""))).cast(
            "binary"
        )

    doc_id = F.col("doc_id").cast("long")
    prefix = F.substring(dedup_key("text"), 1, SPLITTER_BYTES)
    digest = F.xxhash64(dedup_key("text"))
    keyed_df = docs.select(F.struct("*"), prefix, digest, id_sort_key(doc_id))
    sorted_df = (
        keyed_df.toDF("row", "lead", "digest", "preference")
        .repartitionByRange("lead", "digest", "preference")
        .sortWithinPartitions("lead", "digest", dedup_key("row.text"), "preference")
        .select("row.*")
        .select(F.struct(*columns), doc_id, digest, dedup_key("text"))
        .toDF("row", "doc_id", "digest", "content")
    )
    schema = StructType([sorted_df.schema["row"], *StructType.fromDDL(_RUN_FIELDS)])
    return _merge_boundary_runs(
        materialise(map_batches(sorted_df, _label_runs, schema)), id_sort_key
    )


def _label_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label runs of equal texts. Runs that may span batches also emit a run id and their text."""
    base_run_id = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        content = batch["content"]
        digest = batch["digest"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate([[True], differs])
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(batch))
        head_idx = np.repeat(run_starts, run_lengths)
        at_boundary = (digest == digest[0]) | (digest == digest[-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "keep_id": batch["doc_id"].take(head_idx),
                "group_size": np.repeat(run_lengths, run_lengths),
                "kept": is_run_start,
                "edge_run": pa.array(base_run_id + head_idx, mask=~at_boundary),
                "edge_content": content.take(
                    pa.array(head_idx, mask=~(at_boundary & is_run_start))
                ),
            }
        )
        base_run_id += len(batch)


def _merge_boundary_runs(
    runs: DataFrame, id_sort_key: Callable[[Column], Column]
) -> DataFrame:
    run_heads = runs.filter(F.col("edge_content").isNotNull())
    best_run = F.min(
        F.struct(id_sort_key(F.col("keep_id")).alias("rank"), "edge_run", "keep_id")
    )
    groups = run_heads.groupBy("edge_content").agg(
        best_run.alias("best"), F.sum("group_size").alias("all")
    )
    run_lookup = run_heads.select("edge_run", "edge_content").join(
        groups, "edge_content"
    )
    boundary_df = runs.drop("edge_content").join(
        run_lookup.drop("edge_content"), "edge_run"
    )
    is_kept = F.col("kept") & (F.col("edge_run") == F.col("best.edge_run"))
    interior_df = runs.filter(F.col("edge_run").isNull()).select("row", *RESULT_COLUMNS)
    return interior_df.union(boundary_df.select("row", "best.keep_id", "all", is_kept))
