"""Split CSV files of any size into records in parallel, with support for multiline fields.

Spark's built-in reader processes a multiline file in a single task, where one unclosed quote
consumes the rest of the file. This module scans files once as plain lines, with the number of input
splits based on file size (see ``record_bounds``). Only one summary per block of lines and the lines
of multiline records are shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reqsift.functions import record_bounds
from reqsift.functions.text import percent_decode
from reqsift.operators.ingest import FIELD_PATTERN
from reqsift.operators.ranking import with_running_totals
from reqsift.sources.workspace import materialize_as_table


def split_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Group raw lines into CSV records.

    ``lines`` must come directly from ``csv_files.read_lines``. Lines end in LF or CRLF and are
    numbered from 1. Line 1 is always its own record. Each later record starts at the next unread
    line and spans the lines that form a correctly quoted record with ``num_fields`` fields, falling
    back to that single line if there are none. Every line belongs to exactly one record.

    Returns ``line_id``, ``file_name``, ``line_no``, ``last_line``, ``record`` and ``delivered_at``.
    ``record`` keeps embedded line endings but not the trailing one. ``line_id`` numbers lines
    across all files in file name order, and ``delivered_at`` is the file's modification time.
    """
    label_blocks = partial(record_bounds.label_blocks, commas=num_fields - 1)
    schema = from_arrow_schema(record_bounds.LABELLED_LINES_SCHEMA)
    labelled = materialize_as_table(
        _with_delimiter_counts(lines).mapInArrow(label_blocks, schema)
    )
    with_bounds = labelled.drop("summary").join(
        _block_bounds(labelled, num_fields - 1), "block"
    )
    numbered = with_bounds.withColumns(
        {"last_line": _line_number("place"), "line_no": _record_start()}
    )

    file_cols = "file_name", "delivered_at", "lines_below"
    single_line = numbered.where(F.isnull("line_no")).withColumn(
        "line_no", F.col("last_line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("last_line", "line")))["line"]
    multiline = (
        numbered.where(F.isnotnull("line_no"))
        .groupBy(*file_cols, "line_no")
        .agg(
            F.max("last_line").alias("last_line"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
    return multiline.union(single_line.select(multiline.columns)).select(
        (F.col("lines_below") + F.col("line_no")).alias("line_id"),
        *("file_name", "line_no", "last_line"),
        _strip_line_ending().alias("record"),
        "delivered_at",
    )


def _strip_line_ending() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _count_delimiters(*parts: Column) -> Column:
    """Count field delimiters in the concatenated parts; return null if quoting is malformed."""
    text = F.concat(*parts)
    commas = F.length(F.regexp_replace(text, '"[^"]*+"|[^",]++', ""))
    return F.when(text.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), commas)


def _with_delimiter_counts(lines: DataFrame) -> DataFrame:
    """Add the number of delimiters a line contributes if it ``opens`` or ``continues`` a record."""
    line = _strip_line_ending()
    quote = F.lit('"')
    is_odd = F.col("is_odd")
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", quote))
    continues = (
        F.when(is_odd, _count_delimiters(quote, line))
        .when(F.contains("line", quote), _count_delimiters(quote, F.col("line"), quote))
        .otherwise(0)
    )
    counts = {
        "opens": F.when(is_odd, _count_delimiters(F.col("line"), quote)),
        "continues": continues,
    }
    return lines.withColumn("is_odd", quote_count % 2 == 1).withColumns(counts)


def _block_bounds(labelled: DataFrame, commas: int) -> DataFrame:
    """Compute each block's bounds, materialized so Spark broadcasts them only if they are small."""
    summaries = labelled.where(F.isnotnull("summary")).select("block", "summary.*")
    linked_blocks = summaries.groupBy("file_uri").applyInArrow(
        lambda blocks: record_bounds.link_blocks(blocks, commas),
        from_arrow_schema(record_bounds.LINKED_BLOCKS_SCHEMA),
    )
    line_counts = summaries.groupBy("file_uri").agg(F.sum("lines").alias("lines"))
    file_offsets = with_running_totals(line_counts, [], "file_uri", ["lines"]).select(
        "file_uri", "lines_below"
    )
    return materialize_as_table(
        linked_blocks.join(file_offsets, "file_uri").select(
            *("block", "first_odd", "last_odd", "offset", "entered_at", "leaves_open"),
            "lines_below",
            percent_decode(F.col("file_uri")).alias("file_name"),
            F.timestamp_micros("modified_micros").alias("delivered_at"),
        )
    )


def _line_number(index_col: str) -> Column:
    """Convert a line's index within its block to a 1-based line number within its file."""
    return F.col("offset") + F.col(index_col) + 1


def _record_start() -> Column:
    """Return the line number where a line's record starts, or null for a single-line record."""
    starts_mid_record = F.isnotnull("entered_at")
    index = F.col("place")
    return (
        F.when(
            starts_mid_record & (index <= F.coalesce("first_odd", index)),
            F.col("entered_at"),
        )
        .when(
            F.col("leaves_open") & (index >= F.col("last_odd")),
            _line_number("last_odd"),
        )
        .when(starts_mid_record, _line_number("start_if_entered"))
        .otherwise(_line_number("start"))
    )
