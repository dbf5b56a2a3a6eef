"""Write and read deduplicated WARC archives, and resolve their revisit records.

Only headers are shuffled by payload digest to select the original page for each payload. Every
other page with that payload becomes a revisit record, which references the original and stores no
payload.

If there are few duplicate digests, they are broadcast and payloads are written without a shuffle.
Otherwise, a Bloom filter of the duplicate digests limits which pages go through the join.
"""

import gzip
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reqsift.llm import warc_records
from reqsift.llm.arrays import CHUNK_BYTES
from reqsift.llm.frames import (
    is_broadcastable,
    salted_join,
    map_batches,
    materialise,
    sanitise_text,
)
from reqsift.sources import files
from reqsift.sources.tables import table_path

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "original_record_id": pa.string(),
        "archive": pa.string(),
        "payload": pa.binary(),
    }
)

# Maximum Bloom filter size in 64-bit words, enough for 30 million digests.
BLOOM_FILTER_WORDS = 1 << 22

_DIGESTS_PER_WORD = 4
_BITS_PER_DIGEST = 4
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_ROWS_PER_STEP = 64
_BYTES_PER_ROW = 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 26,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id (nulls last) is written as a response and the rest as revisits, including exact duplicate
    rows. Null html becomes an empty payload, and a missing URL becomes ``about:blank``. Other
    columns are ignored. Each record is a gzip member of a ``.warc.gz`` file of at most roughly
    ``archive_bytes``. Empty input produces a directory with no archives.

    Tasks write and name their own files, so ``output_dir`` must also be writable by Arrow: a shared
    mount, HDFS, S3, GCS or Azure. The ``manifest`` table, which lists the files, is written last.
    """
    if files.exists(pages.sparkSession, output_dir):
        raise FileExistsError(f"The folder {output_dir} already exists")
    payload = sanitise_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitise_text("url").alias("url"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = re.sub("^s3[an]:", "s3:", files.absolute_uri(pages.sparkSession, output_dir))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"pages-{TaskContext.get().partitionId():06d}"
        return _write_task_archives(
            _serialize_records(batches, f"{uri} {date} {prefix}", date),
            uri,
            prefix,
            archive_bytes,
        )

    matched = _with_originals(hashed_pages, min_revisit_bytes)
    # Sort deterministically so that a retried task writes the same files.
    ordered = matched.sortWithinPartitions("page_id", "url", "digest")
    manifest = map_batches(
        ordered, write_partition, "archive string, records long, bytes long"
    )
    manifest.hint("rebalance").write.parquet(table_path(output_dir, "manifest"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicated payload.

    Exact duplicates of the original are collapsed into one row and counted in ``original.rows``.
    """
    sort_key = F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url", "rows")
    originals = materialise(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "page_id", "url")
        .agg(F.count("*").alias("rows"))
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.sum("rows").alias("pages"))
        .where(F.col("pages") > 1)
    )
    if is_broadcastable(originals):
        matched = pages.join(F.broadcast(originals), "digest", "left")
    else:
        flagged = _with_duplicate_candidate_flag(pages, originals)
        candidates = flagged.where("may_repeat")
        salt_key = F.struct("page_id", "url")
        joined = salted_join(candidates, originals, "digest", "pages", salt_key, "left")
        matched = joined.unionByName(
            flagged.where("NOT may_repeat"), allowMissingColumns=True
        )

    is_tied = F.coalesce(F.col("original.rows") > 1, F.lit(False))
    if originals.where(is_tied).count():
        is_tied &= F.struct("page_id", "url") == F.struct(
            "original.page_id", "original.url"
        )
        deduped_originals = matched.where(is_tied).dropDuplicates(["digest"])
        matched = matched.where(~is_tied).unionByName(deduped_originals)
    return matched.select(*pages.columns, "original")


def _with_duplicate_candidate_flag(pages: DataFrame, originals: DataFrame) -> DataFrame:
    """Add ``may_repeat`` by probing a Bloom filter of the digests in ``originals``.

    There may be a few false positives, but no false negatives.
    """
    num_words = min(
        math.ceil(originals.count() / _DIGESTS_PER_WORD), BLOOM_FILTER_WORDS
    )
    word_idx = F.pmod(F.xxhash64("digest"), num_words).alias("word")
    bit_exprs = (
        f"shiftleft(1L, pmod(hash(digest, {seed}), 64))"
        for seed in range(_BITS_PER_DIGEST)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = materialise(
        originals.groupBy(word_idx).agg(F.bit_or(mask).alias("bits"))
    )
    probed = pages.select("*", word_idx).join(F.broadcast(bloom_filter), "word", "left")
    is_candidate = mask.bitwiseAND(F.col("bits")).eqNullSafe(mask)
    return probed.select(*pages.columns, is_candidate.alias("may_repeat"))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _target_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) or "about:blank"


def _serialize_records(
    batches: Iterable[pa.RecordBatch], task_key: str, date: str
) -> Iterator[bytes]:
    """Serialize pages as response and revisit records.

    An original's record id is derived from its page so that any task can reference it. Other record
    ids are derived from a per-task counter.
    """
    record_ids = (_record_id(task_key, index) for index in count())
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            for page in batch.slice(start, _ROWS_PER_STEP).to_pylist():
                if not (original := page["original"]):
                    yield _serialize_record(page, date, next(record_ids))
                    continue
                original_key = (original["page_id"], original["url"])
                num_revisits = 1
                original_id = _record_id(date, page["digest"], *original_key)
                if original_key == (page["page_id"], page["url"]):
                    yield _serialize_record(page, date, original_id)
                    num_revisits = original["rows"] - 1
                for _ in range(num_revisits):
                    yield _serialize_record(page, date, next(record_ids), original_id)


def _serialize_record(
    page: dict, date: str, record_id: str, original_id: str | None = None
) -> bytes:
    http_headers = warc_records.http_head(len(page["payload"]))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original_id:
        return warc_records.format_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": _target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_records.format_record(fields | revisit_fields, http_headers)


def _write_task_archives(
    records: Iterator[bytes], uri: str, prefix: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's archives and yield their manifest rows.

    Each archive is written to a temporary file and renamed only once it is complete.
    """
    file_system, output_dir = FileSystem.from_uri(uri)
    for index, first_record in enumerate(records):
        name = f"{prefix}-{index:05d}.warc.gz"
        temp_path = f"{output_dir}/.{prefix}-{uuid.uuid4().hex}"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            temp_path, buffer_size=CHUNK_BYTES
        ) as archive:
            num_records, size = 1, archive.write(_gzip_member(first_record))
            while size < archive_bytes and (record := next(records, None)):
                num_records, size = num_records + 1, size + archive.write(
                    _gzip_member(record)
                )
        if file_system.get_file_info(f"{output_dir}/{name}").type == FileType.NotFound:
            file_system.move(temp_path, f"{output_dir}/{name}")
        else:
            file_system.delete_file(temp_path)
        yield pa.record_batch(
            {"archive": [name], "records": [num_records], "bytes": [size]}
        )


def _gzip_member(record: bytes) -> bytes:
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of a few megabytes, estimating row size from the last field."""
    buffer, size, row_type = [], 0, pa.struct(schema)
    for row in rows:
        buffer.append(row)
        size += len(row[-1] or b"") + _BYTES_PER_ROW
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits from ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    Revisits have a null payload. Each task loads one compressed file at a time, which must be under
    2 GB. A corrupt file fails the job with an error that includes its path.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                try:
                    yield from _to_record_batches(
                        _parse_captures(path, content.as_py()), RECORD_SCHEMA
                    )
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"The archive {path} is damaged: {error}"
                    ) from error

    archives = spark.read.format("binaryFile").load(
        str(input_dir), pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_batches(
        archives.select("path", "content"),
        parse_archives,
        from_arrow_schema(RECORD_SCHEMA),
    )


def _parse_captures(path: str, content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for fields, block in warc_records.parse_records(stream):
        record_type = fields.get("warc-type")
        page_id = fields.get("warc-page-id")
        if record_type in ("response", "revisit"):
            yield (
                fields.get("warc-record-id"),
                record_type,
                int(page_id) if page_id else None,
                fields.get("warc-target-uri"),
                fields.get("warc-date"),
                fields.get("warc-payload-digest"),
                fields.get("warc-refers-to"),
                path,
                warc_records.http_payload(block) if record_type == "response" else None,
            )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and set ``refers_to`` to that page's id.

    Revisits are joined on digest and referenced record id. A revisit with no reference matches the
    response with the same digest and the smallest page id. Unmatched revisits get nulls.
    ``records`` is scanned several times, so it should be persisted and pruned to the data needed.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    base_cols = [name for name in records.columns if name != "refers_to"]

    def join_key(id_col: str | None) -> Column:
        return F.concat_ws(" ", "declared_digest", id_col or F.lit(None))

    revisits = records.where(is_revisit).withColumn(
        "_link", join_key("original_record_id")
    )
    responses = records.where(~is_revisit)
    sort_key = F.struct(F.isnull("page_id"), "page_id")
    originals = materialise(
        responses.withColumn(
            "_link", F.explode(F.array(join_key("record_id"), join_key(None)))
        )
        .groupBy("_link")
        .agg(
            F.min_by(
                F.struct(F.col("page_id").alias("refers_to"), *columns), sort_key
            ).alias("_from")
        )
        .join(revisits.groupBy("_link").agg(F.count("*").alias("_revisits")), "_link")
    )
    resolved = salted_join(
        revisits, originals, "_link", "_revisits", "record_id", "left"
    )
    filled = resolved.withColumns(
        {name: F.col("_from")[name] for name in (*columns, "refers_to")}
    )
    return filled.select(*base_cols, "refers_to").union(
        responses.select(*base_cols, F.lit(None))
    )
