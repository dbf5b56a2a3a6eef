"""Test lossless WARC write/read round trips. All pages and records here are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from reqsift.llm import frames, jobs, jobs_sql, warc
from reqsift.sources.tables import read_table
from tests.comparing import assert_matches_sql, sum_plan_metric, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    with_clashing_columns,
)

PAGE = "<p>" + "é" * 60 + "</p>"
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)


def members(archive_dir):
    """Yield the records of all archives. Each record must be a separate gzip member."""
    for path in archive_dir.rglob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def make_external_record(record_type, record_id, *fields, block=""):
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    return "\r\n".join(
        [*headers, f"content-length: {len(block)}", "", block, "", ""]
    ).encode()


def test_sample_pages_match_reference_sql(spark, sample_data):
    records_df = jobs.archive_pages(spark, sample_data).drop("record_id")
    assert_matches_sql(records_df, jobs_sql.ARCHIVED_PAGES_SQL, sample_data)


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "filtered"]
)
def test_edge_case_pages_match_reference_sql(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    htmls = [PAGE] * 400 + [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "é" * 50,
        RECORD_LIKE_PAYLOAD,
    ] * 2
    rows = [
        (200 - n, f"http://a.test/{n}" if n % 3 else None, h)
        for n, h in enumerate(htmls)
    ]
    rows += [
        rows[399],
        rows[399],
        rows[0],
        (None, "x", PAGE),
        *[(None, None, "b" * 100)] * 2,
    ]
    data_dir = write_data_folder(tmp_path, pages=rows)
    records_df = jobs.archive_pages(spark, data_dir)
    assert_matches_sql(
        records_df.drop("record_id"), jobs_sql.ARCHIVED_PAGES_SQL, data_dir
    )
    assert records_df.select("record_id").distinct().count() == len(rows)


@pytest.mark.parametrize(("limit", "most"), [(frames.BROADCAST_BYTES, 0), (0, 400)])
def test_unique_pages_are_not_shuffled(
    spark, monkeypatch, session_options, limit, most
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payload_expr = "repeat(string(if(id < 200, id % 100, id)), 100)"
    pages = spark.range(5_000).selectExpr(
        "id AS page_id", "'' AS url", f"{payload_expr} AS payload"
    )
    matched = warc._with_originals(
        pages.selectExpr("*", "sha2(payload, 256) AS digest"), 100
    )
    assert sum_plan_metric(matched, "Exchange", "shuffleRecordsWritten") <= most
    assert (matched.count(), matched.filter("original IS NOT NULL").count()) == (
        5_000,
        200,
    )


def test_payloads_round_trip_through_size_limited_archives(spark, tmp_path):
    htmls = [PAGE, *EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD] * 2 + ["y" * (1 << 24)]
    rows = [
        (n, f"http://a.test/{n} \r\nWARC-Type: x", html) for n, html in enumerate(htmls)
    ]
    pages = with_clashing_columns(
        make_df(spark, rows, "pages"), "digest", "payload", "original"
    )
    warc.write_archives(pages, str(tmp_path / "out"), archive_bytes=2_000)
    sizes = sorted(
        (path.name, path.stat().st_size) for path in tmp_path.rglob("*.warc.gz")
    )
    manifest = read_table(spark, str(tmp_path / "out"), "manifest")
    assert (
        len(sizes) > 3
        and collect_sorted_tuples(manifest.select("archive", "bytes")) == sizes
    )
    records_df = warc.read_archives(spark, tmp_path / "out").checkpoint()
    assert collect_sorted_tuples(
        warc.resolve_revisits(records_df).select("page_id", "url", "payload")
    ) == [
        (n, f"http://a.test/{n}%20%0D%0AWARC-Type:%20x", (html or "").encode())
        for n, html in enumerate(htmls)
    ]


def test_revisit_record_references_original_and_omits_payload(spark, tmp_path):
    pages = make_df(
        spark, [(2, "http://b.test/", PAGE), (1, "http://a.test/", PAGE)], "pages"
    )
    warc.write_archives(
        pages, str(tmp_path / "out"), captured_at=datetime(2025, 3, 3, tzinfo=UTC)
    )
    headers_by_type = {}
    for record in members(tmp_path):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert (PAGE.encode() in block) == (fields["WARC-Type"] == "response")
        headers_by_type[fields["WARC-Type"]] = fields
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert headers_by_type["revisit"]["WARC-Refers-To-Target-URI"] == "http://a.test/"
    assert headers_by_type["revisit"]["WARC-Date"] == "2025-03-03T00:00:00Z"
    with pytest.raises(FileExistsError, match="already exists"):
        warc.write_archives(pages, str(tmp_path / "out"))


def test_task_retry_after_partial_write_is_idempotent(tmp_path):
    records = [make_external_record("response", n, block=str(n) * 50) for n in range(9)]

    def yield_then_fail():
        yield from records[:5]
        raise OSError("This failure is made up for the test")

    with pytest.raises(OSError, match="made up"):
        list(
            warc._write_task_archives(
                yield_then_fail(), tmp_path.as_uri(), "task", archive_bytes=150
            )
        )
    list(
        warc._write_task_archives(
            iter(records), tmp_path.as_uri(), "task", archive_bytes=150
        )
    )
    assert sorted(members(tmp_path)) == records


def test_external_revisit_records_are_resolved_by_digest(spark, tmp_path):
    digest = "WARC-Payload-Digest: sha1:AAAA"
    (tmp_path / "crawl.warc").write_bytes(
        make_external_record("warcinfo", "info", block="software: test")
        + make_external_record("revisit", "again", digest)
        + make_external_record(
            "response", "first", digest, block="HTTP/1.1 200 OK\r\n\r\nhello"
        )
        + make_external_record("revisit", "orphan", "WARC-Payload-Digest: sha1:BBBB")
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, tmp_path))
    expected = [("<again>", b"hello"), ("<first>", b"hello"), ("<orphan>", None)]
    assert collect_sorted_tuples(resolved.select("record_id", "payload")) == expected


@pytest.mark.parametrize(
    "damage", ["record cut short", "file cut short", "garbled compression"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    record = make_external_record("response", "cut", block="x" * 50)
    # Simulate each type of corruption.
    contents = {
        "record cut short": gzip.compress(record[:-30]),
        "file cut short": gzip.compress(record)[:-30],
        "garbled compression": gzip.compress(record)[:10] + b"\xff" * 20,
    }
    (tmp_path / "bad.warc.gz").write_bytes(contents[damage])
    with pytest.raises(PySparkException, match="bad.warc.gz is damaged"):
        warc.read_archives(spark, tmp_path).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        jobs.archive_pages(spark, write_data_folder(tmp_path, pages=[])).collect() == []
    )
