from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from shelfledger.llm.queries import archived_pages
from shelfledger.llm.seekable_zstd import SeekableReader, SeekableWriter
from shelfledger.llm.warc import WebArchive
from shelfledger.llm.warc_records import format_record, parse_record
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records, tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic page whose URL and body attempt WARC header injection.
HEADER_INJECTION_PAGE = (
    50,
    "http://a.example/x y\r\nWARC-Type: revisit",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
)


def test_frames_are_readable_by_standard_decoder_and_via_seek_table():
    writer = SeekableWriter(frame_bytes=100, level=3)
    records = [bytes([size]) * size for size in range(1, 90)]
    locations = [writer.append(record) for record in records]
    compressed = writer.finish()
    assert compressed.endswith(bytes.fromhex("b1ea928f"))
    assert zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    ).readall() == b"".join(records)
    reader = SeekableReader(io.BytesIO(compressed))
    for record, (frame, offset) in reversed(list(zip(records, locations, strict=True))):
        assert reader.frame(frame)[offset : offset + len(record)] == record
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(compressed[:-1]))


def test_rejects_corrupted_or_truncated_records():
    _, record = format_record(
        1, "http://a.example/", b"payload", None, "2025-01-01T00:00:00Z"
    )
    assert parse_record(record)["payload"] == b"payload"
    for corrupted in (record.replace(b"payload", b"Payload"), record[:-1]):
        with pytest.raises(ValueError):
            parse_record(corrupted)


def test_reports_resolved_payload_for_edge_case_pages(spark, tmp_path):
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long" * 10**6]
        )
    ]
    rows += [HEADER_INJECTION_PAGE, HEADER_INJECTION_PAGE, rows[3]]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA),
        "payload",
        "refers_to",
        "content",
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        response_id = max(
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    assert sort_rows(tuples(archived_pages(spark, str(tmp_path)))) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_small_payloads_and_pages_without_id_are_always_responses(spark, folder):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, None, "abc"),
        HEADER_INJECTION_PAGE,
    ]
    archive = WebArchive(spark, folder.uri)
    archive.write(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), min_revisit_bytes=3
    )
    records = {row["page_id"]: row for row in collect_records(archive.read())}
    assert [
        page_id for page_id, row in records.items() if row["record_type"] == "revisit"
    ] == [3]
    assert (
        records[3]["refers_to_record"] == records[4]["record_id"]
        and records[3]["payload"] is None
    )
    assert (records[None]["url"], records[50]["url"]) == (
        "about:blank",
        "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
    )


def test_indexed_read_decodes_only_required_frames_and_overwrite_is_rejected(
    spark, folder
):
    rng = random.Random(1)
    rows = [
        (page_id, f"http://a.example/{page_id}", random_text(rng, 200))
        for page_id in range(200)
    ]
    archive = WebArchive(spark, folder.uri)
    pages = create_small_dataframe(spark, rows, PAGES_SCHEMA)
    archive.write(
        pages,
        captured_at=dt.datetime(2025, 1, 2, tzinfo=dt.UTC),
        frame_bytes=8000,
        bundle_bytes=20_000,
    )
    assert (
        tuples(archive.read().selectExpr("page_id", "url", "string(payload)")) == rows
    )
    with pytest.raises(AnalysisException):
        archive.write(pages)

    bundles = list(Path(folder.uri, "bundles").glob("*.warc.zst"))
    assert len(bundles) > 3
    for bundle in bundles:
        # Deliberately corrupt the first frame.
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    intact_index_df = archive.index().filter("frame > 0 AND `offset` > 0")
    assert (
        tuples(archive.read(intact_index_df).select("record_id"))
        == tuples(intact_index_df.select("record_id"))
        != []
    )
    with pytest.raises(PythonException):
        archive.read().collect()
