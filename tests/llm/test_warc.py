"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from postlens.llm import hot_keys
from postlens.llm import warc_records as records
from postlens.llm.queries import archived_pages
from postlens.llm.warc import read_archives, write_archives
from tests.llm.corpus import table

LONG_HTML = "<p>é石 0\r\n\r\nWARC/1.1\r\n\x00</p>" * 2000
PAGES = [
    (5, "http://a.example/x", LONG_HTML),
    (3, "http://a.example/é y\r\nWARC-Type: forged", LONG_HTML),
    (None, None, LONG_HTML),
    (10, "u", "é" * 50),
    (11, "u", "é" * 50),
    (12, "u", "x" * 99),
    (13, "u", "x" * 99),
    (14, "", None),
    (15, None, ""),
    (16, "twice", LONG_HTML + "!"),
    (16, "twice", LONG_HTML + "!"),
]
REVISITS = {5: 3, None: 3, 11: 10}


def test_segmented_pages_round_trip_across_files(spark, output):
    write_archives(
        table(spark, PAGES, "pages"), output, segment_bytes=4000, file_bytes=20_000
    )
    actual = read_archives(spark, output).collect()
    assert Counter((row.page_id, row.payload, row.error) for row in actual) == Counter(
        (page_id, None if page_id in REVISITS else (html or "").encode(), None)
        for page_id, _, html in PAGES
    )
    (original,) = (row for row in actual if row.page_id == 3)
    assert (original.record_type, original.n_segments) == ("response", 15)
    assert original.url == "http://a.example/%C3%A9%20y%0D%0AWARC-Type:%20forged"
    archives = [
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("part-*")
    ]
    assert len(archives) > 8
    assert all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )


@pytest.mark.parametrize("pages", [PAGES, []])
def test_revisits_resolve_to_lowest_page_id(spark, output, monkeypatch, pages):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 1)
    table(spark, pages, "pages").write.parquet(f"{output}/pages.parquet")
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert Counter(
        row[:5] for row in archived_pages(spark, output).collect()
    ) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if page_id in REVISITS else "response",
            REVISITS.get(page_id),
        )
        for page_id, payload in payloads
    )


def test_result_does_not_rescan_archive_files(spark, output):
    write_archives(table(spark, PAGES, "pages"), output)
    records_df = read_archives(spark, output)
    assert not any(output in file for file in records_df.inputFiles())
    assert records_df.count() == len(PAGES)


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    http_message = (
        records.HTTP_HEAD
        + b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    segment_blocks = [http_message[:30], http_message[30:-20], http_message[-20:]]

    def make_response(record_id: str, block: bytes, **extra_headers) -> bytes:
        headers = {"WARC-Type": "response", "WARC-Record-ID": record_id}
        return records.serialize_record(
            headers | {"content-type": "application/http"} | extra_headers, block
        )

    def make_segments(
        record_id: str, total_length: int = len(http_message)
    ) -> list[bytes]:
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        last_segment_headers = {
            "WARC-Segment-Number": 3,
            "WARC-Segment-Total-Length": total_length,
        }
        return [
            make_response(record_id, segment_blocks[0], **{"WARC-Segment-Number": 1}),
            records.serialize_record(
                continuation_headers | {"WARC-Segment-Number": 2}, segment_blocks[1]
            ),
            records.serialize_record(
                continuation_headers | last_segment_headers, segment_blocks[2]
            ),
        ]

    gzip_members = [
        *reversed(make_segments("reversed")),
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
        *make_segments("short", total_length=len(http_message) + 1),
        make_response("framing", http_message.replace(b"A\r", b"B\r")),
        make_response(
            "digest", http_message, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(make_response("plain", http_message) * 2)[:-10]
    )
    actual = read_archives(spark, str(tmp_path)).collect()
    assert {row.record_id: row.error or row.payload for row in actual} == {
        "reversed": b"abc0123456789",
        "plain": b"abc0123456789",
        "gap": "missing segment",
        "headless": "missing segment",
        "endless": "missing segment",
        "short": "wrong total length",
        "framing": "bad chunk framing",
        "digest": "wrong payload digest",
        None: "truncated record",
    }
