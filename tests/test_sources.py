"""Raw input ingestion. The malformed payloads and the credentials are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from postlens.plans import ingest
from postlens.queries import feeds
from postlens.sources import listings
from postlens.sources.files import FORMATS, SOURCE_REPORT_SCHEMA, FileDataset
from postlens.sources.tables import InputTables
from tests.compare import assert_same_rows, collect_by_key, collect_dicts
from tests.tables import CREDENTIALS, make_listing_payload, make_page, make_post

VALID_PAYLOAD = make_listing_payload(make_post("a"))
PAGE_ERROR_CASES = [
    (VALID_PAYLOAD, 200, None),
    (f" \n{VALID_PAYLOAD}\t", 200, None),
    (make_listing_payload(), 200, None),
    (make_listing_payload(7, None, [], make_post("a")), 200, None),
    (VALID_PAYLOAD, 503, "http_503"),
    (VALID_PAYLOAD, None, "timeout"),
    *(
        (payload, 200, "bad_payload")
        for payload in (
            None,
            "",
            "null",
            "<html></html>",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:-3],
            VALID_PAYLOAD + "x",
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + "]}",
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD.replace('"', "'"),
            VALID_PAYLOAD.replace("null", "NaN"),
            VALID_PAYLOAD.replace("]", ",]"),
            '{"data": {"after": null}}',
            '{"data": {"children": {}}}',
            '{"data": {"children": "[]"}}',
            '{"data": {"children": null}}',
            '{"Data": {"children": []}}',
        )
    ),
]
STATUS_CASES = [
    *(
        (text, "no_input")
        for text in (None, "", "{}", "[]", "7", "null", '{"a": 1', "{'a': 1}")
    ),
    (json.dumps(CREDENTIALS) + " x", "no_input"),
    (json.dumps([CREDENTIALS]), "no_input"),
    ('{"other": null}', "missing_credentials"),
    *(
        ({"password": value}, "missing_credentials")
        for value in (None, "", 7, ["x"], True)
    ),
    ({"password": "", "postLimit": 0}, "missing_credentials"),
    *(
        ({"communities": value}, "bad_communities")
        for value in (
            "a",
            '["a"]',
            {},
            [],
            ["a", "a"],
            ["a", None],
            ["a", 1],
            list("abcdefghijk"),
        )
    ),
    *(
        ({"timeframe": value}, "bad_timeframe")
        for value in ("", "Week", "week ", 7, ["week"])
    ),
    *(
        ({"postLimit": value}, "bad_limit")
        for value in (0, 1001, 12.5, "100", True, [1], 10**30)
    ),
    *(({"postLimit": value}, "ok") for value in (None, 1, 1000, 100.0)),
    (
        {"communities": ["a", "A", " a", ""], "unknown": {"x": [1]}, "password": " "},
        "ok",
    ),
    ({"communities": list("abcdefghij")}, "ok"),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        '"',
        '""',
        '"quoted"',
        'a,"b",c',
        "\\",
        '\\"',
        "ends\\",
        "\\N",
    ),
    *(
        "null",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\r\n",
        "#note",
        "\x00",
        '"\x00"\x00',
    ),
    *("\ufeffx", "😀\u00a0e\u0301"),
]


def test_page_is_valid_only_if_entire_payload_parses(make_tables):
    pages = [
        make_page(n, payload, status)
        for n, (payload, status, _) in enumerate(PAGE_ERROR_CASES)
    ]
    tables = make_tables(listing_pages=pages)
    records = collect_dicts(
        listings.parse_listing_records(tables.read("listing_pages"))
    )
    errors = {row["page_id"]: row["page_error"] for row in records}
    assert errors == {n: error for n, (_, _, error) in enumerate(PAGE_ERROR_CASES)}
    assert sorted(
        (row["page_id"], row["child_no"]) for row in records if row["is_post"]
    ) == [
        (0, 1),
        (1, 1),
        (3, 4),
    ]


def test_ingest_keeps_latest_record_and_quarantines_invalid_records(
    spark, make_tables, output
):
    older_page = make_page(
        2,
        make_listing_payload(make_post("a", score=1)),
        fetched_at=datetime(2024, 6, 1),
    )
    newer_page = make_page(
        1,
        make_listing_payload(
            make_post("a", score=2),
            {"id": "b"},
            {},
            make_post("a", score=None, author=None),
        ),
    )
    tables = make_tables(
        listing_pages=[older_page, newer_page, newer_page, make_page(3, None, None)]
    )
    for _ in range(2):
        (row,) = collect_dicts(ingest.ingest_listings(tables, output))
        assert (row["id"], row["score"], row["author"]) == ("a", None, "None")
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "page_id", "child_no", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        (1, 2, "missing_created_utc"),
        (1, 3, "missing_id"),
        (3, 0, "timeout"),
    ]


def test_failed_crawls_are_recorded(spark, odd_data, output):
    feeds.crawl_metrics(spark, odd_data, output)
    failed_crawls = collect_dicts(
        feeds.crawl_status(spark, odd_data).filter("status != 'ok'")
    )
    assert failed_crawls
    assert_same_rows(
        collect_dicts(spark.read.parquet(f"{output}/failed_crawls")), failed_crawls
    )


def test_edge_case_text_round_trips_in_every_format(spark, make_tables, output):
    rows = [
        make_post(f"00{n}", "forum", text, text, url=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    posts_df = make_tables(posts=rows).read("posts")
    datasets = [
        FileDataset(f"{output}/{file_format}", file_format) for file_format in FORMATS
    ]
    for dataset in datasets:
        dataset.write(posts_df)
    expected = [
        {"source_format": file_format} | row
        for row in collect_dicts(posts_df)
        for file_format in FORMATS
    ]
    assert_same_rows(
        collect_dicts(ingest.ingest_sources(spark, datasets, output)), expected
    )


def test_missing_and_corrupt_sources_are_skipped_and_reported(
    spark, make_tables, tmp_path, output
):
    (tmp_path / "corrupt").mkdir()
    (tmp_path / "corrupt" / "posts.json").write_text('{"id": "a"}\n{"id": ')
    valid_source = FileDataset(make_tables(posts=[make_post("a")]).location("posts"))
    invalid_sources = [
        FileDataset(str(tmp_path / "corrupt"), "json"),
        FileDataset(str(tmp_path / "missing")),
    ]
    assert ingest.ingest_sources(spark, invalid_sources, output).count() == 0
    assert (
        ingest.ingest_sources(spark, [valid_source, *invalid_sources], output).count()
        == 1
    )
    report = collect_by_key(
        FileDataset(f"{output}/source_report").read(spark, SOURCE_REPORT_SCHEMA),
        "source",
    )
    assert (
        report[valid_source.path]["status"],
        report[valid_source.path]["error"],
    ) == ("ok", None)
    assert {report[source.path]["status"] for source in invalid_sources} == {"failed"}
    assert all(report[source.path]["error"] for source in invalid_sources)


def test_load_archive_needs_only_required_columns(spark, make_tables, tmp_path, output):
    posts_df = make_tables(posts=[make_post("a", created_utc=86_399.0)]).read("posts")
    posts_df.drop("selftext", "author").write.parquet(str(tmp_path / "lean"))
    posts_df.drop("community").write.parquet(str(tmp_path / "broken"))
    (row,) = collect_dicts(
        ingest.load_archive(
            InputTables(spark, "", posts=str(tmp_path / "lean")), output
        )
    )
    assert (row["selftext"], row["author"]) == (None, "None")
    assert row["created_utc"] == datetime(1970, 1, 1, 23, 59, 59)
    with pytest.raises(ValueError, match="lack the columns: community"):
        ingest.load_archive(
            InputTables(spark, "", posts=str(tmp_path / "broken")), output
        )
    with pytest.raises(ValueError, match="lack the columns: created_utc"):
        ingest.load_archive(
            make_tables(posts=[make_post("a"), make_post("b", created_utc=None)]),
            output,
        )
    assert spark.read.parquet(f"{output}/posts").count() == 1


def test_write_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        FileDataset(str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"
