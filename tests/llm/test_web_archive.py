"""Test WARC round trips, gzip compatibility, and index lookups against a full scan. All pages are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from remitwatch.llm import capture_index, queries, queries_sql, warc
from remitwatch.llm.capture_index import build_capture_index, find_captures
from remitwatch.llm.urls import url_key
from remitwatch.session import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999

PAGES = [
    (1, "http://a.example.com/1", LARGE),
    (9, "https://www.example.org/é?b=2&a=1#top", LARGE),
    (None, "http://a.example.com/2", LARGE),
    *[(2, "http://a.example.com/3", LARGE)] * 2,
    (3, None, SMALL),
    (4, "", SMALL),
    (5, "http://b.example.com/a b\r\nWARC-Type: forged", None),
    (6, "no url at all", ""),
    (7, "http://b.example.com/long", "\r\n\r\nWARC/1.1\0" * 200_000),
    *((n, "http://hot.example.net/", f"capture {n}") for n in range(100, 160)),
    *((n, f"http://site{n % 7}.example.net/{n}", f"page {n}") for n in range(200, 320)),
]


def create_urls_df(spark, *urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("web archive"))


@pytest.fixture(scope="module")
def captures(spark, folder):
    pages_df = with_clashing_columns(create_local_df(spark, PAGES, PAGE_SCHEMA))
    captures_df = warc.write_warc(pages_df, folder, NOON, file_bytes=4000)
    build_capture_index(captures_df, folder, block_lines=4)
    return captures_df


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    distinct_pages = [page for page in dict.fromkeys(PAGES) if page[0]]
    create_local_df(spark, distinct_pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for data_dir in (medium_dir, str(tmp_path)):
        assert_same_rows(
            queries.archived_pages(spark, data_dir),
            run_sql(data_dir, queries_sql.ARCHIVED_PAGES),
        )


def test_all_pages_round_trip(folder, captures):
    records = collect_records(
        warc.resolve_revisits(warc.read_records(captures, folder), folder)
    )

    def escape_whitespace(url):
        return url and re.sub(r"\s", lambda match: f"%{ord(match[0]):02X}", url)

    expected = Counter(
        (page_id, escape_whitespace(url), (html or "").encode())
        for page_id, url, html in PAGES
    )
    assert (
        Counter((row["page_id"], row["url"], row["payload"]) for row in records)
        == expected
    )
    revisits = Counter(
        (row["page_id"], row["refers_to"])
        for row in records
        if row["record_type"] == "revisit"
    )
    assert revisits == {(1, 9): 1, (2, 9): 2, (None, 9): 1}


def test_output_files_are_standard_gzipped_warc(folder, captures):
    headers = []
    for path in Path(folder, "warc").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                fields = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(fields["Content-Length"]))
                assert (version, block[:8], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1",
                    b"\r\n\r\n",
                )
                headers.append(fields)
    assert len(headers) == len(PAGES) and {
        fields["WARC-Date"] for fields in headers
    } == {"2024-01-02T12:00:00Z"}
    (response_id,) = (
        fields["WARC-Record-ID"]
        for fields in headers
        if fields.get("WARC-Page-ID") == "9"
    )
    assert {
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    } == {response_id}


def test_payload_digest_mismatch_raises():
    # The digest deliberately does not match the payload.
    record = warc.format_record(
        {"id": "<urn:x>", "url": None, "page_id": 1}, "0" * 40, 1, b"x", None, "today"
    )
    with pytest.raises(ValueError, match="does not match"):
        warc.parse_record(record)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://someone@WWW.Blog.Example.com:443/Post/?b=2&a=1#top": "com,example,blog)/post?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b": "com,example)/a%20b",
        "http://[::1]/x": "[::1])/x",
        None: ")/",
    }
    assert (
        dict(
            collect_sorted_tuples(
                create_urls_df(spark, *expected).select("url", url_key(F.col("url")))
            )
        )
        == expected
    )


def test_index_directory_is_sparse_and_blocks_are_sorted(spark, folder, captures):
    keys = []
    for _, entry in sorted(
        collect_by_key(spark.read.parquet(f"{folder}/directory"), "block").items()
    ):
        gzip_member = Path(folder, "index", entry["file"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        block_keys = [
            line.split(b" ")[0].decode()
            for line in gzip.decompress(gzip_member).splitlines()
        ]
        assert (block_keys[0], block_keys[-1]) == (
            entry["first_key"],
            entry["last_key"],
        ) and len(block_keys) <= 4
        keys += block_keys
    assert keys == sorted(keys) and len(keys) == len(PAGES)


@pytest.mark.parametrize("sections", [3, 4096])
def test_index_lookups_match_full_scan(spark, folder, captures, monkeypatch, sections):
    monkeypatch.setattr(capture_index, "MAX_SECTIONS", sections)
    assert_same_rows(find_captures(captures, folder).drop("url_key"), captures)

    urls_df = create_urls_df(
        spark,
        "https://HOT.example.net",
        "hot.example.net/#x",
        "example.com/absent",
        "http://zz",
        None,
    )
    assert [
        page_id
        for (page_id,) in collect_sorted_tuples(
            find_captures(urls_df, folder).select("page_id")
        )
    ] == [3, 4, *range(100, 160)]
    host_captures_df = find_captures(
        create_urls_df(spark, "site3.example.net"), folder, by_prefix=True
    )
    assert [
        page_id
        for (page_id,) in collect_sorted_tuples(host_captures_df.select("page_id"))
    ] == [n for n in range(200, 320) if n % 7 == 3]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_local_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert find_captures(
        create_urls_df(spark, "example.com"), f"{tmp_path}/out"
    ).isEmpty()
