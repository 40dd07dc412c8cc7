"""Tests for WARC files and their index: lossless round trips and lookups that read few blocks."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import generate_text, table
from tests.support import write_input_rows, collect_rows
from wardstar.llm import queries
from wardstar.llm.tables import PAGES
from wardstar.llm.url_keys import to_surt_key
from wardstar.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
)
from wardstar.llm.web_archive import WebArchive, url_prefix, write_archive

SITE_PAGES = [
    (
        n,
        f"https://h{n % 7}.example.{'org' if n % 2 else 'com'}/{n}",
        generate_text(n % 150, 200),
    )
    for n in range(200)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    captured_at = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    pages = table(spark, PAGES.schema, SITE_PAGES)
    write_archive(pages, str(path), captured_at, file_bytes=20_000, lines_per_block=4)
    return path


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com:443/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://someone@blog.example.org:8080", "org,example,blog:8080)/"),
        (" example.net/é b\r\nc ", "net,example)/%c3%a9%20b%0d%0ac"),
        ("http://[::1]:80/?", "[::1])/"),
        (None, "about:blank)/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_decode_rejects_truncated_record():
    record = Record(
        "response", 0, "about:blank", hashlib.sha1(b"abc").hexdigest(), b"abc"
    )
    gzip_member = encode_record(record, "2024-05-01T12:00:00Z")
    assert decode_record(gzip_member) == record
    with pytest.raises(ValueError, match="whole WARC record"):
        decode_record(gzip.compress(gzip.decompress(gzip_member)[:-5]))


def test_files_are_sequentially_readable_and_revisits_reference_responses(folder):
    files = list((folder / "warc").iterdir())
    records = []
    for path in files:
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                records.append(
                    dict(line.decode().strip().split(": ", 1) for line in lines)
                )
                block = stream.read(int(records[-1]["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1 200")
                assert stream.read(4) == b"\r\n\r\n"
    assert len(files) > 3 and {record["WARC-Date"] for record in records} == {
        "2024-05-01T12:00:00Z"
    }
    page_id_by_record_id = {
        record["WARC-Record-ID"]: int(record["Page-ID"]) for record in records
    }
    revisits = (record for record in records if record["WARC-Type"] == "revisit")
    original_ids = {
        int(record["Page-ID"]): page_id_by_record_id[record["WARC-Refers-To"]]
        for record in revisits
    }
    assert len(page_id_by_record_id) == 200 and original_ids == {
        n: n + 150 for n in range(50)
    }


def test_index_is_sorted_and_exact_lookup_reads_at_most_two_blocks(spark, folder):
    reader = WebArchive(spark, str(folder)).index.reader()
    lines = list(reader.lines(""))
    assert (
        lines == sorted(lines)
        and len(lines) == 200
        and len(list(reader.blocks(""))) >= 50
    )
    for prefix in [
        "a",
        "zzz",
        "com,example,h3)/1",
        *(f"{to_surt_key(url)} " for _, url, _ in SITE_PAGES),
    ]:
        assert list(reader.lines(prefix)) == [
            line for line in lines if line.startswith(prefix)
        ]
        assert not prefix.endswith(" ") or len(list(reader.blocks(prefix))) <= 2


def test_fetches_captures_by_url_and_domain(spark, folder):
    urls = table(
        spark, "url string", [("HTTP://WWW.h2.example.com/2#x",), ("example.com/none",)]
    )
    domains = table(spark, "prefix string", [("org,example,",)] * 2 + [(None,)]).select(
        "prefix"
    )
    result_df = WebArchive(spark, str(folder)).fetch(
        domains.union(urls.select(url_prefix("url")))
    )
    expected = [
        (n, url, html.encode()) for n, url, html in SITE_PAGES if n % 2 or n == 2
    ]
    assert sorted(collect_rows(result_df, "page_id", "url", "payload")) == expected


@pytest.mark.parametrize("broadcasts", [True, False])
def test_edge_case_pages_round_trip_with_correct_record_types(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    long_html = "é" * 500
    short_html = "a" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00" * 300_000 + "\r\n\r\n"
    pages = [
        *((n, "https://example.com/", long_html, 99) for n in range(-40, 1)),
        *[(99, None, long_html, None)] * 2,
        (None, "", long_html, 99),
        (None, "", "own", None),
        *((n, "x\r\nWARC-Type: revisit", short_html, None) for n in (1, 11)),
        (2, "https://example.com/" + "p" * 9000, warc_like_html, None),
        (3, "日本.example", None, None),
        (4, "://", "", None),
    ]
    write_input_rows(
        tmp_path, PAGES, [dict(zip(("page_id", "url", "html"), page)) for page in pages]
    )
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in pages
    ]
    assert Counter(
        collect_rows(queries.archived_pages(spark, str(tmp_path)))
    ) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            REVISIT if original_id else RESPONSE,
            original_id,
        )
        for page_id, payload, original_id in payloads
    )


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_input_rows(tmp_path, PAGES, [])
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
