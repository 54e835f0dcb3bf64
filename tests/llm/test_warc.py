"""Tests for WARC archives and their index: lossless round trips and format compatibility."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from faultcast.llm import jobs
from faultcast.llm.capture_index import build_index, look_up_captures, url_key
from faultcast.llm.frames import read_table
from faultcast.llm.warc import read_records, write_archives
from faultcast.sources.workspace import Location
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic pages: a heavily duplicated URL and payload, edge cases, and text that mimics a WARC record.
PAGES = [
    *(
        (n, f"https://h{n % 7}.example.com/{n}", f"<p>page {n}</p>")
        for n in range(100, 160)
    ),
    *((n, "http://busy.example.org/", "<p>the same</p>") for n in range(200, 240)),
    *((n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
    (
        -5,
        "http://example.com/a\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (50, "http://example.com/long", generate_text(300_000, "long")),
    *[(51, "http://example.com/twice", "<p>a repeated row</p>")] * 2,
    (None, "http://example.com/no-id", "<p>the same</p>"),
]


def expected_records(pages, min_revisit_bytes):
    records = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == (html or "")
        ]
        is_revisit = (
            page_id is not None
            and len(payload) >= min_revisit_bytes
            and min(matching_ids) < page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_fields = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        records[(page_id, len(payload), digest, *type_fields)] += 1
    return records


def write_pages(spark, pages, folder, **options):
    pages_df = add_conflicting_columns(spark.createDataFrame(pages, SCHEMA))
    build_index(write_archives(pages_df, folder, **options), folder, lines_per_block=4)
    return pages_df


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Location(spark, str(tmp_path_factory.mktemp("archive") / "with space"))
    return (
        write_pages(spark, PAGES, folder, min_revisit_bytes=2, bytes_per_file=500),
        folder,
    )


def test_sample_corpus(spark, corpus_dir):
    pages = read_table(spark, corpus_dir, "pages").collect()
    records = jobs.archive_pages(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in records) == expected_records(pages, 0)


def test_all_pages_round_trip_through_index(archive):
    pages_df, folder = archive
    records = read_records(look_up_captures(pages_df, folder), folder).collect()
    assert Counter(row[:5] for row in records) == expected_records(PAGES, 2)
    payloads = {(page_id, (html or "").encode()) for page_id, _, html in PAGES}
    assert {(row.page_id, bytes(row.payload)) for row in records} == payloads


def test_files_are_valid_warc_with_deduplicated_payloads(archive):
    files = Path(archive[1].path, "warc").iterdir()
    data = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    n_records = 0
    assert data.count(b"<p>the same</p>") == 2
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        data = data[length + 4 :]
        n_records = n_records + 1
    assert n_records == len(PAGES)


def test_lookup_finds_key_across_blocks_and_shards(spark, archive):
    urls_df = make_urls_df(
        spark, "HTTPS://www.Busy.example.org", "http://unknown.example/", "a", "zzz.zzz"
    )
    captures = look_up_captures(urls_df, archive[1]).collect()
    assert sorted(row.page_id for row in captures) == list(range(200, 240))


def test_lookup_reads_only_matching_block(spark, folder):
    write_pages(
        spark, [(n, f"http://example.com/{n:02}", "") for n in range(40)], folder
    )
    for shard in Path(folder.path, "index").glob("*.gz"):
        # Corrupt the last block of each shard so that reading it fails.
        shard.write_bytes(shard.read_bytes()[:-8] + bytes(8))
    assert (
        look_up_captures(make_urls_df(spark, "http://example.com/01"), folder)
        .first()
        .page_id
        == 1
    )
    with pytest.raises(PythonException, match="incorrect data check"):
        look_up_captures(make_urls_df(spark, "http://example.com/39"), folder).collect()


def test_url_keys(spark):
    expected = {
        "https://user@WWW.Blog.Example.com:443/A/b?z=1&a=2#top": "com,example,blog)/a/b?a=2&z=1",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b?": "com,example)/a%20b",
        None: "about:blank)/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected)
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_empty_input(spark, folder):
    write_pages(spark, [], folder)
    assert (
        read_records(
            look_up_captures(make_urls_df(spark, "http://example.com/"), folder), folder
        ).collect()
        == []
    )
