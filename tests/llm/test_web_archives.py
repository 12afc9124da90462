"""Test web archives with round trips, and their index against an in-memory sort."""

import gzip
import hashlib
import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rollbook.llm import queries, warc_records, web_archives
from rollbook.llm.loser_tree import merge_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table, write_tables
from tests.support import assert_same_rows

# Synthetic payload that looks like the start of another WARC record.
NESTED_WARC_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)


def make_edge_case_pages():
    payloads = [
        *EDGE_CASE_TEXTS,
        NESTED_WARC_RECORDS,
        "x" * 99,
        "é" * 50,
        "<p>long</p>" * 500_000,
    ] * 2
    urls = [
        None,
        "",
        "no scheme",
        "http://é.example/\r\nPage-ID: 0",
        "http://[::1]:80/?b&a#c",
    ]
    pages = [(-i, urls[i % 5], html) for i, html in enumerate(payloads, start=1)]
    return [
        *pages,
        pages[10],
        pages[-2],
        (None, "http://a", NESTED_WARC_RECORDS),
        (None, None, "y" * 200),
    ]


def expected_records(pages):
    first_id_by_html = {}
    for page_id, _, html in sorted(page for page in set(pages) if page[0] is not None):
        first_id_by_html.setdefault(html, page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = (
            len(payload) >= 100 and first_id_by_html.get(html, page_id) != page_id
        )
        record_type, original_id = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, original_id


def test_every_page_is_a_response_or_a_revisit(spark, typical_dir, tmp_path):
    pages = [*read_stored_rows(typical_dir, "pages"), *make_edge_case_pages()]
    result = queries.archived_pages(spark, write_tables(tmp_path, pages=pages))
    assert_same_rows(result.select(result.columns[:5]), expected_records(pages))


def test_payloads_round_trip_byte_for_byte(cluster, nothing_is_small, tmp_path):
    pages = make_edge_case_pages()
    archive_dir = f"{tmp_path}/my crawl 100%"
    assert web_archives.write_archives(
        table(cluster, "pages", pages), archive_dir
    ) == len(pages)
    expected = [
        (page[0], (page[2] or "").encode() if record[3] == "response" else None)
        for page, record in zip(pages, expected_records(pages))
    ]
    stored = web_archives.read_archives(cluster, archive_dir)
    assert_same_rows(stored.select("page_id", "payload"), expected)


def test_revisit_payloads_are_resolved_through_index(cluster, tmp_path):
    pages = [
        *make_edge_case_pages(),
        *((page_id, "http://hot", NESTED_WARC_RECORDS) for page_id in range(700)),
    ]
    archive_dir = f"{tmp_path}/my crawl 100%"
    web_archives.write_archives(table(cluster, "pages", pages), archive_dir)
    index = web_archives.index_archives(cluster, archive_dir, f"{tmp_path}/index")
    fetched = web_archives.fetch_payloads(index, index, archive_dir)
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_same_rows(fetched.select("page_id", "payload"), expected)
    partition_counts = fetched.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < len(pages) / 4

    revisits = index.filter("record_type = 'revisit'")
    orphans = web_archives.fetch_payloads(revisits, revisits, archive_dir)
    assert_same_rows(orphans.select("payload"), [(None,)] * revisits.count())
    assert web_archives.fetch_payloads(index.limit(0), index, archive_dir).isEmpty()


def test_rejects_stale_index(spark, tmp_path):
    web_archives.write_archives(
        table(spark, "pages", [(1, "a", "new")]), f"{tmp_path}/new"
    )
    index = web_archives.index_archives(spark, f"{tmp_path}/new", f"{tmp_path}/index")
    stale = index.withColumn("payload_digest", F.sha2(F.lit("old"), 256))
    with pytest.raises(PythonException, match="does not describe"):
        web_archives.fetch_payloads(stale, stale, f"{tmp_path}/new").collect()


def test_index_merges_runs_in_url_key_and_capture_time_order(spark, tmp_path):
    rng = random.Random(0)
    base_time = datetime(2011, 12, 30, 12)
    urls = ["http://hot.example/", "HTTPS://www.hot.example:443"] * 4
    urls += [f"http://{name}.example/{name}" for name in "abcdefghijkl\uffee🙂"]
    rows = [
        (
            page_id,
            rng.choice(urls),
            "",
            str(base_time + timedelta(seconds=rng.randrange(40) / 2)),
        )
        for page_id in range(600)
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, time string"
    )
    web_archives.write_archives(pages, f"{tmp_path}/crawl", F.col("time"))
    index = web_archives.index_archives(
        spark, f"{tmp_path}/crawl", f"{tmp_path}/index", 17, 50
    )
    captures = (
        web_archives.add_visit_numbers(index).orderBy("position").toArrow().to_pylist()
    )

    assert [capture["position"] for capture in captures] == list(range(600))
    assert [
        (capture["url_key"], capture["captured_at"]) for capture in captures
    ] == sorted(
        (warc_records.url_key(url), datetime.fromisoformat(time))
        for _, url, _, time in rows
    )
    hot_captures = [
        capture for capture in captures if capture["url_key"] == "example,hot)/"
    ]
    assert [capture["visit"] for capture in hot_captures] == list(
        range(1, hot_captures[0]["n_visits"] + 1)
    )
    for capture in captures[::50]:
        member = (tmp_path / "crawl" / capture["archive"]).read_bytes()[
            capture["offset"] :
        ]
        record = gzip.decompress(member[: capture["length"]]).decode()
        assert (
            record.startswith("WARC/1.1\r\n")
            and f"Page-ID: {capture['page_id']}\r\n" in record
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-5, 5))))
def test_loser_tree_merge_is_stable(runs):
    # Alternate int and float runs so that the type shows which run an equal item came from.
    runs = [sorted(map(float if i % 2 else int, run)) for i, run in enumerate(runs)]
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_surt_key_canonicalizes_urls():
    assert (
        warc_records.url_key("https://me@www.Ex.com:443/A?y=1&x=2#top")
        == "com,ex)/a?x=2&y=1"
    )
    assert warc_records.url_key("http://shop.ex.com:8080") == "com,ex,shop:8080)/"


def test_skips_unsupported_record_types_and_rejects_corrupt_records(spark, tmp_path):
    archive_dir = tmp_path / "crawl"
    web_archives.write_archives(
        table(spark, "pages", [(1, "http://a/", "whole")]), str(archive_dir)
    )
    archive = next(archive_dir.glob("*.warc.gz"))
    record = gzip.decompress(archive.read_bytes())
    warcinfo = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    archive.write_bytes(warcinfo + gzip.compress(record))
    assert web_archives.read_archives(spark, str(archive_dir)).first().offset == len(
        warcinfo
    )
    # Deliberately corrupted archives, keyed by expected error message.
    corrupt_archives = {
        "is damaged": gzip.compress(record.replace(b"whole", b"holed")),
        "ends inside": gzip.compress(record)[:-9],
    }
    for message, content in corrupt_archives.items():
        archive.write_bytes(content)
        with pytest.raises(PythonException, match=message):
            web_archives.read_archives(spark, str(archive_dir)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.archived_pages(spark, write_tables(tmp_path, pages=[])).isEmpty()
