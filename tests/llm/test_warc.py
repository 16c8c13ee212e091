"""Tests for WARC archives and the merged capture index. All pages are synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.capture_index import (
    build_capture_index,
    capture_order,
    loser_tree_merge,
    url_key,
)
from shelfcast.llm.warc import read_records, write_archives
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows

LONG_TEXT = "é" * 50
SHORT_TEXT = "x" * 99
FAKE_WARC_HEADER_TEXT = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def pages(spark, records):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(make_df(spark, schema, records).repartition(3))


def test_sample_archived_pages_match_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, queries_sql.ARCHIVED_PAGES, "pages")
    assert_same_rows(rows(queries.archived_pages(spark, sample_dir)), expected)


def test_payloads_round_trip_and_long_duplicates_become_revisit_records(
    spark, tmp_path, as_if_large
):
    responses = [
        (0, LONG_TEXT),
        (0, LONG_TEXT),
        (2, SHORT_TEXT),
        (3, SHORT_TEXT),
        (4, None),
        (5, ""),
        (6, FAKE_WARC_HEADER_TEXT),
    ]
    responses += [(None, "alone" * 30), (7, "big " * 1_000_000)]
    revisits = [(n, LONG_TEXT) for n in (None, *range(10, 160))]
    urls = [None, "http://a.example/x y\r\nWARC-Type: forged", "http://é.example"]
    records = [
        (n, urls[i % 3], html) for i, (n, html) in enumerate(responses + revisits)
    ]
    runs_df = write_archives(pages(spark, records), str(tmp_path / "with space"))

    def make_expected_row(page_id, html, is_revisit):
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 0, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(
        rows(read_records(build_capture_index(runs_df)), *columns),
        [make_expected_row(*page, False) for page in responses]
        + [make_expected_row(*page, True) for page in revisits],
    )


def test_writes_standard_warc_files(spark, folder):
    write_archives(
        pages(spark, [(n, "http://a.example", LONG_TEXT) for n in range(9)]), folder
    )
    records = []
    for file in Path(folder).rglob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                header_lines = iter(stream.readline, b"\r\n")
                records.append(
                    dict(line.decode().strip().split(": ", 1) for line in header_lines)
                )
                stream.read(int(records[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    (response,) = [record for record in records if record["WARC-Type"] == "response"]
    referenced_ids = [
        record["WARC-Refers-To"] for record in records if "WARC-Profile" in record
    ]
    assert referenced_ids == [response["WARC-Record-ID"]] * 8
    assert len({record["WARC-Record-ID"] for record in records}) == len(records)
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", response["WARC-Date"])


def test_raises_on_corrupt_archive(spark, folder):
    runs_df = write_archives(pages(spark, [(1, "http://a.example", LONG_TEXT)]), folder)
    (file,) = Path(folder).rglob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-20] + bytes(20))
    with pytest.raises(Exception, match="decompressing"):
        read_records(runs_df).collect()


def test_merges_two_crawls_in_capture_order_despite_url_skew(spark, folder):
    records = [
        (n, f"https://www.site{n % 7}.example/{n % 5}", "") for n in range(1, 400, 2)
    ]
    records += [(n, "hot.example", "") for n in range(0, 400, 2)]
    crawl_df = pages(spark, records).selectExpr(
        "*", "timestamp_seconds(page_id * 7919 % 97) AS seen"
    )
    first_df, second_df = (
        write_archives(
            crawl_df.filter(predicate), folder, time_column="seen", file_bytes=9000
        )
        for predicate in ("page_id < 200", "page_id >= 200")
    )
    index = (
        build_capture_index(first_df.union(second_df), range_entries=30)
        .toArrow()
        .to_pylist()
    )
    index.sort(key=lambda entry: entry["position"])

    assert len({entry["file"] for entry in index}) > 10
    assert [entry["position"] for entry in index] == list(range(1, 401))
    assert index == sorted(index, key=capture_order)
    assert index[0]["captured_at"] == "1970-01-01T00:00:00Z"
    capture_counts = Counter()
    for entry in index:
        capture_counts[entry["url_key"]] += 1
        assert entry["capture_number"] == capture_counts[entry["url_key"]]


def test_url_key_canonicalizes_to_surt_form(spark):
    expected = {
        "HTTPS://ada@WWW.Shop.example:443/A/b?y=2&x=1#top": "example,shop)/a/b?x=1&y=2",
        "http://shop.example:8080": "example,shop:8080)/",
        "shop.example?": "example,shop)/",
        "": ")/",
    }
    assert (
        dict(
            rows(
                make_df(spark, "url string", zip(expected)).select(
                    "url", url_key("url")
                )
            )
        )
        == expected
    )


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_empty_input_writes_no_archives(spark, folder):
    assert read_records(
        build_capture_index(write_archives(pages(spark, []), folder))
    ).isEmpty()
    assert not list(Path(folder).rglob("*.warc.gz"))
