"""Tests for WARC round trips, and for the capture index against an in-memory sort. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from labeltrail.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from labeltrail.llm.warc import (
    DEFAULT_URL,
    DEFAULT_CAPTURE_TIME,
    parse_record,
    read_archives,
    write_archives,
)
from tests.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_write_read_round_trip_preserves_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"
    huge_html = random.Random(0).randbytes(1_500_000).hex()
    cases = [
        (1, large_html, 3),
        (3, large_html, None),
        (3, large_html, None),
        (None, large_html, 3),
        (2, large_html, 3),
        (4, small_html, None),
    ]
    cases += [
        (5, small_html, None),
        (6, None, None),
        (7, "", None),
        (8, warc_like_html, None),
        (9, huge_html, None),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, f"http://a.test/{page_id}", html) for page_id, html, _ in cases],
        PAGES_SCHEMA,
    )
    conflicting_columns = {
        name: lit(1) for name in ("payload", "capture", "content", "original", "copies")
    }
    archives_df = write_archives(
        pages_df.withColumns(conflicting_columns).coalesce(1),
        tmp_path / "with space",
        archive_bytes=1500,
    )
    assert archives_df.count() > 2
    (tmp_path / "with space" / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    records = read_archives(archives_df).collect()
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", b"") if original_id else ("response", payload)
        )
        url = f"http://a.test/{page_id}"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                DEFAULT_CAPTURE_TIME,
                record_type,
                len(payload),
                digest,
                original_id,
                stored_payload,
            )
        )
    assert_same_rows([(*row[:7], row.payload) for row in records], expected)
    for row in records:
        archive_data = (tmp_path / "with space" / Path(row.archive).name).read_bytes()
        record = gzip.decompress(archive_data[row.offset : row.offset + row.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_urls_cannot_inject_headers_and_corruption_is_detected(spark, tmp_path):
    capture_time = datetime(2026, 3, 29, 1, 30, 0, 5)
    pages_df = spark.createDataFrame(
        [(1, "http://a.test/é\r\nWARC-Type: revisit", "abc"), (2, None, "abc")],
        PAGES_SCHEMA,
    )
    archives_df = write_archives(
        pages_df.coalesce(1), tmp_path, captured_at=lit(str(capture_time))
    )
    actual = (
        read_archives(archives_df).select("url", "captured_at", "record_type").collect()
    )
    escaped_url = "http://a.test/%C3%A9%0D%0AWARC-Type:%20revisit"
    assert_same_rows(
        actual,
        [
            (escaped_url, capture_time, "response"),
            (DEFAULT_URL, capture_time, "response"),
        ],
    )
    [archive_path] = tmp_path.iterdir()
    # Deliberately corrupt the archive: first alter a payload, then truncate the file.
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            gzip.decompress(archive_path.read_bytes()).replace(b"\nabc", b"\nabd")
        )
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(archives_df).collect()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(sum(runs, []))


def test_equivalent_urls_normalise_to_same_key(spark):
    expected_keys = {
        "https://www.Blog.Example.org:443/Post/?b=2&utm_source=x&a=1#top": "org,example,blog)/post?a=1&b=2",
        "http://ana@blog.example.org/post?a=1&b=2": "org,example,blog)/post?a=1&b=2",
        "http://example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    assert (
        dict(
            spark.createDataFrame(zip(expected_keys), "url string")
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_index_is_globally_sorted_when_hot_key_spans_shards(spark):
    rng = random.Random(4)
    timestamps = [
        None,
        *(
            datetime(2026, 1, 1, 0, 0, second, microsecond)
            for second in (0, 9)
            for microsecond in (0, 50)
        ),
    ]
    paths = [rng.choice(["hot", "é", rng.randrange(60)]) for _ in range(600)]
    rows = [
        (f"http://a.test/{path}", rng.choice(timestamps), page_id)
        for page_id, path in enumerate(paths)
    ]
    rows += [rows[0], (None, None, None)]
    captures_df = spark.createDataFrame(
        rows, "url string, captured_at timestamp_ntz, page_id long"
    ).repartition(7)
    conflicting_columns = {
        name: lit(name) for name in ("run", "shard", "timestamp", "capture", "url_key")
    }
    index_rows = (
        build_capture_index(captures_df.withColumns(conflicting_columns), shard_rows=50)
        .orderBy("index_position")
        .collect()
    )
    assert [row.index_position for row in index_rows] == list(range(len(rows)))
    assert [row[:3] for row in index_rows] == sorted(
        rows, key=lambda row: (row[0] or "", row[1] or datetime.min, row[2])
    )
    capture_counts = Counter()
    for row in index_rows:
        capture_counts[row.url_key] += 1
        assert (row.capture_number, row.shard) == (capture_counts[row.url_key], "shard")
