from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from payroute.llm.capture_index import index_captures, merge_sorted, url_key
from payroute.llm.queries import archive_pages
from payroute.llm.tables import PAGES
from payroute.llm.warc import format_record, read_archives, iter_records, write_archives
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

ROWS = corpus.pages(300)
ROWS += [*ROWS[:40], (None, "http://hot.example/", "é" * 500)]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    pages = corpus.with_conflicting_columns(
        create_small_dataframe(spark, ROWS, PAGES.ddl), "refers_to", "digest"
    )
    output_dir = tmp_path_factory.mktemp("archives") / "crawl ä"
    captured_at = expr(
        "timestamp_micros(1711846800000000 + nullif(page_id % 7, 0) * 500000)"
    )
    return write_archives(pages, str(output_dir), captured_at, archive_bytes=8000)


@hypothesis.settings(max_examples=200, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 9)), max_size=6).map(sorted), max_size=11
    )
)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalises_equivalent_urls():
    equivalent_urls = [
        "http://www.Example.com/A/?b=2&a=1#top",
        "https://me@example.com.:443/a?a=1&b=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"com,example)/a?a=1&b=2"}
    other_urls = [
        "http://m.example.com:8080",
        "http://192.0.2.1/x",
        "http://[::1]/",
        "about:blank",
    ]
    assert list(map(url_key, other_urls)) == [
        "com,example,m:8080)/",
        "192.0.2.1)/x",
        "[::1])/",
        "about:blank",
    ]


def test_payloads_round_trip_through_response_and_revisit_records(manifest):
    records = read_archives(manifest).collect()
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    src_ids = (
        record.refers_to if record.payload is None else record.page_id
        for record in records
    )
    restored = [
        (r.page_id, unquote(r.url), bytes(payloads[src_id]))
        for r, src_id in zip(records, src_ids, strict=True)
    ]
    assert Counter(restored) == Counter(
        (n, url or "about:blank", (html or "").encode()) for n, url, html in ROWS
    )
    assert (
        50 < sum(record.record_type == "revisit" for record in records) < len(payloads)
    )


def test_record_is_readable_by_offset_as_standalone_gzip_member(manifest):
    for record in read_archives(manifest).drop("payload").collect():
        member = Path(unquote(urlsplit(record.archive).path)).read_bytes()[
            record.offset :
        ][: record.length]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Type"], len(fields)) == (
            "WARC/1.1",
            record.record_type,
            len(lines),
        )
        assert (
            block.startswith(b"HTTP/1.1 200")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )


@pytest.mark.parametrize("range_captures", [20, 100_000])
def test_index_matches_global_sort(manifest, range_captures):
    records = read_archives(manifest).drop("payload").toArrow().to_pylist()
    assert len({record["archive"] for record in records}) > 10

    def sort_key(record: dict) -> tuple:
        page_id = -99 if record["page_id"] is None else record["page_id"]
        return (
            url_key(record["url"]),
            record["captured_at"],
            page_id,
            record["archive"],
            record["offset"],
        )

    expected, capture_counts = [], Counter()
    for position, record in enumerate(sorted(records, key=sort_key)):
        key = url_key(record["url"])
        expected.append(
            {
                "position": position,
                "capture_no": capture_counts[key],
                "url_key": key,
                **record,
            }
        )
        capture_counts[key] += 1
    assert capture_counts["example,hot)/"] > 80
    assert (
        index_captures(manifest, range_captures)
        .toArrow()
        .sort_by("position")
        .to_pylist()
        == expected
    )


def test_truncated_or_corrupt_archive_raises(tmp_path):
    record = format_record(1, b"http://a.example/", 0, b"payload", None, None)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    (tmp_path / "changed.warc.gz").write_bytes(
        gzip.compress(record.replace(b"payload", b"payl0ad"))
    )
    for name, message in [
        ("cut", "ends inside the record"),
        ("changed", "does not match its digest"),
    ]:
        with pytest.raises(ValueError, match=message):
            list(iter_records((tmp_path / f"{name}.warc.gz").as_uri()))


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, corpus_dir):
    payloads = {
        page_id: (html or "").encode() for page_id, _, html in corpus.pages(120)
    }
    expected = []
    for page_id, payload in payloads.items():
        max_id = max(other_id for other_id in payloads if payloads[other_id] == payload)
        record = (
            ("revisit", max_id)
            if len(payload) >= 1000 and max_id != page_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), *record))
    assert {(999, "response"), (1000, "revisit")} <= {row[1:3] for row in expected}
    records = archive_pages(spark, corpus_dir).select(
        "page_id", "payload_bytes", "record_type", "refers_to"
    )
    assert_same_rows(records, expected)
