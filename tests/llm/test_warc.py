"""Tests that archives deduplicate payloads, are valid WARC, and round-trip every page."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from pathlib import Path

import pytest

from panelmart.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from panelmart.llm.warc_format import (
    CorruptArchiveError,
    format_record,
    parse_records,
    compute_warc_digest,
)
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING
from panelmart.session import settings
from tests.llm.support import table
from tests.support import collect_sorted_rows

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "<p>hot</p>")
        for page_id in range(40)
    ),
    (
        50,
        "http://example.com/a b\r\nWARC-Type: x",
        "caf\u00e9\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
    ),
    (51, None, None),
    (52, "", ""),
    (53, "http://example.com/long", "x" * 3_000_000),
    (None, "http://example.com/anonymous", "<p>hot</p>"),
    *[(54, "http://example.com/thrice", "thrice")] * 3,
]


def create_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def read_warc_records(archive_dir: Path):
    """Yield the headers and content block of each record. Every record must be a separate gzip member."""
    for path in archive_dir.iterdir():
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            [record] = parse_records(io.BytesIO(decompressor.decompress(remaining)))
            remaining = decompressor.unused_data
            yield record


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_round_trip(spark, tmp_path, broadcast_limit):
    archive_dir = tmp_path / "crawl 100% [a]"
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert write_archives(create_pages_df(spark, PAGES), str(archive_dir)) == len(
            PAGES
        )
        rows = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in rows) == Counter(
        (page[0], page[2] or "") for page in PAGES
    )
    for row in rows:
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(row.payload), digest)
    revisits = Counter(
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    )
    assert revisits == Counter(
        [
            *((page_id, 39) for page_id in [*range(39), None]),
            (51, 52),
            (54, 54),
            (54, 54),
        ]
    )
    assert {row.refers_to for row in rows if row.record_type == "response"} == {None}

    records = list(read_warc_records(archive_dir))
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records)
    assert sum(block.count(b"<p>hot</p>") for _, block in records) == 1
    for headers, block in records:
        assert headers["warc-block-digest"] == compute_warc_digest(block)
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert original["warc-type"] == "response"
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(create_pages_df(spark, rows), str(tmp_path), min_payload_bytes=3)
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path))
        .where("record_type = 'revisit'")
        .select("page_id")
    ) == [(3,)]
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), str(tmp_path))


def test_deduplicates_across_crawls(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(1, "a", "same"), (2, "b", "same")]),
        str(tmp_path / "crawls" / "first"),
    )
    external_response = format_record(
        {"WARC-Type": "response", "WARC-Page-ID": 3, "WARC-Target-URI": "c"}, b"same"
    )
    orphan_revisit = format_record(
        {
            "WARC-Type": "revisit",
            "WARC-Payload-Digest": compute_warc_digest(b"elsewhere"),
        },
        b"",
    )
    (tmp_path / "crawls" / "plain.warc").write_bytes(
        external_response + format_record({"WARC-Type": "request"}, b"GET /")
    )
    (tmp_path / "crawls" / "orphan.warc.gz").write_bytes(gzip.compress(orphan_revisit))
    assert (
        deduplicate_archives(spark, str(tmp_path / "crawls"), str(tmp_path / "merged"))
        == 3
    )
    merged_df = resolve_revisits(read_archives(spark, str(tmp_path / "merged")))
    assert collect_sorted_rows(merged_df.select("page_id", "url", "refers_to")) == [
        (1, "a", 3),
        (2, "b", 3),
        (3, "c", None),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content", [format_record({}, b"0123456789")[:-9], b"WARC/1.1\r\n", b"<html>"]
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(content)))
