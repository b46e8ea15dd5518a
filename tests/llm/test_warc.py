"""Test that WARC archives round-trip exactly and corruption loses only the affected records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    generate_words,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import warc, warc_format
from tillwatch.llm.warc_format import Gap, Record

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
FIELDS = {"WARC-Type": "resource", "WARC-Record-ID": "<n:0>", "WARC-Date": "2026"}
LONG_HTML = "<p>é</p>" * 20
PAGES = [
    (5, "http://a.example/", LONG_HTML),
    (3, "http://b.example/ä b\r\nWARC-Type: revisit", LONG_HTML),
    (9, None, LONG_HTML),
    (9, None, LONG_HTML),
    (None, "http://c.example/", LONG_HTML),
    (10, "", "x" * 99),
    (11, "", "x" * 99),
    (12, "", "x" * 100),
    (12, "", "x" * 100),
    (13, "", "x" * 100),
    (14, "http://d.example/", None),
    (15, "http://d.example/", ""),
    (16, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"),
    (17, "http://f.example/" + "long/" * 5000, " ".join(generate_words(1, 900_000))),
]


def encode_record(number: int, compress: bool) -> bytes:
    return warc_format.encode(
        FIELDS | {"WARC-Record-ID": f"<n:{number}>"}, block(number), compress
    )


def block(number: int) -> bytes:
    return " ".join(generate_words(number, 30)).encode()


def scan_records(data: bytes, most_bytes: int = 1 << 20) -> list[Record | Gap]:
    return list(warc_format.scan(pa.BufferReader(data), most_bytes))


def summarize_scan(data: bytes, **options) -> list:
    return [
        entry.reason if isinstance(entry, Gap) else entry.block
        for entry in scan_records(data, **options)
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_page_payloads(spark, tmp_path, either_size, compress):
    archive_dir = str(tmp_path / "two words %41")
    pages_df = with_conflicting_columns(table(spark, PAGES, PAGE_SCHEMA))
    assert warc.write_archives(pages_df, archive_dir, NOON, compress=compress) == len(
        PAGES
    )

    captures_df = warc.resolve_captures(warc.read_archives(spark, archive_dir))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert row_multiset(captures_df, *columns) == Counter(
        brute_force.expected_archive_rows(PAGES)
    )
    assert row_multiset(captures_df, "page_id", "payload") == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    urls = dict(row_multiset(captures_df, "page_id", "url").keys())
    assert urls[3] == "http://b.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    assert urls[9] == "about:blank"


def test_empty_input_round_trips_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert warc.write_archives(pages_df, archive_dir, NOON) == 0
    assert warc.resolve_captures(warc.read_archives(spark, archive_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, NOON)


def test_salvage_logs_gap_and_returns_null_payload_for_orphaned_revisit(
    spark, tmp_path
):
    pages_df = table(
        spark, [(1, "u", LONG_HTML), (2, "u", LONG_HTML), (3, "u", "fine")], PAGE_SCHEMA
    )
    warc.write_archives(
        pages_df.coalesce(1).sortWithinPartitions("page_id"), f"{tmp_path}/in", NOON
    )
    (archive,) = (tmp_path / "in").glob("*.warc.gz")
    data = archive.read_bytes()
    # Deliberately corrupted for the test.
    archive.write_bytes(data[:40] + bytes(20) + data[60:])
    (tmp_path / "in" / "empty.warc").touch()

    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert row_multiset(gaps_df, "start", "end") == Counter(
        [(0, scan_records(data)[0].end)]
    )
    assert row_multiset(
        warc.resolve_captures(records_df), "page_id", "payload"
    ) == Counter([(2, None), (3, b"fine")])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.booleans(), st.integers(0, 3000), st.integers(0, 600), st.binary(max_size=40))
def test_intact_records_are_recovered_after_arbitrary_corruption(
    compress, offset, removed_count, inserted_bytes
):
    records = [encode_record(number, compress) for number in range(8)]
    original = b"".join(records)
    offset = min(offset, len(original))
    corrupted = original[:offset] + inserted_bytes + original[offset + removed_count :]
    entries = scan_records(corrupted)

    byte_ranges = pairwise(accumulate(map(len, records), initial=0))
    intact_blocks = {
        block(n)
        for n, (start, end) in enumerate(byte_ranges)
        if end <= offset or start >= offset + removed_count
    }
    recovered_blocks = {entry.block for entry in entries if isinstance(entry, Record)}
    assert intact_blocks <= recovered_blocks <= set(map(block, range(8)))
    assert [0, *(e.end for e in entries)] == [
        *(e.start for e in entries),
        len(corrupted),
    ]


# Each record is deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise \x1f\x8b\x08 WARC/1.0\r\n noise" * 900, "no_version_line"),
        (encode_record(1, False).replace(b"WARC-Date", b"WARC Date"), "bad_header"),
        (encode_record(1, False).replace(b"Length: ", b"Length: -"), "bad_header"),
        (encode_record(1, False)[:25], "bad_header"),
        (encode_record(1, False).replace(block(1), block(1).upper()), "wrong_digest"),
        (encode_record(1, False).replace(block(1), block(1)[:-1]), "wrong_length"),
        (encode_record(1, False).replace(b"Length: ", b"Length: 99999"), "truncated"),
        (encode_record(1, True)[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"sound member, but no record"), "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_validation_failure_reports_gap_reason(damaged, reason):
    assert summarize_scan(
        encode_record(0, True) + damaged + encode_record(2, False)
    ) == [block(0), reason, block(2)]


@pytest.mark.parametrize(
    "page_bytes", [37, len(encode_record(0, False)), warc_format.PAGE_BYTES]
)
def test_multi_record_gzip_member_is_read_across_buffer_pages(monkeypatch, page_bytes):
    monkeypatch.setattr(warc_format, "PAGE_BYTES", page_bytes)
    member = gzip.compress(encode_record(0, False) + b"stray" + encode_record(1, False))
    data = (
        member + gzip.compress(b"") + encode_record(0, True) + encode_record(2, False)
    )
    assert summarize_scan(data) == [
        block(0),
        "no_version_line",
        block(1),
        block(0),
        block(2),
    ]
    assert [entry[:2] for entry in scan_records(data)[:3]] == [(0, len(member))] * 3


def test_size_limit_applies_to_records_not_gzip_members():
    oversized_record = warc_format.encode(FIELDS, bytes(601), False)
    member = gzip.compress(
        encode_record(0, False) + oversized_record + encode_record(1, False)
    )
    assert summarize_scan(member, most_bytes=600) == [block(0), "too_large", block(1)]


def test_single_member_archive_is_streamed(monkeypatch):
    monkeypatch.setattr(warc_format, "PAGE_BYTES", 1 << 20)
    content = warc_format.encode(FIELDS, bytes(100_000), False) * 400
    file = pa.BufferReader(gzip.compress(content, compresslevel=1))
    tracemalloc.start()
    sizes = Counter(len(entry.block) for entry in warc_format.scan(file, 1 << 20))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == {100_000: 400}
    assert peak_bytes < len(content) / 4


@pytest.mark.parametrize("page_bytes", [500, warc_format.PAGE_BYTES])
def test_truncated_member_yields_earlier_records(monkeypatch, page_bytes):
    monkeypatch.setattr(warc_format, "PAGE_BYTES", page_bytes)
    member = gzip.compress(
        b"".join(encode_record(number, False) for number in range(12))
    )
    # Deliberately truncated for the test.
    for length in range(3, len(member), 7):
        records_started = (
            zlib.decompressobj(31).decompress(member[:length]).count(b"WARC/1.1\r\n")
        )
        assert summarize_scan(member[:length]) == [
            *map(block, range(records_started - 1)),
            "truncated",
        ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("damage", ["cut", "overwritten", "checksum"])
def test_corrupt_member_yields_earlier_records_without_duplicates(
    monkeypatch, level, damage
):
    monkeypatch.setattr(warc_format, "PAGE_BYTES", 50_000)
    member = gzip.compress(
        b"".join(encode_record(number, False) for number in range(600)), level
    )
    midpoint = len(member) // 2
    # Deliberately corrupted for the test.
    corrupted = {
        "cut": member[:midpoint],
        "overwritten": member[:midpoint] + b"\xff" * 50 + member[midpoint + 50 :],
        "checksum": member[:-8] + bytes(8),
    }[damage]
    data = b"stray" + corrupted + encode_record(600, True)
    entries = scan_records(data)

    number_by_block = {block(number): number for number in range(601)}
    recovered = [
        number_by_block[entry.block] for entry in entries if isinstance(entry, Record)
    ]
    assert recovered == sorted(set(recovered)) and {*range(250), 600} <= set(recovered)
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]


def test_corrupt_member_drops_records_without_verifiable_digest():
    content = b"".join(encode_record(number, False) for number in range(600))
    # Deliberately corrupted for the test.
    member = gzip.compress(content.replace(b"sha256:", b"unknown:"))[:-8] + bytes(8)
    assert summarize_scan(member) == ["bad_gzip"]


def test_reads_legacy_records_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    (record,) = scan_records(
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <n:1>\r\nWARC-Date: 2009\r\n"
        b"Note: two\r\n\tlines\r\nWARC-Block-Digest: sha1:" + digest + b"\r\n"
        b"Content-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    assert (record.fields["note"], record.payload) == ("two lines", b"body")
