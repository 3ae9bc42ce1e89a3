import io
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard

from fechadia.llm.seekable import SeekableReader
from fechadia.llm.warc import read_archive, read_index, resolve_revisits, write_archive
from fechadia.llm.warc_records import parse_pages
from tests.llm.corpus import collect_by_id, frame, generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "http://a.example/5", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (4, None, "é" * 50),
    (6, "http://a.example/6", "x" * 99),
    (7, "http://a.example/7", "x" * 99),
    (8, "", None),
    (9, "http://a.example/ü b\r\nWARC-Type: revisit", ""),
    (10, "http://a.example/10", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (11, "http://a.example/long", generate_text(400_000, 0)),
    *[(100 + n, f"https://b.example/{n}", generate_text(200, n)) for n in range(120)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archive"
    pages_df = with_clashing_columns(frame(spark, PAGES, SCHEMA)).repartition(2)
    warc_date = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    write_archive(pages_df, str(path), warc_date, frame_bytes=8000, bundle_bytes=30_000)
    return path


def test_round_trip_deduplicates_payloads_of_at_least_100_bytes(spark, archive):
    records = collect_by_id(
        resolve_revisits(read_archive(spark, str(archive))), "page_id"
    )
    assert {i: bytes(r.payload).decode() for i, r in records.items()} == {
        page_id: html or "" for page_id, _, html in PAGES
    }
    assert {
        i: r.refers_to for i, r in records.items() if r.record_type == "revisit"
    } == {4: 3, 5: 3}
    assert records[4].url == records[8].url == "about:blank"
    assert records[9].url == "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    assert len({uuid.UUID(record.record_id) for record in records.values()}) == len(
        PAGES
    )


def test_index_locates_records_in_independent_frames(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert (
        len({entry.bundle for entry in index}) > 2
        and max(entry.frame for entry in index) > 2
    )
    for entry in index:
        frame_content = SeekableReader(
            pa.OSFile(f"{archive}/bundles/{entry.bundle}")
        ).frame(entry.frame)
        (record,) = parse_pages(
            frame_content[entry.offset : entry.offset + entry.length]
        )
        assert (record["record_id"], record["page_id"]) == (
            entry.record_id,
            entry.page_id,
        )
        assert record["record_type"] == "response" or record["payload"] == b""


def test_bundle_is_valid_zstandard_with_trailing_seek_table(archive):
    for bundle in (archive / "bundles").iterdir():
        data = bundle.read_bytes()
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(data), read_across_frames=True
        )
        content = reader.read()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert b"WARC-Date: 2024-05-01T12:00:00Z\r\n" in content
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        compressed_size, uncompressed_size = map(
            sum, zip(*struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        )
        assert (magic, uncompressed_size, compressed_size + 17 + 8 * n_frames) == (
            0x8F92EAB1,
            len(content),
            len(data),
        )
        with pytest.raises(ValueError):
            SeekableReader(pa.BufferReader(data[:-1]))


def test_records_are_fetched_by_id(spark, archive):
    filtered_index_df = read_index(spark, str(archive)).filter("page_id IN (10, 150)")
    assert sorted(
        collect_by_id(read_archive(spark, str(archive), filtered_index_df), "page_id")
    ) == [10, 150]


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(page_id, "http://a.example/", "y" * 100) for page_id in (None, 1, 1, 2, 2)]
    write_archive(frame(spark, rows, SCHEMA), f"{tmp_path}/a")
    records = (
        resolve_revisits(read_archive(spark, f"{tmp_path}/a"))
        .orderBy("page_id")
        .collect()
    )
    actual = [
        (record.page_id, record.refers_to, len(record.payload)) for record in records
    ]
    assert actual == [
        (None, 1, 100),
        (1, None, 100),
        (1, None, 100),
        (2, 1, 100),
        (2, 1, 100),
    ]


def test_writes_empty_table_and_rejects_existing_directory(spark, tmp_path):
    write_archive(frame(spark, [], SCHEMA), f"{tmp_path}/a")
    assert resolve_revisits(read_archive(spark, f"{tmp_path}/a")).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(frame(spark, [], SCHEMA), f"{tmp_path}/a")
