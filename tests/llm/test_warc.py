"""All WARC records in these tests are synthetic, and some are deliberately corrupted."""

import random
import struct

import zstandard

from garoa.llm import sql
from garoa.llm.queries import archive_round_trip
from garoa.llm.warc.reader import list_archives, read_archives
from garoa.llm.warc.writer import write_archives
from tests.llm.support import assert_matches_sql, make_pages_df, generate_text
from tests.support import assert_rows_equal, collect_sorted_tuples

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_archive_round_trip_matches_sql(spark, corpus):
    assert_matches_sql(archive_round_trip(spark, corpus), corpus, sql.ARCHIVED_RECORDS)


def test_writes_one_frame_per_record_with_shared_dictionary(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, f"http://a.example/{n}", f"<p>{generate_text(rng, 3000)}\r\n\r\n")
        for n in range(300)
    ]
    output_dir = tmp_path / "with space"
    archives_df = write_archives(
        make_pages_df(spark, rows), str(output_dir), archive_bytes=100_000
    )
    files = sorted(output_dir.glob("*.warc.zst"))
    assert archives_df.count() == len(files) and any(
        "-001." in file.name for file in files
    )
    records = read_archives(list_archives(spark, str(output_dir))).collect()
    assert {(r.url, r.payload.decode()) for r in records} == {row[1:] for row in rows}

    data = files[0].read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    record = next(r for r in reversed(records) if r.archive.endswith(files[0].name))
    frame = data[record.offset : record.offset + record.length]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        frame, allow_extra_data=False
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        record.payload + b"\r\n\r\n"
    )


def test_reader_reports_corruption_and_continues_when_recoverable(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(RECORD)
    corrupt_frames = {
        "version": compress(RECORD.replace(b"WARC/1.0", b"WARC/9")),
        "content length": compress(RECORD.replace(b"Length: 5", b"Length: 4")),
        "is not that of the block": compress(RECORD + RECORD),
        "missing header warc-date": compress(RECORD.replace(b"WARC-Date", b"Date")),
        "digest": compress(RECORD.replace(b"hello", b"jello")),
        "two line breaks": compress(RECORD[:-2]),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
    }
    raw_dict_compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    )
    files = {
        "faulty": [
            *corrupt_frames.values(),
            make_skippable_frame(0x184D2A50, b"note"),
            valid_frame,
            valid_frame[:-9],
        ],
        "raw": [
            make_skippable_frame(0x184D2A5D, RECORD),
            raw_dict_compressor.compress(RECORD),
            b"junk",
        ],
        "empty": [],
    }
    for name, frames in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(b"".join(frames))
    rows = (
        read_archives(list_archives(spark, str(tmp_path)))
        .orderBy("archive", "offset")
        .collect()
    )
    expected = [
        *corrupt_frames,
        "hello",
        "ends inside",
        "hello",
        "not a Zstandard frame",
    ]
    assert len(rows) == len(expected)
    for row, expected_text in zip(rows, expected):
        assert expected_text in (row.error or row.payload.decode())


def test_round_trip_handles_edge_cases_and_empty_input(spark, tmp_path):
    large_html = "x" * 300_000
    rows = [
        (1, "a\r\nWARC-Type: x", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "b", large_html),
    ]
    records_df = read_archives(
        write_archives(make_pages_df(spark, rows), str(tmp_path / "odd"))
    )
    assert_rows_equal(
        collect_sorted_tuples(records_df, "url", "record_type", "payload_bytes"),
        [("a%0D%0AWARC-Type:%20x", "revisit", 300_000), ("b", "revisit", 300_000)]
        + [("about:invalid", "response", 300_000)] * 2,
    )
    assert read_archives(
        write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    ).isEmpty()
