"""Write pages to WARC archives, deduplicating large payloads with revisit records."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from garoa.llm.arrays import batches_to_rows
from garoa.llm.storage import materialise, publishing
from garoa.llm.texts import blocks, to_utf8_bytes
from garoa.llm.warc.frames import build_dictionary_frame
from garoa.llm.warc.records import format_record, format_sha1_digest
from garoa.operators.groups import null_safe_join
from garoa.sources.location import Location

# Custom headers for a record's page ID and the ID of the original page that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's payload, or for a revisit an empty one and the ``original`` page ID."""
    payloads = pages.select(
        col("page_id").cast("long"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumns(
        {"size": octet_length("payload"), "content": unhex(sha2("payload", 256))}
    )

    candidates = materialise(
        payloads.filter(col("size") >= min_bytes).select("page_id", "content")
    )
    hash_groups = candidates.groupBy("content").agg(F.max("page_id"), count("*"))
    originals = materialise(
        hash_groups.toDF("content", "original", "n").filter("n > 1").drop("n")
    )
    revisits = candidates.join(originals, "content").filter(
        ~equal_null("page_id", "original")
    )
    revisits = materialise(revisits.distinct())

    # Include page_id in the join key to avoid skew from very common payloads.
    joined = null_safe_join(payloads, revisits, ["page_id", "content"], "left")
    stored_payload = when(isnull("original"), col("payload")).otherwise(lit(b""))
    return joined.select(
        "page_id",
        "url",
        "size",
        F.sha1("payload"),
        "original",
        stored_payload.alias("payload"),
    )


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: bytes,
    payload_size: int,
    sha1: str,
    original_page_id: int | None,
    body: bytes,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{record_page_id}/{sha1}').urn}>"

    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url.decode(errors="replace")
    )
    headers = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri or "about:invalid",
        "WARC-Payload-Digest": format_sha1_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID] = page_id
    if original_page_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original_page_id)
        headers[REFERS_TO_PAGE_ID] = original_page_id
    return format_record(headers, _HTTP_HEAD.format(payload_size).encode() + body)


def _write_archive(uri: str, records: Iterator[bytes], archive_bytes: int) -> None:
    """Train a dictionary on the first records, then write until ``archive_bytes`` is reached."""
    samples, sample_bytes = [], 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        # Too few samples to train on. The format allows an archive without a dictionary.
        dictionary = None
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    with publishing(uri) as stream:
        bytes_written = (
            stream.write(build_dictionary_frame(dictionary.as_bytes()))
            if dictionary
            else 0
        )
        bytes_written += sum(stream.write(compress(record)) for record in samples)
        while bytes_written < archive_bytes and (record := next(records, None)):
            bytes_written += stream.write(compress(record))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row and return the file URIs in an ``archive`` column.

    ``output_dir`` must be a new directory on shared storage. The payload is the page's HTML in
    UTF-8, or empty if null. Among identical payloads of at least ``min_revisit_bytes``, the page
    with the highest ID is written as a response and the others as revisits. Duplicate rows produce
    duplicate records. A page with a null ID has no ``PAGE_ID`` header and is never the original of
    a revisit. A missing URL is written as ``about:invalid``.
    """
    location = Location(pages.sparkSession, output_dir)
    if location.exists():
        raise FileExistsError(f"Archives need a new folder: {output_dir}")
    prefix = location.uri
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(warc_date, *row)
            for row in batches_to_rows(blocks(batches, "payload"))
        )
        for file_index, first_record in enumerate(records):
            uri = f"{prefix}/pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.zst"
            _write_archive(uri, chain([first_record], records), archive_bytes)
            yield pa.record_batch({"archive": [uri]})

    # Sort so that task retries are idempotent: they overwrite their files with identical ones.
    sorted_pages = _with_revisit_originals(
        pages, min_revisit_bytes
    ).sortWithinPartitions("page_id", "url")
    return materialise(sorted_pages.mapInArrow(write_partition, "archive string"))
