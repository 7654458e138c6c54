"""Read WARC archives into a DataFrame, decoding one record at a time."""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from garoa.llm.arrays import batches_to_rows
from garoa.llm.storage import open_stream
from garoa.llm.texts import BLOCK_BYTES
from garoa.llm.warc.frames import (
    DICTIONARY_MAGIC,
    Frame,
    decompress_frame,
    split_frames,
)
from garoa.llm.warc.records import parse_record
from garoa.session import get_shuffle_partitions

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_HEADER_BYTES = 1000


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the URIs of all ``.warc.zst`` files under ``input_dir`` in an ``archive`` column."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(input_dir)
    return files.select(col("_metadata.file_path").alias("archive"))


def _create_dictionary_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = decompress_frame(
            dictionary, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(
    frame: Frame, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> dict:
    try:
        record = parse_record(decompress_frame(frame.data, decompressor, max_bytes))
    except (ValueError, zstandard.ZstdError) as error:
        return {"error": str(error)}
    url = record.headers.get("warc-target-uri")
    return {"record_type": record.headers["warc-type"], "url": url, **record._asdict()}


def _read_records(archive_uri: str, max_bytes: int) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    next_offset = 0
    with open_stream(archive_uri) as stream:
        try:
            for frame in split_frames(stream, max_bytes):
                if frame.magic == DICTIONARY_MAGIC and frame.offset == 0:
                    decompressor = _create_dictionary_decompressor(
                        frame.data, max_bytes
                    )
                elif frame.magic == zstandard.MAGIC_NUMBER:
                    location = {
                        "archive": archive_uri,
                        "offset": frame.offset,
                        "length": frame.length,
                    }
                    yield location | _decode_frame(frame, decompressor, max_bytes)
                next_offset = frame.offset + frame.length
        except (ValueError, zstandard.ZstdError) as error:
            yield {"archive": archive_uri, "offset": next_offset, "error": str(error)}


def read_archives(archives: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read the files listed in the ``archive`` column, returning one row per WARC record.

    Each row contains the frame's ``offset`` and ``length`` and the record's ``record_type``,
    ``url``, ``headers``, ``payload``, ``payload_bytes`` and ``payload_digest`` (see ``Record``).

    Corrupt data never fails the job. A frame that does not decode to one valid record produces a
    row with ``error`` set, and reading continues. Truncated or invalid framing ends the file with
    a final error row. Empty files produce no rows. Null URIs are skipped and duplicates read once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for (archive_uri,) in batches_to_rows(batches):
            for row in _read_records(archive_uri, max_record_bytes):
                buffer.append(row)
                buffered_bytes += _HEADER_BYTES + len(row.get("payload") or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    num_partitions = get_shuffle_partitions(archives.sparkSession)
    repartitioned = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
