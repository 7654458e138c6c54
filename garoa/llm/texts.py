"""Text handling shared by the operators.

Null text is treated as empty. Words are delimited by ASCII whitespace, and only A to Z are
lowercased. This matches ``bytes.split``, ``bytes.strip`` and ``bytes.lower`` on UTF-8, so tasks
operate on bytes and results do not depend on the Unicode version.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from garoa.llm.arrays import (
    slice_by_size,
    fingerprint,
    lengths_to_offsets,
    positions_within_segments,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bytes of text processed at a time. Task memory depends on this rather than on partition size.
BLOCK_BYTES = 4 << 20

_CACHE_CHUNK_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))


def count_code_points(text: bytes) -> int:
    """Return the number of code points in UTF-8 text."""
    return len(text.translate(None, _CONTINUATION_BYTES))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that group whole texts into blocks of about ``block_bytes``."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, block_bytes
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        yield from (batch[block_slice] for block_slice in block_slices(batch[column]))


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased words in order, and each text's word count."""
    chunk_results = [
        _hash_words(texts[chunk]) for chunk in block_slices(texts, _CACHE_CHUNK_BYTES)
    ]
    hashes, word_counts = zip(*chunk_results or [_hash_words(texts)])
    return np.concatenate(hashes), np.concatenate(word_counts)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join([b"", *texts.to_pylist(), b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    in_word = (data > 0x0D) & (data != 0x20) | (data < 0x09)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    int64_windows = np.ndarray(len(data) - 7, "<i8", joined, strides=1)
    hashes = fingerprint(
        int64_windows[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
    )
    hashes += lengths

    # For the few words longer than 8 bytes, add a hash of each additional 8-byte chunk.
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunks)
    offsets = 8 * (positions_within_segments(extra_chunks) + 1)
    mask = _LEADING_BYTE_MASKS.take(lengths[word_indices] - offsets, mode="clip")
    np.add.at(
        hashes,
        word_indices,
        fingerprint(offsets, int64_windows[starts[word_indices] + offsets] & mask),
    )

    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_offsets))
