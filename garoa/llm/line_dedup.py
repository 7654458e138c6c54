"""Cross-document line deduplication that finds common lines without shuffling any text.

Line hashes are range-partitioned and sorted by hash, document and position. A hot key therefore
spreads over many partitions, each of which is scanned as a stream. The result is one compact keep
bitmap per document.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    dense_rank,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from garoa.llm.arrays import rows_to_batches, batches_to_rows
from garoa.llm.storage import materialise
from garoa.llm.texts import (
    blocks,
    count_code_points,
    select_id_and_text_bytes,
    to_utf8_bytes,
)

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "doc_id": pa.int64(),
        "text_crc": pa.int64(),
        "position": pa.int32(),
    }
)


def encode_bitmap(n_lines: int, dropped: Iterable[int]) -> bytes:
    """Encode alternating kept/dropped run lengths as varints. ``dropped`` must be increasing."""
    runs, run_end = [], 0
    for position in dropped:
        if runs and position == run_end:
            runs[-1] += 1
        else:
            runs += [position - run_end, 1]
        run_end = position + 1
    bitmap = bytearray()
    for length in [*runs, n_lines - run_end]:
        while length > 0x7F:
            bitmap.append(0x80 | length & 0x7F)
            length >>= 7
        bitmap.append(length)
    return bytes(bitmap)


def bitmap_to_ranges(bitmap: bytes) -> list[tuple[int, int]]:
    """Decode a bitmap into half-open ``(start, stop)`` ranges of kept lines."""
    runs, length, shift = [], 0, 0
    for byte in bitmap:
        length |= (byte & 0x7F) << shift
        shift += 7
        if byte <= 0x7F:
            runs.append(length)
            length = shift = 0
    bounds = list(accumulate(runs, initial=0))
    return list(zip(bounds[::2], bounds[1::2]))


def _iter_line_occurrences(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for doc_id, text in batches_to_rows(blocks(batches)):
        text_crc = zlib.crc32(text)
        for position, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key) >= 4 * min_chars or count_code_points(key) >= min_chars:
                yield xxhash.xxh3_128_digest(key), doc_id, text_crc, position


def _scan(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Scan a sorted partition, yielding dropped lines (null key) and unresolved lines (with key).

    A key's occurrences are buffered only until ``min_documents`` documents have been seen. Buffered
    rows for the first and last key stay unresolved, as those keys may span adjacent partitions.
    """
    distinct_rows = (row for row, _ in groupby(batches_to_rows(batches)))
    buffer, doc_ids = [], set()
    for key_index, (_, group) in enumerate(groupby(distinct_rows, itemgetter(0))):
        if key_index == 1:
            yield from buffer
        elif len(doc_ids) >= min_documents:
            yield from ((None, *row[1:]) for row in buffer[int(keep_first) :])
        buffer, doc_ids = [], set()
        for row in group:
            if len(doc_ids) < min_documents:
                buffer.append(row)
                doc_ids.add(row[1])
            else:
                yield None, *row[1:]
    yield from buffer


def _resolve_boundary_lines(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Group unresolved lines by key across partition boundaries and return those to drop."""
    by_key = Window.partitionBy("key")
    return (
        lines.withColumn("document", dense_rank().over(by_key.orderBy("doc_id")))
        .withColumn(
            "turn", row_number().over(by_key.orderBy("doc_id", "text_crc", "position"))
        )
        .withColumn("documents", F.max("document").over(by_key))
        .filter((col("documents") >= min_documents) & (col("turn") > int(keep_first)))
        .select(*lines.columns)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Returns ``doc_id``, ``text_crc``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    The deduplication key is the stripped, lower-cased line, compared by 128-bit hash. A line is
    dropped if its key has at least ``min_chars`` code points and occurs under at least
    ``min_documents`` distinct ids. ``keep_first`` retains the earliest one under the smallest id.

    Null or empty text counts as one empty line. A null id is valid and sorts first. Duplicate rows
    count once and share a bitmap; ``text_crc`` distinguishes different texts with the same id.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")

    def map_partitions(df: DataFrame, func: partial) -> DataFrame:
        schema = from_arrow_schema(_OCCURRENCE_SCHEMA)
        return df.mapInArrow(
            lambda batches: rows_to_batches(func(batches), _OCCURRENCE_SCHEMA), schema
        )

    @arrow_udf("binary")
    def encode_bitmap_udf(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
        )

    texts = select_id_and_text_bytes(docs)
    lines = map_partitions(texts, partial(_iter_line_occurrences, min_chars))
    sorted_lines = lines.repartitionByRange(*lines.columns).sortWithinPartitions(
        *lines.columns
    )
    scanned = materialise(
        map_partitions(sorted_lines, partial(_scan, min_documents, keep_first))
    )
    resolved = _resolve_boundary_lines(
        scanned.filter(isnotnull("key")), min_documents, keep_first
    )
    dropped = scanned.filter(isnull("key")).unionByName(resolved)

    without_newlines = replace(col("text").cast("string"), lit("\n"))
    n_lines = octet_length("text") - octet_length(without_newlines) + 1
    line_counts = texts.select(
        "doc_id", crc32("text").alias("text_crc"), n_lines.alias("n_lines")
    )
    return (
        line_counts.unionByName(dropped, allowMissingColumns=True)
        .groupBy("doc_id", "text_crc")
        .agg(
            F.max("n_lines").cast("long").alias("n_lines"),
            sort_array(collect_list("position")).alias("dropped"),
        )
        .withColumn("n_dropped", size("dropped").cast("long"))
        .withColumn("keep_bitmap", encode_bitmap_udf("n_lines", "dropped"))
        .drop("dropped")
    )


def _filter_lines(text: bytes, bitmap: bytes | None) -> bytes:
    if bitmap is None:
        return text
    lines = text.split(b"\n")
    return b"\n".join(
        line for start, stop in bitmap_to_ranges(bitmap) for line in lines[start:stop]
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text`` and add ``n_lines`` and ``n_dropped`` to ``docs``.

    All rows are preserved. Text that is null or loses all its lines becomes empty. Text modified
    since the bitmaps were built has no match, so it is left unchanged and gets null counts.
    """

    @arrow_udf("binary")
    def filter_lines_udf(texts: pa.Array, keep_bitmaps: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            map(_filter_lines, raw_texts, keep_bitmaps.to_pylist()),
            pa.binary(),
            size=len(texts),
        )

    # Nest the bitmap row under a column that is overwritten below, to avoid name collisions.
    bitmap_row = col("n_lines")
    nested_bitmaps = bitmaps.select(struct("*").alias("n_lines"))
    join_condition = [
        col("doc_id").eqNullSafe(bitmap_row["doc_id"]),
        crc32(to_utf8_bytes()) == bitmap_row["text_crc"],
    ]
    # Mark the UDF nondeterministic so a pushed-down filter on the new text does not run it twice.
    filtered_text = filter_lines_udf.asNondeterministic()(
        to_utf8_bytes(), bitmap_row["keep_bitmap"]
    )
    return (
        docs.drop("n_lines")
        .join(nested_bitmaps, join_condition, "left")
        .withColumn("text", filtered_text.cast("string"))
        .withColumns(
            {"n_dropped": bitmap_row["n_dropped"], "n_lines": bitmap_row["n_lines"]}
        )
    )
