"""NumPy and Arrow utilities shared by the operators' Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_CACHE_CHUNK_ROWS = 1 << 14


def fingerprint(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of the given ``int64`` columns, returned as ``int64``."""
    hashes = np.full(len(columns[0]), _GAMMA)
    for start in range(0, len(hashes), _CACHE_CHUNK_ROWS):
        state = hashes[start : start + _CACHE_CHUNK_ROWS]
        for column in columns:
            state += column[start : start + _CACHE_CHUNK_ROWS].view(np.uint64)
            state ^= state >> 30
            state *= _FIRST
            state ^= state >> 27
            state *= _SECOND
        state ^= state >> 31
    return hashes.view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of the hashes, packing indices into the low bits for speed."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    presorted = hashes[order]
    return (
        order
        if (presorted[:-1] <= presorted[1:]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index in its segment: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples of Python values to Arrow record batches."""
    for chunk in batched(rows, 10_000):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that each, except possibly the last, has at least ``rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused pool memory to the OS, since Spark's idle workers would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a memory-intensive ``func`` with ``mapInArrow``, releasing memory when each task ends."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(apply_and_release, schema)
