"""Shuffle integer rows as compressed packets.

An n-gram holds a few bytes of data but takes about thirty as a Spark row. To reduce this overhead,
each task packs its rows for a shard into a single binary value, which Spark shuffles and groups.
The shard count scales with the data so that each shard fits in a task's memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from garoa.llm.arrays import (
    Batches,
    map_batches,
    lengths_to_offsets,
    release_memory,
    batches_to_rows,
    find_run_starts,
)
from garoa.llm.texts import blocks
from garoa.session import get_shuffle_partitions

PACKETS = "shard long, rows long, packet binary"
ROWS_PER_SHARD = 1_250_000
# Maximum number of packets that one block of rows is split into.
FAN_OUT = 4096

_ROWS_PER_PORTION = 400_000
_SCHEMA = pa.schema({"shard": pa.int64(), "rows": pa.int64(), "packet": pa.binary()})

# Sentinel that replaces values needing more than three bytes, which are stored separately.
_OUTLIER = (1 << 24) - 1

# Maps a shard id and chunks of its rows to new packets.
ShardProcessor = Callable[[int, Iterator[np.ndarray]], Batches]


def shard_count(spark: SparkSession, rows: int) -> int:
    """Return the number of shards needed for ``rows`` rows, at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-rows // ROWS_PER_SHARD))


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, keeping the deltas between sorted hashes small."""
    return (((hashes.view(np.uint64) >> 32) * n_shards) >> 32).view(np.int64)


def _pack(columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor) -> bytes:
    """Pack columns using delta encoding if non-decreasing, or frame-of-reference encoding if not.

    The encoded values are split into byte planes before compression. Rare large outliers are stored
    separately so that they do not increase the byte width of the whole column.
    """
    n_rows = len(columns[0])
    header = [len(columns), n_rows]
    outlier_bytes = []
    body = []
    stream = compressor.compressobj()
    for column in columns:
        base = column.min()
        values = column - base
        is_sorted = column[0] == base and bool((column[1:] >= column[:-1]).all())
        if is_sorted:
            values[1:] = column[1:] - column[:-1]
        large_idx = np.flatnonzero(values.view(np.uint64) >= _OUTLIER)
        outlier_idx = large_idx if len(large_idx) < n_rows // 4 else large_idx[:0]
        outlier_bytes.append(values[outlier_idx].tobytes())
        values[outlier_idx] = _OUTLIER
        width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
        header += [base, is_sorted, width, len(outlier_idx)]
        for plane in values.view(np.uint8).reshape(n_rows, 8).T[:width].copy():
            body += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join(
        [np.array(header, np.int64).tobytes(), *outlier_bytes, *body, stream.flush()]
    )


def _packet_row_count(packet: bytes) -> int:
    """Read the row count from a packet's header."""
    return int(np.frombuffer(packet, np.int64, 2)[1])


def _unpack_into(
    columns: np.ndarray, packet: bytes, zstd: zstandard.ZstdDecompressor
) -> None:
    int64_view = np.frombuffer(packet, np.int64, len(packet) // 8)
    offset = 2 + 4 * len(columns)
    layouts = int64_view[2:offset].reshape(-1, 4)
    body = zstd.decompressobj().decompress(packet[8 * (offset + layouts[:, 3].sum()) :])
    planes = iter(np.frombuffer(body, np.uint8).reshape(-1, columns.shape[1]))
    for values, (base, is_sorted, width, n_outliers) in zip(columns, layouts.tolist()):
        for byte in range(width):
            values.view(np.uint8)[byte::8] = next(planes)
        if n_outliers:
            values[values == _OUTLIER] = int64_view[offset : offset + n_outliers]
            offset += n_outliers
        if is_sorted:
            np.cumsum(values, out=values)
        values += base


def unpack(packets: Sequence[bytes]) -> np.ndarray:
    """Decode one or more packets into an array of shape ``(n_columns, n_rows)``."""
    n_columns = int(np.frombuffer(packets[0], np.int64, 1)[0])
    offsets = lengths_to_offsets(
        [_packet_row_count(packet) for packet in packets]
    ).tolist()
    columns = np.zeros((n_columns, offsets[-1]), np.int64)
    decompressor = zstandard.ZstdDecompressor()
    for packet, (start, stop) in zip(packets, pairwise(offsets)):
        _unpack_into(columns[:, start:stop], packet, decompressor)
    return columns


def unpack_in_chunks(packets: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Unpack a stream of packets in chunks large enough to process efficiently."""
    buffer, n_rows = [], 0
    for packet in packets:
        buffer.append(packet)
        n_rows += _packet_row_count(packet)
        if n_rows >= _ROWS_PER_PORTION:
            yield unpack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield unpack(buffer)


def pack_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack the rows of ``int64`` ``columns`` into one packet per target shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, columns = shard_ids[order], [column[order] for column in columns]
    starts = find_run_starts(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        _pack([column[start:stop] for column in columns], compressor)
        for start, stop in pairwise([*starts.tolist(), len(shard_ids)])
    ]
    row_counts = np.diff(starts, append=len(shard_ids))
    return pa.record_batch([shard_ids[starts], row_counts, packets], schema=_SCHEMA)


def _pack_by_shard_range(
    span: int, targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack rows by range of ``span`` shards, appending a target shard column if hops remain."""
    return (
        pack_by_shard(targets, *columns)
        if span == 1
        else pack_by_shard(targets // span, *columns, targets)
    )


def _map_shard_chunks(packets: DataFrame, step: ShardProcessor) -> DataFrame:
    def process_shards(batches: Batches) -> Batches:
        for shard_id, group in groupby(
            batches_to_rows(blocks(batches, "packet")), itemgetter(0)
        ):
            yield from step(shard_id, unpack_in_chunks(packet for *_, packet in group))

    # Unlike repartition, the rebalance hint splits a skewed shard across multiple tasks.
    rebalanced = packets.hint("rebalance", "shard").sortWithinPartitions("shard")
    return map_batches(rebalanced, process_shards, PACKETS)


def _make_relay_processor(span: int) -> ShardProcessor:
    return lambda _, chunks: (
        _pack_by_shard_range(span, chunk[-1], chunk[:-1]) for chunk in chunks
    )


class ShardRouter(NamedTuple):
    """Routes rows to one of ``shards`` shards through one or more shuffles.

    The shard count grows with the data while the block size is fixed, so direct routing would
    shrink packets to single rows. Above ``FAN_OUT`` shards, rows are first shuffled to a shard
    range, merged with rows from other blocks and then repartitioned. ``spans`` holds the range size
    at each hop, ending with 1.
    """

    shards: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, n_shards: int) -> Self:
        """Create a router with the fewest possible hops and the same fan-out at each hop."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_shards)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= n_shards)
        return cls(
            n_shards, tuple(fan_out**hops_left for hops_left in reversed(range(hops)))
        )

    def send(
        self, targets: np.ndarray, *columns: np.ndarray, lane: int = 0
    ) -> pa.RecordBatch:
        """Pack the rows of ``int64`` ``columns`` for the first hop towards their ``targets``.

        Each ``lane`` uses separate ranges and shard ids, so lanes may have different columns.
        """
        span = self.spans[0]
        lane_stride = self.shards + -self.shards % span
        return _pack_by_shard_range(span, targets + lane * lane_stride, columns)

    def gather(
        self,
        packets: DataFrame,
        reduce: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group rows by shard and call ``reduce`` with each shard's id and columns."""

        def reduce_shard(group: pa.Table) -> pa.Table:
            reduced = reduce(
                group["shard"][0].as_py(), unpack(group["packet"].to_pylist())
            )
            release_memory()
            return pa.Table.from_batches([reduced])

        return (
            self._relayed(packets).groupBy("shard").applyInArrow(reduce_shard, schema)
        )

    def stream(self, packets: DataFrame, step: ShardProcessor) -> DataFrame:
        """Map each shard to new packets with ``step``. Large shards may be split across tasks."""
        return _map_shard_chunks(self._relayed(packets), step)

    def _relayed(self, packets: DataFrame) -> DataFrame:
        for span in self.spans[1:]:
            packets = _map_shard_chunks(packets, _make_relay_processor(span))
        return packets


def unpack_to_dataframe(packets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpack packets into a DataFrame with the given column names."""

    def unpack_batches(batches: Batches) -> Batches:
        for columns in unpack_in_chunks(
            packet for *_, packet in batches_to_rows(batches)
        ):
            yield pa.record_batch(list(columns), names=names)

    return map_batches(
        packets, unpack_batches, ", ".join(f"{name} long" for name in names)
    )
