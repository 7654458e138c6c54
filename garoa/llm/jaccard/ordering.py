"""Sort shingle sets in a global order, rarest first, and drop shingles that cannot overlap.

Shingles that occur in exactly the same sets always match together, so they are merged into one
*atom* weighted by its shingle count. A passage shared by two documents becomes a single element,
regardless of length. The high bits of an atom ID encode its document frequency, so sorting by ID
puts rare atoms first. An atom's *home* is the minimum ID of the sets containing it and serves as a
partition key: atoms from the same near-duplicate cluster usually share a home.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit

from garoa.llm.arrays import (
    fingerprint,
    lengths_to_offsets,
    positions_within_segments,
    coalesce_batches,
    find_run_starts,
)
from garoa.llm.packets import PACKETS, ShardRouter, shard_count, assign_shards
from garoa.llm.texts import blocks, fingerprint_words

Batches = Iterator[pa.RecordBatch]

_MAX_HOT_SHINGLES = 1 << 18
_BLOCK_FREQUENCY_THRESHOLD = 3

# Atom ID of a set's header row, which sorts before every atom. The row stores the set size in the
# weight field and the number of copies in the home field.
_HEADER = 0


def _is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    repeated = np.zeros(len(sorted_values), bool)
    repeated[1:] = equal = sorted_values[1:] == sorted_values[:-1]
    repeated[:-1] |= equal
    return repeated


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted shingle hashes, deduplicated per text, and the text index of each hash."""
    words, word_counts = fingerprint_words(texts)
    text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
    # Zero padding after each text keeps shingles within one text and completes a short text's shingle.
    positions = np.arange(len(words)) + (width - 1) * text_idx
    padded = np.zeros(len(words) + (width - 1) * len(word_counts), np.int64)
    padded[positions] = words
    n_windows = len(padded) - width + 1
    hashes = fingerprint(*(padded[shift : shift + n_windows] for shift in range(width)))
    is_start = (
        positions_within_segments(word_counts)
        <= np.maximum(word_counts - width, 0)[text_idx]
    )
    shingles = hashes[positions[is_start]]
    text_idx = text_idx[is_start]

    sort_idx = np.argsort(shingles)
    shingles = shingles[sort_idx]
    text_idx = text_idx[sort_idx]
    tied = np.flatnonzero(_is_repeated(shingles))
    text_idx[tied] = text_idx[tied[np.lexsort((text_idx[tied], shingles[tied]))]]
    distinct = find_run_starts(shingles, text_idx)
    return shingles[distinct], text_idx[distinct]


def compute_set_stats(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its shingle set ``size`` and the ``common`` shingle counts.

    Each shingle that is frequent within a block is reported once, on the first text containing it.
    """

    def compute_block_stats(batches: Batches) -> Batches:
        for block in blocks(batches):
            shingles, text_idx = build_shingle_sets(block["text"], width)
            starts = find_run_starts(shingles)
            doc_freqs = np.diff(starts, append=len(shingles))
            common = np.flatnonzero(doc_freqs >= _BLOCK_FREQUENCY_THRESHOLD)
            common = common[np.argsort(text_idx[starts[common]])]
            shingle_counts = pa.StructArray.from_arrays(
                [shingles[starts[common]], doc_freqs[common]], ["shingle", "holders"]
            )
            common_per_text = np.bincount(
                text_idx[starts[common]], minlength=len(block)
            )
            yield (
                block.drop_columns("text")
                .append_column(
                    "size", pa.array(np.bincount(text_idx, minlength=len(block)))
                )
                .append_column(
                    "common", _to_list_array(common_per_text, shingle_counts)
                )
            )

    stats_schema = "size long, common array<struct<shingle long, holders long>>"
    return texts.mapInArrow(
        compute_block_stats, f"{texts.drop('text').schema.toDDL()}, {stats_schema}"
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _broadcast_hot_shingles(sets: DataFrame, hot_threshold: int) -> Broadcast:
    """Broadcast a size-capped table of the most frequent shingles, with their frequency and home.

    The frequencies may be undercounts. This is safe because any ordering is valid as long as all
    sets use the same one. Frequent shingles missing from the table are handled as regular shingles.
    """
    hot_shingles = (
        sets.select("set_id", inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("set_id").alias("home"))
        .filter(col("holders") >= hot_threshold)
        .orderBy(desc("holders"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return sets.sparkSession.sparkContext.broadcast(
        hot_shingles.toArrow().to_pandas().set_index("shingle")
    )


def _build_atoms(
    shingles: np.ndarray, set_ids: np.ndarray, hot_shingles: pd.DataFrame
) -> np.ndarray:
    """Build (set, atom, home, weight) rows for a shard's shingles that occur in multiple sets."""
    sort_idx = np.argsort(shingles)
    shingles = shingles[sort_idx]
    is_shared = _is_repeated(shingles) | (hot_shingles.index.get_indexer(shingles) >= 0)
    shingles = shingles[is_shared]
    set_ids = set_ids[sort_idx[is_shared]]

    starts = find_run_starts(shingles)
    run_lengths = np.diff(starts, append=len(shingles))
    doc_freqs = run_lengths.copy()
    signatures = np.add.reduceat(fingerprint(set_ids), starts)
    homes = np.minimum.reduceat(set_ids, starts)

    # A shard sees only some of the sets containing a hot shingle, so hot shingles are never merged.
    hot_idx = hot_shingles.index.get_indexer(shingles[starts])
    is_hot = hot_idx >= 0
    signatures[is_hot] = shingles[starts[is_hot]]
    doc_freqs[is_hot] = hot_shingles["holders"].to_numpy()[hot_idx[is_hot]]
    homes[is_hot] = hot_shingles["home"].to_numpy()[hot_idx[is_hot]]

    atom_ids = (3 * np.log2(doc_freqs)).astype(np.int64) << 56 | signatures & (
        1 << 56
    ) - 1
    weights = np.ones_like(set_ids)
    return _sum_atom_weights(
        np.stack(
            [
                set_ids,
                np.repeat(atom_ids, run_lengths),
                np.repeat(homes, run_lengths),
                weights,
            ]
        )
    )


def _sum_atom_weights(rows: np.ndarray) -> np.ndarray:
    """Sort rows by (set, atom) and sum the weights for each key."""
    rows = rows.take(np.argsort(rows[1]), axis=1)
    rows = rows.take(np.argsort(rows[0], kind="stable"), axis=1)
    starts = find_run_starts(rows[0], rows[1])
    return np.vstack([rows[:3].take(starts, axis=1), np.add.reduceat(rows[3], starts)])


def _select_candidates(rows: np.ndarray, min_percent: int) -> pa.RecordBatch:
    """Return one row per set in a shard with enough shared shingles to reach the threshold."""
    set_ids, atoms, homes, weights = _sum_atom_weights(rows)
    is_atom = atoms != _HEADER
    headers = np.flatnonzero(~is_atom)
    set_idx = np.cumsum(~is_atom) - 1
    sizes = weights[headers]
    cum_weights = lengths_to_offsets(weights * is_atom)
    suffix_weights = (
        cum_weights[np.append(headers[1:], len(atoms))][set_idx] - cum_weights[:-1]
    )

    # Prefix filter: a similar pair must overlap by ``min_percent`` of each set, and all of that
    # overlap lies at or after the first common atom.
    in_prefix = 100 * suffix_weights >= min_percent * sizes[set_idx]
    is_candidate = in_prefix[headers]

    def collect_per_set(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return _to_list_array(
            np.bincount(set_idx[mask], minlength=len(sizes))[is_candidate], values[mask]
        )

    return pa.record_batch(
        {
            "set_id": set_ids[headers[is_candidate]],
            "size": sizes[is_candidate],
            "copies": homes[headers[is_candidate]],
            "atoms": collect_per_set(atoms, is_atom & is_candidate[set_idx]),
            "weights": collect_per_set(weights, is_atom & is_candidate[set_idx]),
            "homes": collect_per_set(homes, is_atom & in_prefix),
        }
    )


def build_ordered_sets(
    texts: DataFrame, sets: DataFrame, width: int, min_percent: int, hot_threshold: int
) -> DataFrame:
    """Return candidate sets with ``set_id``, ``size``, ``copies``, ``atoms`` and ``weights``.

    ``homes`` lists the home of each prefix atom, i.e. each atom that could be a similar pair's first
    match. Postings are sharded by shingle, or by set ID for hot shingles to avoid skew.
    """
    (total_shingles,) = sets.agg(F.sum("size")).first()
    n_shards = shard_count(texts.sparkSession, total_shingles or 0)
    router = ShardRouter.to(n_shards)
    hot_shingles = _broadcast_hot_shingles(sets, hot_threshold)

    def route_by_set(rows: np.ndarray) -> pa.RecordBatch:
        return router.send(assign_shards(fingerprint(rows[0]), n_shards), *rows)

    def emit_postings(batches: Batches) -> Batches:
        for block in blocks(batches):
            shingles, text_idx = build_shingle_sets(block["text"], width)
            set_ids = block["set_id"].to_numpy()[text_idx]
            shard_ids = assign_shards(shingles, n_shards)
            is_hot = hot_shingles.value.index.get_indexer(shingles) >= 0
            shard_ids[is_hot] = assign_shards(fingerprint(set_ids[is_hot]), n_shards)
            yield router.send(shard_ids, shingles, set_ids)

    def emit_headers(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, rows=500_000):
            yield route_by_set(
                np.stack([column.to_numpy() for column in batch.columns])
            )

    postings = texts.select("set_id", "text").mapInArrow(emit_postings, PACKETS)
    atoms = router.gather(
        postings,
        lambda _, rows: route_by_set(_build_atoms(*rows, hot_shingles.value)),
        PACKETS,
    )
    headers = sets.filter(col("size") > 0).select(
        "set_id", lit(_HEADER), "copies", "size"
    )
    array_schema = "atoms array<long>, weights array<long>, homes array<long>"
    return router.gather(
        atoms.union(headers.mapInArrow(emit_headers, PACKETS)),
        lambda _, rows: _select_candidates(rows, min_percent),
        f"set_id long, size long, copies long, {array_schema}",
    )
