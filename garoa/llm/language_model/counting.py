"""Count the words and n-grams in a corpus and attach context totals to each n-gram.

N-grams are sharded by context, so one task sees all continuations of a context. Contexts made up
entirely of very frequent words can cause skew, so their shard key is salted with the predicted word
and their totals are attached by a join.

A *node* is a row containing ``w0`` (the code of the predicted word), ``w1`` (the code of the
preceding word) and so on, followed by ``COUNT_COLUMNS``. An n-gram's counts may be split across
multiple nodes and must be summed.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from garoa.llm.arrays import (
    Batches,
    fingerprint,
    map_batches,
    argsort_hashes,
    find_run_starts,
)
from garoa.llm.language_model.model import Model
from garoa.llm.language_model.tokens import (
    FIRST_RARE_CODE,
    encode_tokens,
    build_ngram_paths,
    build_rank_index,
    tokenise,
)
from garoa.llm.language_model.trie import NOT_FOUND
from garoa.llm.packets import (
    PACKETS,
    ShardRouter,
    unpack_to_dataframe,
    pack_by_shard,
    shard_count,
    assign_shards,
)
from garoa.llm.texts import blocks

# ``kept`` is the sum of the discounted counts of an n-gram's continuations. ``word_count`` is the
# count of the predicted word, set only if that word is not in the codebook.
COUNT_COLUMNS = ["count", "kept", "context_count", "context_kept", "word_count"]

# Output partitions for nodes: complete nodes, nodes deferred until a join, and partial or complete
# context totals.
SETTLED, _WAITING, _TOTALS = range(3)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``word`` fingerprint and ``count`` of each distinct token."""

    def count_block_words(batches: Batches) -> Batches:
        for block in blocks(batches):
            words, counts = np.unique(tokenise(block["text"])[0], return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = map_batches(texts, count_block_words, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def group_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal columns of ``paths``, and each group's start offset."""
    hashes = fingerprint(*paths)
    sort_idx = argsort_hashes(hashes)
    return sort_idx, find_run_starts(hashes[sort_idx])


def _count_distinct_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct paths and their counts, excluding paths truncated by the start of a text."""
    sort_idx, starts = group_paths(paths)
    first_idx = sort_idx[starts]
    is_complete = (paths[-1] != NOT_FOUND)[first_idx]
    return (
        paths.take(first_idx[is_complete], axis=1),
        np.diff(starts, append=len(sort_idx))[is_complete],
    )


def _build_nodes(order: int, paths: np.ndarray, **counts: np.ndarray) -> np.ndarray:
    nodes = np.zeros((order + len(COUNT_COLUMNS), paths.shape[1]), np.int64)
    nodes[: len(paths)], nodes[len(paths) : order] = paths, NOT_FOUND
    for name, values in counts.items():
        nodes[order + COUNT_COLUMNS.index(name)] = values
    return nodes


def _count_shard_ngrams(
    rows: np.ndarray, order: int, n_hot_words: int
) -> pa.RecordBatch:
    """Build nodes for a shard's repeated n-grams and their contexts, one packet per node partition."""
    by_ngram, starts = group_paths(rows[1:])
    paths = rows[1:].take(by_ngram[starts], axis=1)
    count = np.add.reduceat(rows[0][by_ngram], starts)
    by_context, starts = group_paths(paths[1:])
    count = count[by_context]
    is_bigram = len(paths) == 2
    total = np.add.reduceat(count, starts)
    discounted = total - np.diff(starts, append=len(count))
    is_hot = (paths[1:] < n_hot_words).all(axis=0)[by_context[starts]]

    repeated = np.flatnonzero(count > 1)
    context_idx = np.searchsorted(starts, repeated, side="right") - 1
    ngram_nodes = _build_nodes(
        order,
        paths.take(by_context[repeated], axis=1),
        count=count[repeated],
        context_count=total[context_idx],
        context_kept=discounted[context_idx],
    )
    is_deferred = is_hot[context_idx] | is_bigram & (ngram_nodes[0] >= FIRST_RARE_CODE)

    def build_context_nodes(mask: np.ndarray, **counts: np.ndarray) -> np.ndarray:
        words = paths[1:].take(by_context[starts[mask]], axis=1)
        return _build_nodes(
            order, words, **{name: values[mask] for name, values in counts.items()}
        )

    # A context's own node needs its discounted total. Single-word contexts store it in the vocabulary.
    context_updates = build_context_nodes(
        (discounted > 0) & (not is_bigram), kept=discounted
    )
    totals = build_context_nodes(
        is_hot | (discounted > 0) & is_bigram, count=total, kept=discounted
    )
    partition_ids = np.repeat(
        [SETTLED, _TOTALS], [context_updates.shape[1], totals.shape[1]]
    )
    partition_ids = np.concatenate(
        [np.where(is_deferred, _WAITING, SETTLED), partition_ids]
    )
    return pack_by_shard(
        partition_ids, *np.hstack([ngram_nodes, context_updates, totals])
    )


def count_ngrams(
    texts: DataFrame, model: Model, codebook: Broadcast, hot_count: int
) -> DataFrame:
    """Count n-grams and return node packets, with the node partition ID in ``shard``.

    A context is hot if each of its words is in the codebook with a count above ``hot_count``.
    """
    n_shards = shard_count(texts.sparkSession, model.tokens)
    router = ShardRouter.to(n_shards)
    n_hot_words = int((codebook.value["count"].to_numpy() > hot_count).sum())

    def emit_partial_counts(batches: Batches) -> Batches:
        rank_index = build_rank_index(codebook.value)
        for block in blocks(batches):
            tokens, lengths = tokenise(block["text"])
            full_paths = build_ngram_paths(
                encode_tokens(tokens, rank_index), lengths, model.order
            )
            for length in range(2, model.order + 1):
                paths, counts = _count_distinct_paths(full_paths[:length])
                salt = paths[0] * (paths[1:] < n_hot_words).all(axis=0)
                shard_ids = assign_shards(fingerprint(salt, *paths[1:]), n_shards)
                yield router.send(shard_ids, counts, *paths, lane=length - 2)

    packets = map_batches(texts, emit_partial_counts, PACKETS)
    return router.gather(
        packets,
        lambda _, rows: _count_shard_ngrams(rows, model.order, n_hot_words),
        PACKETS,
    )


def _word_columns(order: int) -> list[str]:
    return [f"w{lag}" for lag in range(order)]


def _read_node_partition(
    node_packets: DataFrame, partition_id: int, order: int
) -> DataFrame:
    return unpack_to_dataframe(
        node_packets.filter(col("shard") == partition_id),
        [*_word_columns(order), *COUNT_COLUMNS],
    )


def compute_context_totals(node_packets: DataFrame, order: int) -> DataFrame:
    """Sum ``count`` and ``kept`` for hot contexts and single-word contexts with nonzero ``kept``."""
    totals = _read_node_partition(node_packets, _TOTALS, order).groupBy(
        *_word_columns(order - 1)
    )
    return totals.agg(F.sum("count").alias("count"), F.sum("kept").alias("kept"))


def complete_deferred_nodes(
    node_packets: DataFrame, totals: DataFrame, vocabulary: DataFrame, order: int
) -> DataFrame:
    """Join deferred nodes with their hot-context totals and rare-word counts."""
    context_columns = _word_columns(order)[1:]
    rare_words = vocabulary.filter((col("w0") >= FIRST_RARE_CODE) & (col("count") > 1))
    return (
        _read_node_partition(node_packets, _WAITING, order)
        .join(
            totals.toDF(*context_columns, "whole_count", "whole_kept"),
            context_columns,
            "left",
        )
        .join(rare_words.select("w0", col("count").alias("rare_count")), "w0", "left")
        .select(
            *_word_columns(order),
            "count",
            "kept",
            coalesce("whole_count", "context_count").alias("context_count"),
            coalesce("whole_kept", "context_kept").alias("context_kept"),
            zeroifnull("rare_count").alias("word_count"),
        )
    )
