"""Smooth corpus counts and store them as a vocabulary table and tries.

Smoothing is interpolated absolute discounting with a discount of one (Ney, Essen and Kneser, 1994):

    P(word | context) = max(count - 1, 0) / context's count + backoff * P(word | shorter context)

The backoff weight is the probability mass freed by discounting. A singleton n-gram contributes to
its context's weight but has no mass of its own, so the tries can omit it and remain exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from garoa.llm.arrays import Batches, map_batches, coalesce_batches, batches_to_rows
from garoa.llm.language_model import counting
from garoa.llm.language_model.model import (
    PSEUDO_COUNT,
    Model,
    broadcast_codebook,
    codebook_floor,
)
from garoa.llm.language_model.tokens import (
    FIRST_RARE_CODE,
    encode_tokens,
    build_rank_index,
    assign_tries,
)
from garoa.llm.language_model.trie import NOT_FOUND, Estimates, Trie
from garoa.llm.packets import PACKETS, ShardRouter, unpack_in_chunks
from garoa.llm.storage import materialise
from garoa.llm.texts import to_utf8_bytes
from garoa.session import new_checkpoint_path


def _build_vocabulary(
    word_counts: DataFrame, totals: DataFrame, codebook: Broadcast
) -> DataFrame:
    """Return each ``word`` with its code ``w0``, ``count`` and discounted context total ``kept``."""

    @arrow_udf("long")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_index = build_rank_index(codebook.value)
        return (
            pa.array(encode_tokens(words.to_numpy(), rank_index)) for words in batches
        )

    unigram_totals = (
        totals.filter(col("w1") == NOT_FOUND) if "w1" in totals.columns else totals
    )
    encoded = word_counts.withColumn("w0", encode_words("word"))
    return encoded.join(unigram_totals.select("w0", "kept"), "w0", "left").fillna(
        {"kept": 0}
    )


def _compute_smoothed_estimates(
    nodes: np.ndarray, model: Model, codebook: pa.Table
) -> tuple[np.ndarray, Estimates]:
    """Sum node counts by n-gram and return each n-gram's path and smoothed estimates."""
    sort_idx, starts = counting.group_paths(nodes[: model.order])
    has_count = np.add.reduceat(nodes[model.order][sort_idx], starts) > 0
    paths = nodes[: model.order].take(sort_idx[starts[has_count]], axis=1)
    count, discounted, context_count, context_discounted, word_count = (
        np.add.reduceat(column[sort_idx], starts)[has_count]
        for column in nodes[model.order :]
    )
    is_frequent = paths[0] < FIRST_RARE_CODE
    word_count[is_frequent] = codebook["count"].to_numpy()[paths[0, is_frequent]]
    return paths, Estimates(
        direct=(count - 1) / context_count,
        context_backoff=(context_count - context_discounted) / context_count,
        own_backoff=(count - discounted) / count,
        unigram=(word_count + PSEUDO_COUNT) / model.smoothed_tokens,
    )


def _write_tries(
    node_packets: DataFrame, node_rows: DataFrame, model: Model, codebook: Broadcast
) -> None:
    """Shuffle packed and unpacked nodes by trie, then build and write each trie in a single task."""
    spark = node_rows.sparkSession
    prefix = model.trie_prefix(spark)
    n_columns = len(node_rows.columns)
    router = ShardRouter.to(model.tries)

    def route_packets(batches: Batches) -> Batches:
        for nodes in unpack_in_chunks(
            packet for *_, packet in batches_to_rows(batches)
        ):
            yield router.send(assign_tries(nodes, model.tries), *nodes)

    def route_rows(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, rows=500_000):
            nodes = [column.to_numpy() for column in batch.columns]
            yield router.send(assign_tries(nodes, model.tries), *nodes)

    def emit_placeholders(batches: Batches) -> Batches:
        """Emit a zero-count node for every trie, so that empty tries are also written."""
        for batch in batches:
            yield router.send(
                batch["id"].to_numpy(), *np.zeros((n_columns, len(batch)), np.int64)
            )

    def write_trie(trie_id: int, nodes: np.ndarray) -> pa.RecordBatch:
        Trie.of(*_compute_smoothed_estimates(nodes, model, codebook.value)).write(
            f"{prefix}{trie_id}"
        )
        return pa.record_batch({"trie": [trie_id]})

    packets = (
        map_batches(node_packets, route_packets, PACKETS)
        .union(map_batches(node_rows, route_rows, PACKETS))
        .union(
            spark.range(model.tries, numPartitions=1).mapInArrow(
                emit_placeholders, PACKETS
            )
        )
    )
    materialise(
        router.gather(packets, write_trie, "trie long"), f"{model.folder}/built"
    )


def train(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    codebook_size: int = 1 << 20,
    nodes_per_trie: int = 750_000,
    hot_count: int = 300_000,
) -> Model:
    """Train on the full text of all ``docs`` and save the model to a new ``folder`` on shared storage.

    Each text is tokenised into lower-cased words plus an end token; a null or empty text yields only
    the end token. Rows are not deduplicated. If the input is empty, every word is out of vocabulary.
    Words and n-grams are identified by 64-bit hashes.

    ``codebook_size`` bounds the broadcast size, ``nodes_per_trie`` how much a task builds at once,
    and ``hot_count`` how much data one context can send to a task. None of them affects scores.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(to_utf8_bytes().alias("text"))

    word_counts = materialise(counting.count_words(texts))
    n_tokens, n_words = word_counts.agg(F.sum("count"), F.count("*")).first()
    min_count = codebook_floor(word_counts, codebook_size)
    codebook = broadcast_codebook(word_counts, min_count)
    model = Model(
        folder or new_checkpoint_path(spark),
        order,
        n_tokens or 0,
        n_words,
        min_count,
        tries=0,
    )

    node_packets = materialise(counting.count_ngrams(texts, model, codebook, hot_count))
    totals = materialise(counting.compute_context_totals(node_packets, order))
    vocabulary = materialise(
        _build_vocabulary(word_counts, totals, codebook), model.vocabulary_folder
    )

    (n_nodes,) = node_packets.agg(F.sum("rows")).first()
    model = model._replace(tries=(n_nodes or 0) // nodes_per_trie + 1)
    completed_nodes = counting.complete_deferred_nodes(
        node_packets, totals, vocabulary, order
    )
    _write_tries(
        node_packets.filter(col("shard") == counting.SETTLED),
        completed_nodes,
        model,
        codebook,
    )
    codebook.unpersist()
    model.publish(spark)
    return model
