"""Score documents by combining unigram log probabilities with context gains from the tries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    log10,
    nullif,
)

from garoa.llm.arrays import (
    Batches,
    fingerprint,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
)
from garoa.llm.language_model.model import PSEUDO_COUNT, Model, broadcast_codebook
from garoa.llm.language_model.tokens import (
    encode_tokens,
    build_ngram_paths,
    build_rank_index,
    tokenise,
    assign_tries,
)
from garoa.llm.language_model.trie import QUANTISATION_STEP, Trie
from garoa.llm.packets import PACKETS, ShardRouter, shard_count, assign_shards
from garoa.llm.storage import materialise
from garoa.llm.texts import blocks, select_id_and_text_bytes

_NULL_ID_SENTINEL = -(1 << 63)


def _score_frequent_words(texts: DataFrame, codebook: Broadcast) -> DataFrame:
    """Sum the score components of each text's codebook words and list its remaining words."""

    def score_blocks(batches: Batches) -> Batches:
        codebook_table = codebook.value
        rank_index = build_rank_index(codebook.value)
        # Append a zero so that words missing from the codebook (rank -1) contribute nothing.
        log_counts = np.pad(
            np.log10(codebook_table["count"].to_numpy() + PSEUDO_COUNT), (0, 1)
        )
        log_backoffs = np.pad(codebook_table["log_backoff"].to_numpy(), (0, 1))
        for block in blocks(batches):
            tokens, lengths = tokenise(block["text"])
            ranks = rank_index.get_indexer(tokens)
            offsets = lengths_to_offsets(lengths)
            unmatched_idx = np.flatnonzero(ranks < 0)
            unmatched_offsets = np.searchsorted(unmatched_idx, offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": lengths,
                    "n_known": lengths - np.diff(unmatched_offsets),
                    "log_count": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                    "log_backoff": np.add.reduceat(log_backoffs[ranks], offsets[:-1]),
                    "others": pa.ListArray.from_arrays(
                        unmatched_offsets, tokens[unmatched_idx]
                    ),
                }
            )

    totals_schema = (
        "doc_id long, n_tokens long, n_known long, log_count double, log_backoff double"
    )
    return map_batches(texts, score_blocks, f"{totals_schema}, others array<long>")


def _score_rare_words(frequent_scores: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Return score components for words outside the codebook. The join drops unknown words."""
    return (
        frequent_scores.select("doc_id", explode("others").alias("word"))
        .join(rare_words, "word")
        .withColumns(
            {"n_known": lit(1), "log_count": log10(col("count") + PSEUDO_COUNT)}
        )
        .drop("word", "count")
    )


def _sum_by_document(
    doc_ids: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(doc_ids)
    return doc_ids[starts], np.add.reduceat(gains, starts)


def _compute_context_gains(
    texts: DataFrame, model: Model, codebook: Broadcast, max_pairs: int
) -> DataFrame:
    """Sum token gains per ``doc_id``. ``max_pairs`` is an upper bound on (text, trie) pairs."""
    spark = texts.sparkSession
    prefix = model.trie_prefix(spark)
    trie_router = ShardRouter.to(model.tries)
    doc_router = ShardRouter.to(shard_count(spark, max_pairs))

    def emit_queries(batches: Batches) -> Batches:
        rank_index = build_rank_index(codebook.value)
        for block in blocks(batches):
            tokens, lengths = tokenise(block["text"])
            paths = build_ngram_paths(
                encode_tokens(tokens, rank_index), lengths, model.order
            )
            doc_ids = np.repeat(block["doc_id"].to_numpy(), lengths)
            yield trie_router.send(assign_tries(paths, model.tries), doc_ids, *paths)

    def look_up_gains(trie_id: int, queries: Iterator[np.ndarray]) -> Batches:
        trie = Trie.open(f"{prefix}{trie_id}")
        for rows in queries:
            doc_ids, gains = _sum_by_document(rows[0], trie.gains(rows[1:]))
            yield doc_router.send(
                assign_shards(fingerprint(doc_ids), doc_router.shards), doc_ids, gains
            )

    def sum_gains(_: int, rows: np.ndarray) -> pa.RecordBatch:
        doc_ids, gains = _sum_by_document(*rows.take(np.argsort(rows[0]), axis=1))
        return pa.record_batch({"doc_id": doc_ids, "gain": gains})

    # Any task can memory-map any trie, so Spark can split a hot trie's queries across tasks.
    partial_gains = trie_router.stream(
        map_batches(texts, emit_queries, PACKETS), look_up_gains
    )
    return doc_router.gather(partial_gains, sum_gains, "doc_id long, gain long")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per ``doc_id``.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses only unigrams and
    ``score`` uses the full model. A null or empty text counts as one end token. Rows with the same
    ID are treated as parts of one document and summed into one row, as are all rows with a null ID.
    """
    texts = select_id_and_text_bytes(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(_NULL_ID_SENTINEL))
    )
    vocabulary = docs.sparkSession.read.parquet(model.vocabulary_folder).select(
        "word", "count", log10(expr("(count - kept) / count")).alias("log_backoff")
    )
    codebook = broadcast_codebook(vocabulary, model.codebook_floor)

    frequent_scores = materialise(_score_frequent_words(texts, codebook))
    rare_scores = _score_rare_words(
        frequent_scores, vocabulary.filter(col("count") < model.codebook_floor)
    )
    (max_pairs,) = frequent_scores.agg(
        F.sum(least("n_tokens", lit(model.tries)))
    ).first()
    gains = _compute_context_gains(texts, model, codebook, max_pairs or 0)

    components = frequent_scores.drop("others")
    for component in (rare_scores, gains):
        components = components.unionByName(component, allowMissingColumns=True)
    totals = components.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in components.columns[1:])
    )

    n_tokens = col("n_tokens")
    oov_log_count = (n_tokens - col("n_known")) * log10(lit(PSEUDO_COUNT))
    base_score = (
        col("log_count") + oov_log_count - n_tokens * log10(lit(model.smoothed_tokens))
    )
    full_score = base_score + col("log_backoff") + QUANTISATION_STEP * col("gain")
    return totals.select(
        nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        full_score.alias("score"),
        F.pow(10.0, -full_score / n_tokens).alias("perplexity"),
    )
