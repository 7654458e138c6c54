"""Cluster near-duplicate documents using an exact prefix-tree similarity join."""

from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from garoa.llm.jaccard.ordering import compute_set_stats, build_ordered_sets
from garoa.llm.jaccard.prefix_tree import find_tile_links
from garoa.llm.storage import materialise
from garoa.llm.texts import select_id_and_text_bytes
from garoa.operators.components import label_connected_components
from garoa.session import get_shuffle_partitions


class TaskLimits(NamedTuple):
    """Thresholds for splitting work across tasks. They do not affect the results."""

    hot_holders: int = 4096
    block_sets: int = 1024
    block_atoms: int = 400_000


def _with_content_hash(docs: DataFrame) -> DataFrame:
    """Select ids and texts, adding ``wording``, a 128-bit hash of each text's lower-cased words."""

    @arrow_udf("binary")
    def hash_content(texts: pa.Array) -> pa.Array:
        normalised_texts = (b" ".join(text.as_py().lower().split()) for text in texts)
        return pa.array(
            map(xxhash.xxh3_128_digest, normalised_texts), pa.binary(), size=len(texts)
        )

    # Mark the UDF nondeterministic, or a join on the hash would add a null check that reruns it.
    return select_id_and_text_bytes(docs).withColumn(
        "wording", hash_content.asNondeterministic()("text")
    )


def find_similarity_links(
    candidates: DataFrame, min_percent: int, limits: TaskLimits
) -> DataFrame:
    """Link similar sets from ``build_ordered_sets`` within each prefix bucket (``home``).

    Large buckets are split into blocks. Each pair of blocks forms a tile with its own prefix tree.
    """
    bucketed_sets = candidates.withColumn("home", explode(array_distinct("homes")))
    load = greatest(
        count("*") / limits.block_sets, F.sum(size("atoms")) / limits.block_atoms
    )
    # Spark can split a skewed join key against a materialised table, but not against an aggregate.
    bucket_stats = materialise(
        bucketed_sets.groupBy("home")
        .agg(count("*").alias("visitors"), ceil(load).alias("blocks"))
        .filter(col("visitors") > 1)
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return (
        bucketed_sets.join(bucket_stats, "home")
        .withColumn("block", pmod(xxhash64("set_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(tile_columns)
        # Repartition explicitly, or Spark would reuse the join's partitioning on "home" or coalesce
        # the partitions because the tiles are small in bytes.
        .repartition(
            get_shuffle_partitions(candidates.sparkSession), "home", *tile_columns
        )
        .groupBy("home", *tile_columns)
        .applyInArrow(
            lambda tile: find_tile_links(tile, min_percent),
            "set_id long, leader long, n_links long",
        )
    )


def _assign_components(set_stats: DataFrame, links: DataFrame) -> DataFrame:
    """Return the smallest connected document id and ``n_links`` for each linked content hash."""
    linked_sets = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(set_stats, "set_id")
    )
    edges = links.select(col("set_id").alias("one"), col("leader").alias("other"))
    members = linked_sets.select(
        "wording", "first_id", "n_links", col("set_id").alias("class")
    )
    members = materialise(label_connected_components(members, "class", edges))
    component_ids = materialise(
        members.groupBy("class").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "class").select(
        "wording", "component_id", "n_links"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each document is a set of 64-bit hashed shingles of ``shingle_words`` lower-cased words; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``min_percent`` percent. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` is the number of other rows linked directly. No candidate pair is missed.

    Null, empty and blank texts have no shingles or links. Duplicate rows are linked to each other.
    A row with a null id is linked as usual, but is never the representative of its cluster.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    hashed_docs = _with_content_hash(docs)
    distinct_texts = materialise(
        hashed_docs.groupBy("wording")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("text").alias("text"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    set_stats = materialise(compute_set_stats(distinct_texts, shingle_words))
    candidates = build_ordered_sets(
        distinct_texts, set_stats, shingle_words, min_percent, limits.hot_holders
    )
    links = materialise(
        find_similarity_links(materialise(candidates), min_percent, limits)
    )

    # Materialise this side of the final join so that Spark can split a skewed content hash.
    text_stats = materialise(
        set_stats.drop("common").join(
            _assign_components(set_stats, links), "wording", "left"
        )
    )
    has_words = col("size") > 0
    component_id = when(has_words, coalesce("component_id", "first_id")).otherwise(
        col("doc_id")
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return hashed_docs.join(text_stats, "wording").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        when(has_words, n_links).otherwise(0).alias("n_links"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate cluster.

    Rows are filtered by id, so all rows that share a retained id are kept, as are rows with a null
    id.
    """
    clusters = find_near_duplicates(docs, shingle_words, min_percent)
    is_representative = bool_or(col("doc_id") == col("component_id")).alias("stays")
    duplicate_ids = (
        clusters.groupBy("doc_id").agg(is_representative).filter(~col("stays"))
    )
    duplicate_ids = materialise(duplicate_ids.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
