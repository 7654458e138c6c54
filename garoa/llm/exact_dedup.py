"""Exact deduplication in three stages, so that no task has to hold a large duplicate group.

Duplicates are grouped within each input block, then by salted digest, and finally across salts
using one representative per salt. The digest only co-locates candidates: every stage compares the
full content.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    first,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from garoa.llm.arrays import rows_to_batches, batches_to_rows
from garoa.llm.storage import materialise
from garoa.llm.texts import (
    WHITE_SPACE,
    blocks,
    count_code_points,
    select_id_and_text_bytes,
)
from garoa.operators.groups import null_safe_join

_LOCAL_GROUP_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "content": pa.binary(),
        "length": pa.int64(),
        "members": pa.list_(pa.int64()),
    }
)


def without_white_space(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _group_local_duplicates(
    normalise: Callable[[bytes], bytes],
    digest: Callable[[bytes], bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each block by normalised content, with the document to keep first in ``members``."""
    for block in blocks(batches):
        members_by_content = defaultdict(list)
        for doc_id, text in batches_to_rows([block]):
            members_by_content[normalise(text)].append(
                (-count_code_points(text), doc_id is None, doc_id)
            )
        groups = []
        for content, members in members_by_content.items():
            members.sort()
            groups.append(
                (digest(content), content, -members[0][0], [m[-1] for m in members])
            )
        yield from rows_to_batches(groups, _LOCAL_GROUP_SCHEMA)


def _merge_duplicate_groups(groups: DataFrame, salt: Column) -> DataFrame:
    """Set the combined ``keep_id`` and ``group_size`` on groups with the same content and salt."""
    rank_window = Window.partitionBy("digest", "arena", "content").orderBy(
        desc("length"), asc_nulls_last("keep_id")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumn("arena", salt).withColumns(
        {
            "won": row_number().over(rank_window) == 1,
            "keep_id": first("keep_id").over(unbounded_window),
            "group_size": F.sum("group_size").over(unbounded_window),
        }
    )


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = 256,
    normalise: Callable[[bytes], bytes] = without_white_space,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are equal after ``normalise``. The document with the most code
    points in its original text is kept, with ties broken by smallest id, nulls last. Null, empty
    and blank texts form one group. Identical rows count as duplicates, and exactly one row per
    group is marked ``kept``. Digest collisions never merge distinct texts.
    """
    local_groups = (
        select_id_and_text_bytes(docs)
        .mapInArrow(
            partial(_group_local_duplicates, normalise, digest),
            from_arrow_schema(_LOCAL_GROUP_SCHEMA),
        )
        .withColumns({"keep_id": col("members")[0], "group_size": size("members")})
    )
    salted_groups = _merge_duplicate_groups(
        local_groups, pmod(xxhash64("keep_id"), lit(salts))
    )

    # Non-representative rows pass through the final merge with null content, each in its own window
    # partition, so the texts only need to be scanned by one job.
    merge_input = salted_groups.withColumns(
        {
            "finalist": col("won"),
            "salt_winner": col("keep_id"),
            "content": when(col("won"), col("content")),
        }
    )
    merged_groups = _merge_duplicate_groups(
        merge_input, when(~col("finalist"), xxhash64("members"))
    )
    groups = materialise(merged_groups.drop("content", "arena", "length"))

    join_keys = ["digest", "salt_winner"]
    representatives = groups.filter("finalist").select(
        *join_keys, "keep_id", "group_size"
    )
    return (
        null_safe_join(groups.drop("keep_id", "group_size"), representatives, join_keys)
        .select("*", posexplode("members").alias("place", "doc_id"))
        .withColumn("kept", col("finalist") & col("won") & (col("place") == 0))
        .select("doc_id", "keep_id", "group_size", "kept", "digest")
    )
