"""Replay stored tables through a streaming job, for backfills or testing."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from garoa.session import run_concurrently
from garoa.sources.inbox import Inbox
from garoa.sources.landing import Landing
from garoa.streaming.job import StreamJob


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_chunks: int = 3
) -> list[DataFrame]:
    """Split ``df`` into equal time ranges of ``arrival_col``, with nulls in the last chunk."""
    epoch = unix_seconds(arrival_col)
    min_epoch, max_epoch = (
        bound or 0 for bound in df.agg(F.min(epoch), F.max(epoch)).first()
    )
    bounds = [
        min_epoch + (max_epoch + 1 - min_epoch) * i // num_chunks
        for i in range(num_chunks + 1)
    ]
    arrival_time = col(arrival_col)
    predicates = [
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(timestamp_seconds(lit(bound)) for bound in bounds)
    ]
    predicates[-1] |= arrival_time.isNull()
    return [df.filter(predicate) for predicate in predicates]


def replay(
    job: StreamJob, source_chunks: Mapping[Inbox | Landing, Sequence[DataFrame]]
) -> None:
    """Publish one chunk to each source at a time, running the job once after each round.

    All chunks are first written concurrently to hidden paths, then renamed to publish them in order.
    """
    writes = [
        partial(source.deliver, chunk, f"_held-{index}")
        for source, chunks in source_chunks.items()
        for index, chunk in enumerate(chunks)
    ]
    run_concurrently(job.warehouse.spark, *writes)
    for index in range(max(map(len, source_chunks.values()))):
        for source, chunks in source_chunks.items():
            if index < len(chunks):
                (source.location / f"_held-{index}").move_to(
                    source.location / f"replay-{index}"
                )
        job.run_once()
