"""Group pages by host into bounded-size cohorts and extract their main text."""

from collections.abc import Iterable, Iterator
from itertools import groupby, starmap
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from garoa.llm.arrays import Batches, batches_to_rows
from garoa.llm.extraction.dom import parse
from garoa.llm.extraction.wrapper import extract_main_texts
from garoa.llm.storage import materialise
from garoa.llm.texts import blocks, to_utf8_bytes
from garoa.llm.urls import extract_host

_ARTICLE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.binary(), "text": pa.string()}
)


class Page(NamedTuple):
    """A web page. ``share`` is its partition key, a salted hash of its host."""

    share: int
    page_id: int | None
    url: bytes | None
    html: bytes


def split_into_cohorts(
    pages: Iterable[Page], cohort_pages: int, cohort_bytes: int
) -> Iterator[list[Page]]:
    """Split each ``share`` at the page or byte limit, adding any remainder to its last cohort."""
    for _, group in groupby(pages, attrgetter("share")):
        full_cohort = []
        current_cohort = []
        current_bytes = 0
        for page in group:
            current_cohort.append(page)
            current_bytes += len(page.html)
            if len(current_cohort) >= cohort_pages or current_bytes >= cohort_bytes:
                if full_cohort:
                    yield full_cohort
                full_cohort = current_cohort
                current_cohort = []
                current_bytes = 0
        yield full_cohort + current_cohort


def _extract_articles(cohort: list[Page]) -> pa.RecordBatch:
    _, page_ids, urls, htmls = zip(*cohort)
    texts = extract_main_texts([parse(html.decode(errors="replace")) for html in htmls])
    return pa.record_batch([page_ids, urls, texts], schema=_ARTICLE_SCHEMA)


def compute_host_splits(host_loads: DataFrame, max_hosts: int) -> DataFrame:
    """Return the number of salt buckets (``shares``) for each ``host`` with a large ``load``.

    Load is measured in cohorts. The target bucket size is at least ``1 / max_hosts`` of the total
    load, so fewer than ``max_hosts`` hosts are split.
    """
    (total_load,) = host_loads.agg(F.sum("load")).first()
    num_splits = ceil(col("load") / max((total_load or 0) / max_hosts, 1))
    return host_loads.select("host", num_splits.alias("shares")).filter(
        col("shares") > 1
    )


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 64,
    cohort_bytes: int = 8 << 20,
    max_split_hosts: int = 1 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each input row.

    Each host's pages are split into cohorts of about ``cohort_pages`` pages or ``cohort_bytes``
    bytes. Wrappers are induced from all pages in a cohort and applied in the same pass, so each
    page is shuffled and parsed once. Large hosts are first salted across tasks, using a broadcast
    table of host hashes and split counts with at most ``max_split_hosts`` rows. If a host has only
    one page, extraction relies on its markup alone.

    Null HTML, or HTML without an article, produces an empty text. Pages without a host are treated
    as one host. Duplicate rows and duplicate articles keep their text.
    """

    def extract_partition(batches: Batches) -> Batches:
        sorted_pages = starmap(Page, batches_to_rows(blocks(batches, "html")))
        return map(
            _extract_articles,
            split_into_cohorts(sorted_pages, cohort_pages, cohort_bytes),
        )

    keyed_pages = pages.select(
        xxhash64(extract_host("url")).alias("host"),
        col("page_id").cast("long"),
        col("url").cast("binary"),
        to_utf8_bytes("html").alias("html"),
    )
    load = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    host_loads = materialise(keyed_pages.groupBy("host").agg(load.alias("load")))
    salt = pmod(xxhash64("page_id", "url", "html"), coalesce("shares", lit(1)))
    return (
        keyed_pages.join(
            broadcast(compute_host_splits(host_loads, max_split_hosts)), "host", "left"
        )
        .withColumn("share", xxhash64("host", salt))
        .select(*Page._fields)
        .repartition("share")
        .sortWithinPartitions(*Page._fields)
        .mapInArrow(extract_partition, from_arrow_schema(_ARTICLE_SCHEMA))
        .withColumns(
            {"url": col("url").cast("string"), "n_chars": length("text").cast("long")}
        )
    )
