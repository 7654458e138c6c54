"""Queries that run each corpus operator on a full dataset table and return verifiable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, ifnull, lit, lower, octet_length, sha2

from garoa.llm import bpe, quality
from garoa.llm.exact_dedup import find_exact_duplicates
from garoa.llm.extraction.pages import extract_main_text
from garoa.llm.jaccard.join import find_near_duplicates
from garoa.llm.language_model.scoring import score
from garoa.llm.language_model.training import train
from garoa.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from garoa.llm.mixing import mix_sources
from garoa.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls, create_rule_table
from garoa.llm.warc.reader import read_archives
from garoa.llm.warc.writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from garoa.session import new_checkpoint_path

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/documents.parquet")


def read_pages(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/pages.parquet")


def language_model_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on a 90% split."""
    held_out = ifnull(crc32(col("doc_id").cast("string")) % 10 == 0, lit(False))
    docs = read_documents(spark, dataset)
    model = train(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, dataset), shingle_words=4, min_percent=85
    )


def exact_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep."""
    duplicates = find_exact_duplicates(read_documents(spark, dataset))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def bpe_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    round_trip = bpe.round_trip("text", bpe.load_tokenizer(), packed=True)
    encoded = read_documents(spark, dataset).select("doc_id", round_trip.alias("trip"))
    return encoded.select(
        "doc_id",
        (octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_pages(spark, dataset))


def source_mix(spark: SparkSession, dataset: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, dataset))


def url_filter_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Return whether each page is allowed by the rule for its URL, falling back to its aliases."""
    evaluated = evaluate_urls(
        read_pages(spark, dataset), create_rule_table(spark, URL_RULES)
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def line_dedup_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Drop lines found in ten or more documents and return line counts and text digests."""
    docs = read_documents(spark, dataset)
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archive_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Write pages to new WARC archives and read them back, reporting corruption in ``error``."""
    records = read_archives(
        write_archives(read_pages(spark, dataset), new_checkpoint_path(spark))
    )
    return records.select(
        col("headers")[PAGE_ID.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
        "error",
    )


def quality_filter_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and its keep flag."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_documents(spark, dataset), measures=measures
    )
    is_short = col("n_words") < quality.MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    return evaluated.select(
        "doc_id", *measures, (is_short | is_repetitive).alias("base_failed"), "kept"
    )
