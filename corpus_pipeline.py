"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, length, size, struct, when

from garoa.llm import bpe
from garoa.llm.jaccard.join import remove_near_duplicates
from garoa.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from garoa.llm.mixing import mix_sources
from garoa.llm.quality import evaluate_quality
from garoa.llm.queries import read_documents
from garoa.llm.storage import materialise
from garoa.llm.texts import to_utf8_bytes


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that carries the original row through an operator."""
    return docs.select(*columns, struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that fail a quality rule, including those with null or empty text."""
    return (
        evaluate_quality(_select_with_row_struct(docs, "doc_id", "text"))
        .filter("kept")
        .select("row.*")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Heavily duplicated text is therefore kept once. Documents left blank by line removal are dropped;
    those with no lines removed are unchanged, even if null or empty. Duplicate rows get the same result.
    """
    row_without_text = struct("*").withField("text", when(isnotnull("text"), ""))
    deduplicated_df = apply_bitmaps(
        docs.select("doc_id", "text", row_without_text.alias("row")),
        build_keep_bitmaps(docs, keep_first=True),
    )
    has_dropped_lines = col("n_dropped") > 0
    row = col("row").withField("text", concat("row.text", "text"))
    if "n_chars" in docs.columns:
        n_chars = when(has_dropped_lines, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        deduplicated_df.filter(~has_dropped_lines | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share 80% of their five-word shingles.

    Documents with no words or no id are kept, as are duplicates of a retained row.
    """
    return remove_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    A document sampled multiple times appears as multiple rows with the same id.
    """
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source")
    ).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null or empty text produces no tokens. Each row is encoded independently, including duplicates.
    """
    round_trip = col("token_ids")
    token_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": size(round_trip["ids"]).cast("long"),
        "lossless": round_trip["decoded"] == to_utf8_bytes(),
    }
    encoded_df = docs.withColumn(
        "token_ids", bpe.round_trip("text", bpe.load_tokenizer())
    )
    return encoded_df.withColumns(token_columns).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_by_source),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
