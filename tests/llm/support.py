"""Helpers for building small test corpora. All texts, pages and URLs are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, collect_sorted_tuples

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "one\x00",
    "Two  words\r\n",
    "ÉCOLE école İ ß 日本語 😀 no break next\u0085line unit\x1fseparator",
    "it's <|endoftext|> we'll   see\n\n\n 12345 ▁ <unk>",
    "x" * 3000,
    "x" * 3000 + "y",
    "same " * 40,
]

# Column names that the operators use internally or add to their input.
CONFLICTING_COLUMNS = (
    "count key digest content length size position host path rule verdict kept rejected_by rate"
    " salt weight n_lines n_dropped text_crc wording set_id component_id stays row payload cohort"
    " copy token_ids n_tokens a.b"
).split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions."""
    return _add_conflicting_columns(
        spark.createDataFrame(make_arrow_table(DOCUMENTS_SCHEMA, rows))
    )


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a pages DataFrame with extra columns to expose name collisions."""
    return _add_conflicting_columns(
        spark.createDataFrame(make_arrow_table(PAGES_SCHEMA, rows))
    )


def assert_matches_sql(df: DataFrame, dataset: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{dataset}/{name}.parquet'")
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_sorted_tuples(actual), collect_sorted_tuples(expected))
