"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Hashable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garoa.schemas import Columns, to_ddl
from garoa.sources.dataset import TABLES
from garoa.sources.table import Table


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Columns, rows: Iterable[Mapping]) -> pa.Table:
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(schema)
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Columns, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the given schema, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_observations_df(
    spark: SparkSession, rows: Iterable[Mapping], first_id: int = 1
) -> DataFrame:
    """Create an observations DataFrame, defaulting to sequential IDs and city 1."""
    default_city = {"city_id": 1, "city_nome": "Vila"}
    observations = [
        {"id": row_id, **default_city, **row}
        for row_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, TABLES["observations"], observations)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(_cast_to_utc(column).to_pylist() for column in selected.columns)),
        key=_sort_key,
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so floating-point error cannot reorder rows. Nulls sort last."""
    exact_key = [
        (1, 0) if v is None or isinstance(v, float | list | dict) else (0, v)
        for v in row
    ]
    return exact_key, [round(v, 6) if isinstance(v, float) else math.inf for v in row]


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(dataset: str, query: str) -> pa.Table:
    """Run a DuckDB query against the dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(dataset, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, dataset: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""

    def get_schema(table: pa.Table) -> list[tuple]:
        dtypes = (_cast_to_utc(column).type for column in table.columns)
        return list(
            zip(
                table.column_names,
                (getattr(dtype, "value_type", dtype) for dtype in dtypes),
            )
        )

    actual = df.toArrow()
    expected = run_sql(dataset, query)
    assert get_schema(actual) == get_schema(expected)
    assert_rows_equal(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node: object) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def capture_parquet_writes(
    monkeypatch: pytest.MonkeyPatch, path_filter: str = ""
) -> list[DataFrame]:
    """Return a list that records each DataFrame written to a Parquet path containing ``path_filter``."""
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def parquet_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
        if path_filter in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def make_failing_df(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that any job evaluating its rows fails."""
    return df.filter(assert_true(rand() > 1, "made-up failure").isNull())


def fail_next_write(
    monkeypatch: pytest.MonkeyPatch, table_name: str, after_writing: bool = False
) -> None:
    """Make the next write to the named table raise ``OSError``, before or after it takes effect."""
    original_overwrite = Table.overwrite

    def failing_overwrite(table: Table, *args: object, **options: object) -> None:
        if table.layout.name != table_name:
            return original_overwrite(table, *args, **options)
        monkeypatch.setattr(Table, "overwrite", original_overwrite)
        if after_writing:
            original_overwrite(table, *args, **options)
        raise OSError("made-up failure")

    monkeypatch.setattr(Table, "overwrite", failing_overwrite)
