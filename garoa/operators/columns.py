"""Reshaping and profiling columns."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, inline, lit, struct
from pyspark.sql.types import StructType

from garoa.schemas import Columns, quoted

# Lossless casts, as (source type, target type).
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)


def flattened_column_names(schema: StructType, separator: str = ".") -> list[str]:
    """Return the column names that ``flatten`` produces for this schema."""
    return [separator.join(path) for path in _leaf_paths(schema)]


def flatten(rows: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into ``parent.child`` columns. Arrays are not exploded."""
    leaf_columns = [".".join(map(quoted, path)) for path in _leaf_paths(rows.schema)]
    return rows.selectExpr(*leaf_columns).toDF(
        *flattened_column_names(rows.schema, separator)
    )


def expand_first(rows: DataFrame, array: str) -> DataFrame:
    """Add an ``array_field`` column for each field of the first struct in ``array``."""
    first_element = get(quoted(array), 0)
    fields = rows.schema[array].dataType.elementType.names
    return rows.withColumns(
        {f"{array}_{field}": first_element[field] for field in fields}
    )


def rename(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that names can be swapped. Missing columns are ignored."""
    return rows.toDF(*(names.get(name, name) for name in rows.columns))


def insert_after(rows: DataFrame, anchor: str, name: str, value: Column) -> DataFrame:
    """Add a column right after the column ``anchor``."""
    column_order = list(rows.columns)
    column_order.insert(column_order.index(anchor) + 1, name)
    return rows.withColumn(name, value).selectExpr(*map(quoted, column_order))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def validate_columns(rows: DataFrame, schema: Columns) -> None:
    """Raise ``ValueError`` if a column is not in ``schema`` or has no lossless cast to its type."""
    unknown_columns = [name for name in rows.columns if name not in schema]
    if unknown_columns:
        raise ValueError(f"Unknown columns: {', '.join(unknown_columns)}")
    for name, dtype in rows.dtypes:
        if (
            dtype not in (schema[name], "void")
            and (dtype, schema[name]) not in _WIDENINGS
        ):
            raise ValueError(f"Column {name} is {dtype}, but must be {schema[name]}")


def conform_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Cast and reorder columns to match ``schema``, filling missing columns with nulls."""
    validate_columns(rows, schema)
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({quoted(name) if name in input_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def compute_column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type and non-null count, using a single pass."""
    column_stats = [
        struct(
            lit(name).alias("field"),
            lit(dtype.partition("<")[0]).alias("data_type"),
            count(quoted(name)).alias("non_null"),
        )
        for name, dtype in rows.dtypes
    ]
    profile_df = rows.agg(
        F.array(*column_stats).alias("entries"), count("*").alias("total_rows")
    )
    return profile_df.select(inline("entries"), "total_rows")
