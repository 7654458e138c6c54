"""Deduplication, ranking and joins by key. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from garoa.functions import ColumnOrName, as_column
from garoa.functions.numeric import nearest_rank
from garoa.schemas import quoted


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Supports inner, left, full, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    joined_df = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in keys]
    names = [quoted(field.name) for field in value_fields]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, NumericType) for field in value_fields
    ):
        # Numeric columns allow hash aggregation, whereas structs force sort aggregation.
        aggregates = [
            expr(f"{agg_func}({name}, {quoted(order_by[0])}) AS {name}")
            for name in names
        ]
        return df.groupBy(*keys).agg(*aggregates)
    row = expr(
        f"{agg_func}(struct({', '.join(names)}), struct({', '.join(map(quoted, order_by))}))"
    )
    return df.groupBy(*keys).agg(row.alias("_row")).select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, which must be unique within a key.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    return _one_per_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return each key's row with the highest ``order_by``, which must be unique within a key."""
    return _one_per_key(df, keys, order_by, "max_by")


def min_by_measure(
    value: ColumnOrName, measure: ColumnOrName, *tiebreakers: ColumnOrName
) -> Column:
    """Aggregate to the ``value`` with the lowest measure (nulls last), then lowest tiebreakers."""
    return min_by(value, struct(isnull(measure), measure, *tiebreakers))


def max_by_measure(
    value: ColumnOrName,
    measure: ColumnOrName,
    *tiebreakers: ColumnOrName,
    nulls_first: bool = False,
) -> Column:
    """Aggregate to the ``value`` with the highest measure, then lowest tiebreakers.

    ``nulls_first`` ranks null measures highest, as a descending sort does in some SQL databases.
    """
    null_sort_key = isnotnull(measure) if nulls_first else isnull(measure)
    return min_by(value, struct(null_sort_key, -as_column(measure), *tiebreakers))


def most_frequent(value: str, count: ColumnOrName) -> Column:
    """Aggregate value counts to the mode, breaking ties by smallest value with nulls last."""
    return max_by_measure(value, count, isnull(value), value)


def most_frequent_non_null(value: str, count: ColumnOrName) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by smallest value."""
    return most_frequent(value, when(isnotnull(value), as_column(count)))


def group_total(count: ColumnOrName, keys: Sequence[str]) -> Column:
    """Sum ``count`` over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    return F.sum(count).over(Window.partitionBy(*keys))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies limits of up to 1000 in each task before the shuffle, which keeps hot keys small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per key and distinct value, for computing exact order statistics.

    ``count`` is the value's frequency, ``reached`` the cumulative count up to and including it,
    and ``size`` the key's total row count. Values are partially aggregated before the shuffle, so
    a task sorts a key's distinct values rather than all of its rows.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(cumulative_window),
                "size": F.sum("count").over(unbounded_window),
            }
        )
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate a ``histogram`` to the value at the 1-based ``rank``, in ascending order."""
    return F.min(when(col("reached") >= rank, col(value)))


def exact_percentile(value: str, percentile: int) -> Column:
    """Aggregate a ``histogram`` to the exact nearest-rank percentile."""
    return value_at_rank(value, nearest_rank("size", percentile))
