"""Write operations that maintain one row per key and read only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from garoa.operators.columns import validate_columns
from garoa.operators.groups import null_safe_join
from garoa.operators.membership import Selection
from garoa.schemas import quoted
from garoa.sources.table import Table


def _affected_partitions(
    table: Table, df: DataFrame, periods: Collection[str] | None
) -> Collection[str]:
    if periods is not None:
        return periods
    return () if table.is_empty() else table.layout.periods_of(df)


def _struct_of_values(df: DataFrame, keys: Sequence[str]) -> Column:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return expr(f"struct({', '.join(value_cols)})")


def _require_unique_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return the keys plus a ``new`` struct of the other columns. Duplicate keys fail the job."""
    keys = table.layout.keys
    error_message = concat(
        lit(f"Rows for {table.layout.name} have a key twice: "), to_json(struct(*keys))
    )
    values = any_value(_struct_of_values(df, keys))
    validated_values = when(count("*") > 1, raise_error(error_message)).otherwise(
        values
    )
    return df.groupBy(*keys).agg(validated_values.alias("new"))


def upsert(
    table: Table,
    df: DataFrame,
    *,
    only_if: Column | None = None,
    periods: Collection[str] | None = None,
    label: str | None = None,
) -> None:
    """Insert rows with new keys and update rows with existing keys. No rows are deleted.

    An update sets every column in ``df``, including nulls, and preserves the others, such as
    ``id``. ``only_if`` restricts updates with a condition on the ``old`` and ``new`` structs.
    Duplicate keys in ``df`` raise an error and leave the table unchanged. Pass ``periods`` if the
    affected partitions are known, to avoid an extra scan of ``df``.
    """
    if table.has(label):
        return
    keys = table.layout.keys
    columns = table.latest().columns
    validate_columns(df, columns)
    periods = _affected_partitions(table, df, periods)
    source_df = _require_unique_keys(table, df)
    if table.periods().isdisjoint(periods):
        table.append(source_df.select(*keys, "new.*"), label)
        return

    target_df = table.read(periods)
    target_df = target_df.select(*keys, _struct_of_values(target_df, keys).alias("old"))
    use_source = isnotnull("new")
    if only_if is not None:
        use_source &= isnull("old") | only_if
    joined_df = null_safe_join(target_df, source_df, keys, "full").withColumn(
        "wins", use_source
    )
    update_cols = [quoted(name) for name in df.columns if name not in keys]
    merged_df = joined_df.selectExpr(
        *map(quoted, keys),
        *(f"IF(wins, new.{name}, old.{name}) AS {name}" for name in update_cols),
        *(f"old.{quoted(name)}" for name in columns if name not in df.columns),
    )
    table.overwrite(merged_df, periods, label)


def filter_new_keys(
    table: Table, df: DataFrame, periods: Collection[str] | None = None
) -> DataFrame:
    """Return the rows whose keys are not already in the table."""
    existing_keys_df = table.read(_affected_partitions(table, df, periods)).select(
        *table.layout.keys
    )
    return null_safe_join(df, existing_keys_df, table.layout.keys, "left_anti")


def insert_if_absent(
    table: Table,
    df: DataFrame,
    *,
    periods: Collection[str] | None = None,
    label: str | None = None,
) -> None:
    """Append rows with new keys, leaving existing rows unchanged (first write wins).

    Keys must be unique in ``df``; use ``first_per_key`` to deduplicate a batch.
    """
    if table.has(label):
        return
    periods = _affected_partitions(table, df, periods)
    existing_periods = table.periods().intersection(periods)
    if 0 < len(existing_periods) < len(periods):
        # Rows in new partitions cannot match existing keys, so they skip the anti-join shuffle.
        in_existing_partition = table.layout.period().isin(sorted(existing_periods))
        new_df = filter_new_keys(
            table, df.filter(in_existing_partition), existing_periods
        )
        table.append(new_df.unionByName(df.filter(~in_existing_partition)), label)
    else:
        table.append(filter_new_keys(table, df, periods), label)


def overwrite_partitions(
    table: Table,
    df: DataFrame,
    periods: Collection[str],
    label: str | None = None,
    changed_keys: Selection | None = None,
) -> None:
    """Overwrite the ``periods`` partitions with their rows from ``df``, deleting all other keys.

    Retained keys preserve their values for columns missing from ``df``, such as ``id``. If given,
    ``changed_keys`` selects the keys that may have changed and must cover every key in ``df``.
    Rows outside that selection are copied unchanged.
    """
    keys = table.layout.keys
    target_df = table.read(periods)
    missing_cols = [name for name in table.latest().columns if name not in df.columns]
    df = table.layout.within(df, periods)
    if missing_cols:
        replaced_df = (
            target_df if changed_keys is None else changed_keys.inside(target_df)
        )
        df = null_safe_join(df, replaced_df.select(*keys, *missing_cols), keys, "left")
    if changed_keys is not None:
        df = changed_keys.outside(target_df).unionByName(table.layout.arrange(df))
    table.overwrite(
        df, periods, label, arranged=changed_keys is not None and changed_keys.is_small
    )
