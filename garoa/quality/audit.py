"""Reconcile the stored gold tables against a full recompute from the reading history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from garoa.functions.clock import UTC
from garoa.operators.columns import union_by_name
from garoa.operators.groups import null_safe_join
from garoa.plans import gold, marts
from garoa.sources.table import Table, Warehouse


def _count_differences(table: Table, expected: DataFrame) -> DataFrame:
    keys = table.layout.keys
    values = struct(*(name for name in expected.columns if name not in keys))
    stored = table.read().select(*keys, values.alias("stored"))
    return null_safe_join(
        stored, expected.select(*keys, values.alias("correct")), keys, "full"
    ).agg(
        lit(table.layout.name).alias("tabela"),
        count_if(col("stored") == col("correct")).alias("current_rows"),
        count_if(col("stored") != col("correct")).alias("stale_rows"),
        count_if(isnull("stored")).alias("missing_rows"),
        count_if(isnull("correct")).alias("orphan_rows"),
    )


def audit_gold(warehouse: Warehouse, history: DataFrame, zone: str = UTC) -> DataFrame:
    """Count the current, stale, missing and orphaned rows in each gold table.

    The audit is read-only. Stale rows are expected in the pressure trend until it is repaired.
    """
    expected = {
        gold.DAILY_TEMPERATURE.name: marts.daily_temperature(history, zone),
        gold.THERMAL_AMPLITUDE.name: marts.thermal_amplitude(history, zone),
        gold.PRESSURE_TREND.name: marts.pressure_trend_from_history(history),
        gold.HOURLY_PATTERN.name: marts.hourly_pattern(history, zone),
        gold.FEELS_LIKE.name: marts.feels_like_divergence(history, zone),
    }
    tables = map(warehouse.table, gold.GOLD_TABLES)
    return union_by_name(
        _count_differences(table, expected[table.layout.name]) for table in tables
    )
