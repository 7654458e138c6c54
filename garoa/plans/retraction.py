"""Delete readings from silver and propagate the deletes to the gold tables.

Retracted readings are first copied to a separate table. It serves as an audit log, and lets a retry
find the affected days and hours after the rows have been deleted from silver.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from garoa.functions.clock import UTC
from garoa.operators.columns import union_by_name
from garoa.operators.groups import null_safe_join
from garoa.operators.membership import Selection
from garoa.plans import gold, incremental, marts
from garoa.plans.gold import CITY_DAY_KEYS
from garoa.plans.incremental import CONDITION_COUNTS, DAY_CLOSINGS, utc_days_around
from garoa.plans.load import SILVER
from garoa.session import checkpoint_reliably, run_concurrently
from garoa.sources.keyed import overwrite_partitions
from garoa.sources.table import Layout, Table, Warehouse

WITHDRAWN = Layout("withdrawn_readings", SILVER.columns)


def _with_next_reported_day(
    withdrawn: DataFrame, last_readings: DataFrame, zone: str
) -> DataFrame:
    """Return affected city-days, plus the next day with data if a last reading was retracted."""
    last_retracted = marts.aggregate_by_city_day(
        withdrawn, [F.max("coletado_em").alias("lost_at")], zone
    )
    next_date = lead("data").over(Window.partitionBy("city_nome").orderBy("data"))
    last_reading_unchanged = (col("lost_at") < col("closed_at")).eqNullSafe(True)
    return (
        union_by_name(
            [
                last_readings.select(*CITY_DAY_KEYS, "closing.coletado_em"),
                last_retracted,
            ]
        )
        .groupBy(*CITY_DAY_KEYS)
        .agg(F.max("lost_at").alias("lost_at"), F.max("coletado_em").alias("closed_at"))
        .withColumn("following", when(~last_reading_unchanged, next_date))
        .filter(isnotnull("lost_at"))
        .select("city_nome", explode(array("data", "following")).alias("data"))
        .filter(isnotnull("data"))
    )


def _recompute_days(
    warehouse: Warehouse, silver: Table, withdrawn: DataFrame, label: str, zone: str
) -> None:
    affected_days = checkpoint_reliably(incremental.touched_days(withdrawn, zone))
    periods = DAY_CLOSINGS.periods_of(affected_days)
    city_day_filter, reading_filter = incremental.select_days(affected_days, zone)
    readings = reading_filter.inside(silver.read(utc_days_around(affected_days, zone)))
    daily_metrics = checkpoint_reliably(incremental.day_figures(readings, zone))

    def update_table(layout: Layout) -> None:
        columns = [name for name in daily_metrics.columns if name in layout.columns]
        overwrite_partitions(
            warehouse.table(layout),
            daily_metrics.select(*columns),
            periods,
            label,
            city_day_filter,
        )

    def update_trend() -> None:
        update_table(DAY_CLOSINGS)
        incremental.close_months(warehouse, periods, label)
        last_readings_table = warehouse.table(DAY_CLOSINGS)
        last_readings = last_readings_table.read(
            last_readings_table.periods_from(periods)
        )
        trend_days = checkpoint_reliably(
            _with_next_reported_day(withdrawn, last_readings, zone)
        )
        trend_periods = utc_days_around(trend_days, zone)
        _, trend_filter = incremental.select_days(trend_days, zone)
        trend = incremental.selected_trend(
            warehouse, silver.read(trend_periods), trend_filter, trend_periods
        )
        overwrite_partitions(
            warehouse.table(gold.PRESSURE_TREND),
            trend,
            trend_periods,
            label,
            trend_filter,
        )

    daily_updates = (partial(update_table, layout) for layout in gold.DAILY_TABLES)
    run_concurrently(warehouse.spark, update_trend, *daily_updates)


def _apply_retraction(
    warehouse: Warehouse, silver: Table, retraction_label: str, zone: str
) -> None:
    """Apply a logged retraction, skipping any writes that are already committed."""
    withdrawn = warehouse.table(WITHDRAWN).written_by(retraction_label)
    if not silver.has(retraction_label):
        # Only gold rows affected by the retraction are recomputed, so the rest must be up to date.
        incremental.catch_up(warehouse, silver, zone)
        periods = silver.layout.periods_of(withdrawn)
        id_filter = Selection.like(withdrawn, col("id"))
        silver.overwrite(
            id_filter.outside(silver.read(periods)),
            periods,
            retraction_label,
            id_filter.is_small,
        )

    # Include the silver version in the label so the next incremental refresh resumes from it.
    version = silver.latest().labels[retraction_label]
    label = f"{incremental.label_for(version)}-{retraction_label}"
    counts = warehouse.table(CONDITION_COUNTS)
    count_deltas = marts.condition_counts(withdrawn, zone).withColumn(
        "readings", -col("readings")
    )

    def update_counts() -> None:
        # Skip if a load between a failed run and this retry has already recomputed the counts.
        if incremental.silver_version_in(counts) < version:
            incremental.add_counts(counts, count_deltas, label)

    update_days = partial(_recompute_days, warehouse, silver, withdrawn, label, zone)
    run_concurrently(warehouse.spark, update_days, update_counts)

    hours = CONDITION_COUNTS.periods_of(count_deltas)
    city_hour_filter = Selection.like(count_deltas, incremental.city_slot(col("hora")))
    pattern = marts.pattern_from_counts(city_hour_filter.inside(counts.read(hours)))
    overwrite_partitions(
        warehouse.table(gold.HOURLY_PATTERN), pattern, hours, label, city_hour_filter
    )


def retract(
    warehouse: Warehouse, silver: Table, ids: DataFrame, zone: str = UTC
) -> None:
    """Delete the readings with the given ``id`` values and update or delete their gold rows.

    Only the affected days and hours of day are rewritten, plus each city's next day with data in
    the pressure trend. Remaining rows keep their ids. Unknown and duplicate ids are ignored, so the
    call is idempotent. The next call completes an interrupted retraction, regardless of its ids.
    """
    gold.pin_time_zone(warehouse, zone)
    retraction_log = warehouse.table(WITHDRAWN)
    # The hourly pattern is written last, so its labels show whether the last retraction completed.
    latest_version = retraction_log.latest().number
    pattern_labels = warehouse.table(gold.HOURLY_PATTERN).labels()
    if latest_version and not any(
        label.endswith(f"retraction-{latest_version}") for label in pattern_labels
    ):
        _apply_retraction(warehouse, silver, f"retraction-{latest_version}", zone)

    withdrawn = checkpoint_reliably(
        Selection.like(ids, col("id")).inside(silver.read())
    )
    if not withdrawn.isEmpty():
        retraction_label = f"retraction-{latest_version + 1}"
        retraction_log.append(withdrawn.select(*WITHDRAWN.columns), retraction_label)
        _apply_retraction(warehouse, silver, retraction_label, zone)


def _diff_table(layout: Layout, before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff one table for ``diff_gold_tables``, comparing only that table's columns."""
    keys = layout.keys
    values = struct(
        *(name for name in before.drop(*keys).columns if name in layout.columns)
    )
    old, new = (
        df.filter(col("tabela") == layout.name).select(*keys, values.alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    action = (
        when(isnull("new"), "deleted")
        .when(equal_null("old", "new"), "untouched")
        .otherwise("updated")
    )
    return (
        null_safe_join(old, new, keys, "left")
        .select(*keys, coalesce("new", "old").alias("values"), action.alias("action"))
        .select(lit(layout.name).alias("tabela"), *keys, "values.*", "action")
    )


def diff_gold_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tag each row of the unioned gold tables with an ``action``: deleted, updated or untouched.

    Deleted rows take their values from ``before``, and all other rows from ``after``.
    """
    keys = [
        "tabela",
        *dict.fromkeys(key for layout in gold.GOLD_TABLES for key in layout.keys),
    ]
    diff = union_by_name(
        _diff_table(layout, before, after) for layout in gold.GOLD_TABLES
    )
    return diff.select(*keys, *before.drop(*keys).columns, "action")
