"""Pressure drop alerts, which late-arriving readings can create, update or retract."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    try_subtract,
)

from garoa.functions.clock import date_of
from garoa.functions.labels import STABLE_THRESHOLD_HPA
from garoa.functions.limits import all_not_null
from garoa.operators.groups import first_per_key, last_per_key
from garoa.operators.series import with_previous
from garoa.plans.incremental import closings_in_reach
from garoa.session import run_concurrently
from garoa.sources.keyed import upsert
from garoa.sources.table import (
    Layout,
    Table,
    Warehouse,
    null_if_before_days,
    collect_date_partitions,
)
from garoa.streaming.ingest import extract_valid_readings
from garoa.streaming.job import StreamJob

_PRESSURE_COLUMNS = {"city_id": "bigint", "coletado_em": "timestamp", "pressure": "int"}

PRESSURES = Layout(
    "alert_pressures",
    {**_PRESSURE_COLUMNS, "payload_id": "bigint"},
    dated_by="coletado_em",
)
# The last pressure reading per city and day, and the batch that wrote it.
DAILY_LAST_READINGS = Layout(
    "alert_day_closings",
    {**PRESSURES.columns, "data": "date", "batch": "string"},
    keys=("city_id", "data"),
    dated_by="data",
)
# Monthly equivalent, keyed on the first day of the month, to avoid scanning old daily partitions.
MONTHLY_LAST_READINGS = replace(DAILY_LAST_READINGS, name="alert_month_closings")
ALERTS = Layout(
    "pressure_alerts",
    {**_PRESSURE_COLUMNS, "previous_at": "timestamp", "variacao": "int"},
    dated_by="coletado_em",
)


def _build_precedence_key(prefix: str = "") -> Column:
    """Build a sort key that ranks the latest timestamp highest, then the lowest payload id."""
    return struct(
        f"{prefix}coletado_em", bitwise_not(f"{prefix}payload_id").alias("first")
    )


def _upsert_last_readings(
    table: Table, batch: DataFrame, date: Column, batch_label: str
) -> None:
    updates = batch.groupBy("city_id", date.alias("data")).agg(
        *(
            max_by(name, _build_precedence_key()).alias(name)
            for name in batch.drop("city_id").columns
        ),
        lit(batch_label).alias("batch"),
    )
    upsert(
        table,
        updates,
        only_if=_build_precedence_key("new.") > _build_precedence_key("old."),
        label=batch_label,
    )


def _find_next_affected_dates(last_readings: DataFrame, batch_label: str) -> set[str]:
    """Return the next date with data after each city-day whose last reading this batch changed."""
    next_day = lead("data").over(Window.partitionBy("city_id").orderBy("data"))
    with_next = last_readings.withColumn("next_day", next_day)
    return collect_date_partitions(
        with_next.filter(all_not_null("next_day") & (col("batch") == batch_label)),
        "next_day",
    )


def _detect_pressure_drops(pressures: DataFrame, stable_hpa: int) -> DataFrame:
    deduplicated = first_per_key(pressures, ["city_id", "coletado_em"], "payload_id")
    delta = try_subtract("pressure", "previous.pressure").alias("variacao")
    return (
        with_previous(deduplicated, ["city_id"], "pressure")
        .select(
            *_PRESSURE_COLUMNS, col("previous.coletado_em").alias("previous_at"), delta
        )
        .filter(col("variacao") < -stable_hpa)
    )


def pressure_alerts(
    warehouse: Warehouse, payloads: DataFrame, stable_hpa: int = STABLE_THRESHOLD_HPA
) -> StreamJob:
    """Build a job that records an alert when a city's pressure drops by more than ``stable_hpa``.

    Each batch recomputes the alerts for the dates it contains. If it changes a city's last reading
    of a day, that city's next date with data is also recomputed, however much later it is.
    """
    pressures = warehouse.table(PRESSURES)
    alerts = warehouse.table(ALERTS)
    daily_last = warehouse.table(DAILY_LAST_READINGS)
    monthly_last = warehouse.table(MONTHLY_LAST_READINGS)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        date = date_of("coletado_em")
        run_concurrently(
            warehouse.spark,
            lambda: pressures.append(batch, batch_label),
            lambda: _upsert_last_readings(daily_last, batch, date, batch_label),
            lambda: _upsert_last_readings(
                monthly_last, batch, trunc(date, "month"), batch_label
            ),
        )
        batch_dates = pressures.periods(written_by=batch_label)
        last_readings = closings_in_reach(daily_last, monthly_last, batch_dates)
        tagged = last_readings.withColumn(
            "day", null_if_before_days("data", batch_dates)
        )
        affected_dates = batch_dates | _find_next_affected_dates(
            tagged.filter(all_not_null("day")), batch_label
        )

        # From dates before the batch, only each city's last reading is needed to compute the lag.
        boundary_rows = last_per_key(tagged, ["city_id", "day"], "data").select(
            *PRESSURES.columns
        )
        drops = _detect_pressure_drops(
            pressures.read(affected_dates).unionByName(boundary_rows), stable_hpa
        )
        alerts.overwrite(
            ALERTS.within(drops, affected_dates), affected_dates, batch_label
        )

    readings = (
        extract_valid_readings(payloads)
        .filter(all_not_null("pressure"))
        .select(*PRESSURES.columns)
    )
    return StreamJob(warehouse, "pressure_alerts", readings, write_batch)
