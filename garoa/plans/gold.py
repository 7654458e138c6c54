"""Definitions of the five gold tables and their full refresh from the history."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from garoa.functions.clock import UTC
from garoa.operators.columns import union_by_name
from garoa.plans import marts
from garoa.session import checkpoint_reliably, run_concurrently
from garoa.sources.keyed import insert_if_absent, upsert
from garoa.sources.table import Layout, Table, Warehouse

CITY_DAY_KEYS = ("city_nome", "data")
CITY_HOUR_KEYS = ("city_nome", "hora")
CITY_TIMESTAMP_KEYS = ("city_nome", "coletado_em")


def _daily_layout(name: str, **metric_types: str) -> Layout:
    """Build a table layout keyed by city and day, with an id and the given metric columns."""
    columns = {"id": "bigint", "city_nome": "string", "data": "date", **metric_types}
    return Layout(name, columns, keys=CITY_DAY_KEYS, dated_by="data", numbered=True)


# Gold tables. Dashboards depend on these table and column names.
DAILY_TEMPERATURE = _daily_layout(
    "gold_temperatura_diaria", temp_media="double", temp_max="double", temp_min="double"
)
THERMAL_AMPLITUDE = _daily_layout(
    "gold_amplitude_termica",
    amplitude="double",
    hora_mais_quente="int",
    temp_mais_quente="double",
    hora_mais_fria="int",
    temp_mais_fria="double",
)
PRESSURE_TREND = Layout(
    "gold_pressao_tendencia",
    {
        "id": "bigint",
        "city_nome": "string",
        "coletado_em": "timestamp",
        "pressure": "int",
        "variacao": "int",
        "tendencia": "string",
        "weather_description": "string",
    },
    keys=CITY_TIMESTAMP_KEYS,
    dated_by="coletado_em",
    numbered=True,
)
HOURLY_PATTERN = Layout(
    "gold_padrao_climatico",
    {
        "id": "bigint",
        "city_nome": "string",
        "hora": "int",
        # Always null; dashboards expect the column.
        "weather_id": "int",
        "weather_main": "string",
        "weather_description": "string",
        "ocorrencias": "bigint",
        "percentual": "double",
    },
    keys=(*CITY_HOUR_KEYS, "weather_main"),
    split_by="hora",
    numbered=True,
)
FEELS_LIKE = _daily_layout(
    "gold_sensacao_termica",
    diff_media="double",
    diff_max="double",
    hora_maior_divergencia="int",
    condicao_maior_divergencia="string",
)

DAILY_TABLES = (DAILY_TEMPERATURE, THERMAL_AMPLITUDE, FEELS_LIKE)
UPSERTED_TABLES = (DAILY_TEMPERATURE, THERMAL_AMPLITUDE, HOURLY_PATTERN, FEELS_LIKE)
GOLD_TABLES = (
    DAILY_TEMPERATURE,
    THERMAL_AMPLITUDE,
    PRESSURE_TREND,
    HOURLY_PATTERN,
    FEELS_LIKE,
)


def pin_time_zone(warehouse: Warehouse, zone: str) -> None:
    """Record the first refresh's time zone and reject any other, to avoid mixing day boundaries."""
    zone_file = warehouse.root / "gold_zone.json"
    if not zone_file.exists():
        zone_file.publish_json(zone)
    if (pinned_zone := zone_file.read_json()) != zone:
        raise ValueError(
            f"The gold tables are kept in the zone {pinned_zone}, not {zone}"
        )


def daily_aggregates(zone: str = UTC) -> list[Column]:
    """Return the aggregate expressions for all three daily tables."""
    return [
        *marts.temperature_aggregates(),
        *marts.amplitude_aggregates(zone),
        *marts.feels_like_aggregates(zone),
    ]


def upsert_daily_tables(
    tables: Sequence[Table], daily_metrics: DataFrame, label: str | None = None
) -> None:
    """Upsert each table's columns from ``daily_metrics``. Checkpoint it first, as each table reads it."""
    periods = (
        ()
        if all(map(Table.is_empty, tables))
        else DAILY_TEMPERATURE.periods_of(daily_metrics)
    )

    def upsert_table(table: Table) -> None:
        table_cols = [
            name for name in daily_metrics.columns if name in table.layout.columns
        ]
        upsert(table, daily_metrics.select(*table_cols), periods=periods, label=label)

    run_concurrently(
        daily_metrics.sparkSession, *(partial(upsert_table, table) for table in tables)
    )


def refresh(warehouse: Warehouse, history: DataFrame, zone: str = UTC) -> None:
    """Create the five gold tables if absent, and refresh them from the full history.

    The pressure trend is insert-only; the others are upserted. Each table's write is atomic and
    idempotent, so an interrupted refresh can be completed by rerunning it.
    """
    pin_time_zone(warehouse, zone)
    daily_tables = [warehouse.table(layout) for layout in DAILY_TABLES]
    trend = warehouse.table(PRESSURE_TREND)
    pattern = warehouse.table(HOURLY_PATTERN)
    daily_metrics = marts.aggregate_by_city_day(history, daily_aggregates(zone), zone)
    run_concurrently(
        warehouse.spark,
        lambda: insert_if_absent(
            trend, marts.pressure_trend_from_history(history), periods=trend.periods()
        ),
        lambda: upsert_daily_tables(daily_tables, checkpoint_reliably(daily_metrics)),
        lambda: upsert(
            pattern, marts.hourly_pattern(history, zone), periods=pattern.periods()
        ),
    )


def union_gold_tables(
    reader: Callable[[Layout], DataFrame], layouts: Sequence[Layout]
) -> DataFrame:
    """Union gold tables from ``reader``, with the table name in ``tabela``, keys first and no ids."""
    combined = union_by_name(
        reader(layout).withColumn("tabela", lit(layout.name)) for layout in layouts
    )
    keys = [key for layout in layouts for key in layout.keys]
    columns = [name for layout in layouts for name in layout.columns]
    return combined.select("tabela", *dict.fromkeys(keys + columns)).drop(
        "id", "weather_id"
    )


def read_gold_tables(
    warehouse: Warehouse, layouts: Sequence[Layout] = GOLD_TABLES
) -> DataFrame:
    """Read the warehouse's gold tables as a single DataFrame."""
    return union_gold_tables(lambda layout: warehouse.read(layout.name), layouts)
