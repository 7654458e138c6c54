"""Transform task: flatten nested payloads into typed, labelled readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from garoa.functions.clock import from_epoch
from garoa.functions.labels import cloud_class, status_label
from garoa.functions.numeric import round_half_up
from garoa.operators.columns import expand_first, flatten, insert_after, rename
from garoa.schemas import LABELLED_READING_SCHEMA, PAYLOAD_SCHEMA, READING_SCHEMA
from garoa.sources.landing import Landing
from garoa.sources.table import Layout, Table, Warehouse

# Maps each flattened payload field to its column in the reading schema.
FIELD_COLUMNS = {
    "coord.lon": "longitude",
    "coord.lat": "latitude",
    "base": "estacao_base",
    "main.temp": "temperatura",
    "main.feels_like": "feels_like",
    "main.temp_min": "temp_min",
    "main.temp_max": "temp_max",
    "main.pressure": "pressure",
    "main.humidity": "humidity",
    "main.sea_level": "pressao_nivel_mar",
    "main.grnd_level": "pressao_solo",
    "visibility": "visibilidade",
    "wind.speed": "vento_velocidade",
    "wind.deg": "vento_direcao",
    "wind.gust": "vento_rajada",
    "clouds.all": "nuvens_cobertura",
    "dt": "coletado_em",
    "sys.type": "sys_type",
    "sys.id": "sys_id",
    "sys.country": "pais",
    "sys.sunrise": "nascer_sol",
    "sys.sunset": "por_sol",
    "timezone": "fuso_horario",
    "id": "city_id",
    "name": "city_nome",
    "cod": "http_status",
}

TIMESTAMP_COLUMNS = [
    name for name, data_type in READING_SCHEMA.items() if data_type == "timestamp"
]

STAGE = Layout("stage", {"payload_id": "bigint", **LABELLED_READING_SCHEMA})


def with_labels(readings: DataFrame) -> DataFrame:
    """Add the cloud class and status label columns, each directly after its source column."""
    with_cloud_class = insert_after(
        readings, "nuvens_cobertura", "condicao_nuvens", cloud_class("nuvens_cobertura")
    )
    return insert_after(
        with_cloud_class, "http_status", "status_descricao", status_label("http_status")
    )


def to_readings(payloads: DataFrame) -> DataFrame:
    """Flatten each payload into a labelled reading, with any non-payload columns first.

    Only the first weather condition is kept. This is a projection with no shuffle, so it also
    works on streaming DataFrames.
    """
    passthrough_cols = [name for name in payloads.columns if name not in PAYLOAD_SCHEMA]
    return (
        payloads.transform(flatten)
        .transform(expand_first, "weather")
        .transform(rename, FIELD_COLUMNS)
        .withColumns({name: from_epoch(name) for name in TIMESTAMP_COLUMNS})
        .selectExpr(*passthrough_cols, *READING_SCHEMA)
        .transform(with_labels)
    )


def to_metric_units(readings: DataFrame) -> DataFrame:
    """Convert readings from their requested ``units`` to Celsius and m/s.

    The API returns Fahrenheit and mph for ``imperial``, and kelvin for any value other than
    ``imperial`` or ``metric``. Unconverted values would distort the city's daily aggregates.
    """
    is_metric = col("units") == "metric"
    is_imperial = col("units") == "imperial"

    def to_celsius(value: Column) -> Column:
        converted = when(is_imperial, (value - 32) / 1.8).otherwise(value - 273.15)
        return when(is_metric, value).otherwise(round_half_up(converted))

    def to_metres_per_second(value: Column) -> Column:
        return when(is_imperial, round_half_up(value * 0.44704)).otherwise(value)

    temperature_cols = ("temperatura", "feels_like", "temp_min", "temp_max")
    speed_cols = ("vento_velocidade", "vento_rajada")
    return readings.withColumns(
        {name: to_celsius(col(name)) for name in temperature_cols}
        | {name: to_metres_per_second(col(name)) for name in speed_cols}
    )


def stage_delivery(
    warehouse: Warehouse, landing: Landing, delivery: str | None = None
) -> Table:
    """Overwrite the Parquet staging table with readings from one delivery, or all by default."""
    readings = to_readings(landing.read(delivery).drop("landed_at"))
    staging_table = warehouse.table(STAGE)
    staging_table.overwrite(readings, label=delivery)
    return staging_table
