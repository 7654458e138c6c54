"""End-to-end warehouse jobs that run on a dataset.

Jobs that write tables use a scratch warehouse in the session's shared directory and read the result
back. Incremental jobs process the dataset in two batches, split on the date ``second``.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, get, lit

from garoa.functions.clock import (
    SAO_PAULO,
    UTC,
    date_of,
    from_epoch,
    hour_of,
    utc_offset,
    to_local_timestamp,
)
from garoa.operators.groups import null_safe_join
from garoa.plans import extract, gold, load, marts, recovery, retraction
from garoa.plans.transform import to_metric_units, stage_delivery, to_readings
from garoa.quality.readings import violates_any_rule
from garoa.schemas import READING_SCHEMA
from garoa.session import run_concurrently
from garoa.sources.dataset import (
    TABLES,
    read_observations,
    read_table,
    split_by_arrival_date,
)
from garoa.sources.documents import upsert_latest_documents, read_documents
from garoa.sources.keyed import insert_if_absent, upsert
from garoa.sources.table import Layout, Warehouse

log = logging.getLogger(__name__)

# Default start dates for the second batch of observations and of payloads, respectively.
SECOND_LOAD = "2018-11-12"
SECOND_RUN = "2018-11-23"

# A recorded service replays fixed responses, so retries need no delay.
NO_DELAY = timedelta(0)


def _read_validated_responses(spark: SparkSession, dataset: str) -> DataFrame:
    return extract.validate_responses(read_table(spark, dataset, "api_responses"))


def _upsert_and_read(layout: Layout, rows: DataFrame) -> DataFrame:
    table = Warehouse.scratch(rows.sparkSession).table(layout)
    upsert(table, rows)
    return table.read().select(*rows.columns)


def extract_validate_and_land(spark: SparkSession, dataset: str) -> DataFrame:
    """Route responses to the landing directory or quarantine, and read back each verdict."""
    warehouse = Warehouse.scratch(spark)
    extract.route(warehouse, read_table(spark, dataset, "api_responses"), "log")
    return extract.read_routed_responses(warehouse).selectExpr(
        "response_id", "verdict", "id AS city_id", "name AS city_nome", "dt"
    )


def extract_latest_documents(
    spark: SparkSession, dataset: str, second: str = SECOND_RUN
) -> DataFrame:
    """Write each city's latest payload as an indented JSON document and read it back."""
    output_dir = Warehouse.scratch(spark).root / "latest"
    for payloads in split_by_arrival_date(
        read_table(spark, dataset, "raw_payloads"), "landed_at", second
    ):
        upsert_latest_documents(payloads, output_dir)
    return read_documents(output_dir).select(
        col("id").alias("city_id"),
        col("name").alias("city_nome"),
        from_epoch("dt").alias("coletado_em"),
        col("main.temp").alias("temperatura"),
        coalesce(array_size("weather"), lit(0)).alias("conditions"),
        get("weather", 0)["description"].alias("weather_description"),
    )


def transform_json_to_stage(spark: SparkSession, dataset: str) -> DataFrame:
    """Land all accepted responses and return the Parquet staging table built from them."""
    warehouse = Warehouse.scratch(spark)
    landing = extract.get_landing(warehouse)
    landing.deliver(
        extract.to_landing_documents(_read_validated_responses(spark, dataset)), "log"
    )
    return (
        stage_delivery(warehouse, landing)
        .read()
        .withColumnRenamed("payload_id", "response_id")
    )


def silver_observations(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten each raw payload into a labelled reading."""
    return to_readings(read_table(spark, dataset, "raw_payloads").drop("landed_at"))


def silver_metric_units(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert accepted responses with a matching request from the requested units to Celsius and m/s."""
    units = read_table(spark, dataset, "api_requests").select("request_id", "units")
    responses = extract.filter_accepted(_read_validated_responses(spark, dataset)).join(
        units, "request_id"
    )
    return to_metric_units(
        to_readings(responses.select("response_id", "units", "payload.*"))
    )


def load_stage_to_silver(spark: SparkSession, dataset: str) -> DataFrame:
    """Import the history, append the staged readings and return the silver table."""
    warehouse = Warehouse.scratch(spark)
    silver = warehouse.table(load.SILVER)
    load.import_history(silver, read_observations(spark, dataset))
    load.load_stage(
        silver, read_table(spark, dataset, "staged_observations"), "stage_id", "stage"
    )
    return warehouse.read(load.SILVER.name)


def gold_daily_temperature(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the mean, maximum and minimum temperature per city and day."""
    readings = read_observations(spark, dataset)
    return _upsert_and_read(gold.DAILY_TEMPERATURE, marts.daily_temperature(readings))


def gold_thermal_amplitude(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the daily temperature ranges, with their hottest and coldest hours."""
    readings = read_observations(spark, dataset)
    return _upsert_and_read(gold.THERMAL_AMPLITUDE, marts.thermal_amplitude(readings))


def gold_pressure_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the labelled pressure changes per city and timestamp."""
    trend = Warehouse.scratch(spark).table(gold.PRESSURE_TREND)
    insert_if_absent(trend, marts.pressure_trend(read_observations(spark, dataset)))
    return trend.read().drop("id")


def gold_hourly_pattern(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the frequency of each condition per city and hour of day."""
    return _upsert_and_read(
        gold.HOURLY_PATTERN, marts.hourly_pattern(read_observations(spark, dataset))
    )


def gold_feels_like_divergence(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the daily differences between measured and feels-like temperature."""
    readings = read_observations(spark, dataset)
    return _upsert_and_read(gold.FEELS_LIKE, marts.feels_like_divergence(readings))


def gold_refresh_all(spark: SparkSession, dataset: str) -> DataFrame:
    """Refresh all five gold tables from the history and return their union."""
    warehouse = Warehouse.scratch(spark)
    gold.refresh(warehouse, read_observations(spark, dataset))
    return gold.read_gold_tables(warehouse)


def gold_daily_local_time(
    spark: SparkSession, dataset: str, zone: str = SAO_PAULO
) -> DataFrame:
    """Compute daily temperatures and the hottest and coldest hours in the time zone ``zone``."""
    aggregates = [
        count("*").alias("readings"),
        *marts.temperature_aggregates(),
        *marts.amplitude_aggregates(zone),
    ]
    daily_metrics = marts.aggregate_by_city_day(
        read_observations(spark, dataset), aggregates, zone
    )
    return daily_metrics.drop("amplitude", "temp_mais_quente", "temp_mais_fria")


def convert_time_zone(
    spark: SparkSession, dataset: str, zone: str = SAO_PAULO
) -> DataFrame:
    """Convert each reading's timestamps to local time in ``zone``."""
    return read_observations(spark, dataset).select(
        "id",
        "coletado_em",
        to_local_timestamp("coletado_em", zone).alias("coletado_local"),
        to_local_timestamp("nascer_sol", zone).alias("nascer_sol_local"),
        to_local_timestamp("por_sol", zone).alias("por_sol_local"),
        date_of("coletado_em", zone).alias("data_local"),
        hour_of("coletado_em", zone).alias("hora_local"),
        utc_offset("coletado_em", zone).alias("offset_seconds"),
    )


def silver_insert_if_absent(spark: SparkSession, dataset: str) -> DataFrame:
    """Load historical then staged readings, and return the first one per city and timestamp."""
    table = Warehouse.scratch(spark).table(load.FIRST_READINGS)
    for source, order_col in (
        ("observations", "id"),
        ("staged_observations", "stage_id"),
    ):
        load.load_first_readings(
            table, read_table(spark, dataset, source), source, order_col
        )
    return table.read().select(
        *table.layout.keys,
        *load.LINEAGE,
        "temperatura",
        "pressure",
        "weather_description"
    )


def current_conditions_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the staged readings and return each city's latest reading with its merge action."""
    table = Warehouse.scratch(spark).table(load.CURRENT_CONDITIONS)
    load.merge_current_conditions(table, read_observations(spark, dataset), "id")
    staged = read_table(spark, dataset, "staged_observations")
    return load.merge_current_conditions(table, staged, "stage_id").select(
        "city_id",
        "action",
        "city_nome",
        "coletado_em",
        "temperatura",
        "pressure",
        "vento_rajada",
        "weather_description",
    )


def silver_compact_repeats(spark: SparkSession, dataset: str) -> DataFrame:
    """Rewrite the history without duplicates, with each row's original count in ``copies``."""
    compacted = load.deduplicate_history(read_observations(spark, dataset))
    table = Warehouse.scratch(spark).save(
        "compacted_history", compacted, dated_by="coletado_em"
    )
    return table.read().select(
        "id", "city_id", "coletado_em", "temperatura", "carregado_em", "copies"
    )


def silver_evolve_precipitation(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the history, evolve the schema for rain and snow, then append the accepted responses."""
    silver = Warehouse.scratch(spark).table(load.SILVER)
    silver.add_columns(load.LINEAGE)
    history = read_observations(spark, dataset).select("id", *READING_SCHEMA)
    silver.append(load.with_lineage(history, "observations", "id"), "history")

    silver.add_columns(recovery.PRECIPITATION)
    readings = recovery.readings_with_precipitation(
        read_table(spark, dataset, "api_responses")
    )
    readings_with_lineage = load.with_lineage(readings, "api_responses", "response_id")
    silver.append(readings_with_lineage.drop("response_id"), "responses")
    return silver.read().select(
        *load.LINEAGE,
        "city_nome",
        "coletado_em",
        "weather_main",
        *recovery.PRECIPITATION
    )


def quarantine_replay(spark: SparkSession, dataset: str) -> DataFrame:
    """Leniently reparse quarantined responses with type mismatches and return the recovered fields."""
    warehouse = Warehouse.scratch(spark)
    rejected = extract.to_quarantine_records(_read_validated_responses(spark, dataset))
    warehouse.table(extract.QUARANTINE).append(rejected)
    return recovery.replay_quarantine(warehouse).select(
        "response_id",
        "recovered",
        "city_id",
        "coletado_em",
        "temperatura",
        "pressure",
        "http_status",
    )
