"""Individual steps of the hourly pipeline, each runnable against a dataset.

Use these to inspect intermediate results when debugging a gold metric. They follow pipeline order:
validating responses, transforming payloads, loading readings and building the gold tables.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from garoa.functions.clock import date_of, from_epoch, hour_of
from garoa.functions.labels import cloud_class, status_label
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import abs_diff, percent, round_half_up
from garoa.operators.columns import (
    expand_first,
    flatten,
    compute_column_profile,
    rename,
    union_by_name,
)
from garoa.operators.groups import (
    max_by_measure,
    min_by_measure,
    most_frequent,
    first_per_key,
    group_total,
    null_safe_join,
)
from garoa.plans import extract, gold, load, marts
from garoa.plans.transform import FIELD_COLUMNS, STAGE, to_readings, with_labels
from garoa.schemas import PAYLOAD_SCHEMA
from garoa.sources.dataset import read_observations, read_table
from garoa.sources.documents import upsert_latest_documents, read_documents
from garoa.sources.keyed import insert_if_absent, upsert
from garoa.sources.table import Layout, Warehouse

_CONDITION = (*gold.CITY_HOUR_KEYS, "weather_main")


def _read_validated_responses(spark: SparkSession, dataset: str) -> DataFrame:
    return extract.validate_responses(read_table(spark, dataset, "api_responses"))


def _read_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "raw_payloads")


def _read_staged(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "staged_observations")


def filter_http_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the responses rejected because of their HTTP status."""
    rejected = _read_validated_responses(spark, dataset).filter(
        col("verdict") == "http_status"
    )
    return rejected.select("response_id", "request_id", "status_code", "error")


def filter_empty_payload(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the successful responses rejected because their payload is empty."""
    empty = _read_validated_responses(spark, dataset).filter(col("verdict") == "empty")
    return empty.select("response_id", "request_id", "body")


def json_parse_payload(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the payload of each accepted response into typed columns."""
    accepted = extract.filter_accepted(_read_validated_responses(spark, dataset))
    return flatten(accepted.select("response_id", "payload.*"), "_")


def scan_json_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each city's latest payload as multi-line JSON and read all fields back."""
    folder = Warehouse.scratch(spark).root / "latest"
    upsert_latest_documents(_read_payloads(spark, dataset), folder)
    return flatten(read_documents(folder), "_")


def flatten_nested(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten nested payload fields into top-level columns."""
    return flatten(_read_payloads(spark, dataset), "_")


def expand_first_element(spark: SparkSession, dataset: str) -> DataFrame:
    """Expand the first weather condition of each payload into columns."""
    conditions = _read_payloads(spark, dataset).select("payload_id", "weather")
    return expand_first(conditions, "weather").drop("weather")


def drop_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten payloads and drop the condition array and icon, which silver does not use."""
    expanded = expand_first(flatten(_read_payloads(spark, dataset), "_"), "weather")
    return expanded.drop("weather", "weather_icon")


def rename_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Rename scalar payload fields to their silver column names, leaving values unchanged."""
    fields = (
        _read_payloads(spark, dataset)
        .select("payload_id", *PAYLOAD_SCHEMA)
        .drop("weather")
    )
    return rename(flatten(fields), FIELD_COLUMNS)


def epoch_to_timestamp(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert the three epoch fields of each payload to timestamps."""
    timestamps = [
        from_epoch(f).alias(FIELD_COLUMNS[f])
        for f in ("dt", "sys.sunrise", "sys.sunset")
    ]
    return _read_payloads(spark, dataset).select("payload_id", *timestamps)


def map_status_label(spark: SparkSession, dataset: str) -> DataFrame:
    """Map each reading's HTTP status code to a label."""
    label = status_label("http_status").alias("status_descricao")
    return read_observations(spark, dataset).select("id", "http_status", label)


def bin_cloud_cover(spark: SparkSession, dataset: str) -> DataFrame:
    """Bin each reading's cloud cover into a category."""
    label = cloud_class("nuvens_cobertura").alias("condicao_nuvens")
    return read_observations(spark, dataset).select("id", "nuvens_cobertura", label)


def insert_column_after(spark: SparkSession, dataset: str) -> DataFrame:
    """Add both label columns to the staged readings, in schema order."""
    return with_labels(_read_staged(spark, dataset))


def sink_parquet_stage(spark: SparkSession, dataset: str) -> DataFrame:
    """Overwrite a populated staging table with the payloads' readings and return its contents."""
    stage = Warehouse.scratch(spark).table(STAGE)
    stage.append(
        with_labels(_read_staged(spark, dataset)).withColumnRenamed(
            "stage_id", "payload_id"
        )
    )
    stage.overwrite(to_readings(_read_payloads(spark, dataset).drop("landed_at")))
    return stage.read()


def scan_parquet_stage(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the staged readings, typed and in silver column order."""
    return _read_staged(spark, dataset)


def table_create_if_absent(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the history, create any missing silver and gold tables, and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    load.import_history(warehouse.table(load.SILVER), read_observations(spark, dataset))
    row_counts = [
        warehouse.table(layout).read().agg(lit(layout.name), count("*"))
        for layout in (load.SILVER, *gold.GOLD_TABLES)
    ]
    return reduce(DataFrame.union, row_counts).toDF("tabela", "total_rows")


def sink_append_by_name(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the staged readings into a new silver table and return its contents."""
    silver = Warehouse.scratch(spark).table(load.SILVER)
    load.load_stage(
        silver, with_labels(_read_staged(spark, dataset)), "stage_id", "stage"
    )
    return silver.read()


def scan_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the labelled history into silver and read the table back by name."""
    warehouse = Warehouse.scratch(spark)
    load.import_history(
        warehouse.table(load.SILVER), with_labels(read_observations(spark, dataset))
    )
    return warehouse.read(load.SILVER.name)


def sink_insert_if_absent(spark: SparkSession, dataset: str) -> DataFrame:
    """Insert the catalogue cities, then the first occurrence of any other city in the history."""
    columns = {"city_id": "bigint", "city_nome": "string", "pais": "string"}
    table = Warehouse.scratch(spark).table(
        Layout("known_cities", columns, keys=("city_id",))
    )
    insert_if_absent(table, read_table(spark, dataset, "cities").select(*columns))
    observed = (
        read_observations(spark, dataset)
        .filter(all_not_null("city_id"))
        .select("id", *columns)
    )
    insert_if_absent(table, first_per_key(observed, ["city_id"], "id").drop("id"))
    return table.read()


def agg_row_count(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the rows in the history."""
    return read_observations(spark, dataset).agg(count("*").alias("total_rows"))


def profile_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the data type and non-null count of each column in the history."""
    return compute_column_profile(read_observations(spark, dataset))


def limit_preview(spark: SparkSession, dataset: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the history, ordered by id."""
    return read_observations(spark, dataset).orderBy("id").limit(rows)


def extract_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the date used to group each reading."""
    return read_observations(spark, dataset).select(
        "id", date_of("coletado_em").alias("data")
    )


def extract_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the hour of day used to group each reading."""
    return read_observations(spark, dataset).select(
        "id", hour_of("coletado_em").alias("hora")
    )


def abs_difference(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each reading's absolute difference between measured and feels-like temperature."""
    gap = abs_diff("temperatura", "feels_like").alias("gap")
    return read_observations(spark, dataset).select("id", gap)


def project_computed(spark: SparkSession, dataset: str) -> DataFrame:
    """Select the inputs to the feels-like table: city, date, hour, gap and description."""
    return read_observations(spark, dataset).select(
        "id",
        "city_nome",
        date_of("coletado_em").alias("data"),
        hour_of("coletado_em").alias("hora"),
        abs_diff("temperatura", "feels_like").alias("gap"),
        "weather_description",
    )


def _aggregate_daily(spark: SparkSession, dataset: str, **figures: Column) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in figures.items()]
    return marts.aggregate_by_city_day(read_observations(spark, dataset), agg_exprs)


def agg_avg_min_max(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the unrounded mean, minimum and maximum temperature per city and day."""
    column = "temperatura"
    return _aggregate_daily(
        spark, dataset, mean=avg(column), lowest=F.min(column), highest=F.max(column)
    )


def rounded_daily_mean(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the mean temperature per city and day, rounded as in the gold table."""
    return _aggregate_daily(
        spark, dataset, temp_media=round_half_up(avg("temperatura"))
    )


def agg_range(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the temperature range per city and day."""
    daily_ranges = marts.thermal_amplitude(read_observations(spark, dataset))
    return daily_ranges.select(*gold.CITY_DAY_KEYS, "amplitude")


def top1_max_per_group(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the id of the hottest reading per city and day."""
    return _aggregate_daily(
        spark,
        dataset,
        hottest_id=max_by_measure("id", "temperatura", "coletado_em", "id"),
    )


def top1_min_per_group(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the id of the coldest reading per city and day."""
    return _aggregate_daily(
        spark,
        dataset,
        coldest_id=min_by_measure("id", "temperatura", "coletado_em", "id"),
    )


def join_daily_extremes(spark: SparkSession, dataset: str) -> DataFrame:
    """Join each city's daily temperature range with the ids of its hottest and coldest readings."""
    results = [
        step(spark, dataset)
        for step in (agg_range, top1_max_per_group, top1_min_per_group)
    ]
    return reduce(
        lambda left, right: null_safe_join(left, right, gold.CITY_DAY_KEYS), results
    )


def window_lag_delta(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the pressure change since each city's previous timestamp."""
    trend = marts.pressure_trend(read_observations(spark, dataset))
    return trend.select(*gold.CITY_TIMESTAMP_KEYS, "pressure", "variacao")


def classify_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the occurrences of each pressure change and its trend label."""
    trend = marts.pressure_trend(read_observations(spark, dataset))
    return trend.groupBy("variacao", "tendencia").agg(count("*").alias("instants"))


def agg_group_count(spark: SparkSession, dataset: str) -> DataFrame:
    """Count readings per city, hour of day, condition and description."""
    return marts.condition_counts(read_observations(spark, dataset))


def agg_resum_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll up reading counts by city, hour of day and condition, including null conditions."""
    counts = agg_group_count(spark, dataset)
    return counts.groupBy(*_CONDITION).agg(F.sum("readings").alias("ocorrencias"))


def mode_per_group(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the most frequent description per city, hour of day and condition."""
    description = most_frequent("weather_description", "readings").alias(
        "weather_description"
    )
    return agg_group_count(spark, dataset).groupBy(*_CONDITION).agg(description)


def join_composite_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Join each condition's count with its most frequent description."""
    counts = agg_resum_counts(spark, dataset)
    descriptions = mode_per_group(spark, dataset)
    return null_safe_join(counts, descriptions, _CONDITION)


def window_partition_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each condition's count with the total for its city and hour."""
    total = group_total("ocorrencias", gold.CITY_HOUR_KEYS)
    return agg_resum_counts(spark, dataset).withColumn("hour_total", total)


def percent_of_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each condition's percentage per city and hour, including null conditions."""
    percentage = percent("ocorrencias", "hour_total").alias("percentual")
    return window_partition_total(spark, dataset).select(*_CONDITION, percentage)
