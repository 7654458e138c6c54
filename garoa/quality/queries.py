"""Entry points that run each data quality check on a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from garoa.operators.columns import flatten, compute_column_profile
from garoa.plans import gold, load
from garoa.quality import audit, collection, names, payloads, readings
from garoa.schemas import PAYLOAD_SCHEMA
from garoa.sources.dataset import read_observations, read_table
from garoa.sources.table import Warehouse


def payload_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the data type and non-null count of each flattened payload field."""
    return compute_column_profile(
        flatten(read_table(spark, dataset, "raw_payloads").select(*PAYLOAD_SCHEMA))
    )


def payload_preview(spark: SparkSession, dataset: str, rows: int = 5) -> DataFrame:
    """Return a flattened preview of the first ``rows`` raw payloads."""
    raw_df = read_table(spark, dataset, "raw_payloads").drop("landed_at")
    return flatten(raw_df.orderBy("payload_id").limit(rows), "_")


def payload_schema_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """List every field and JSON type the API has sent, to detect new fields and type changes."""
    return payloads.detect_schema_drift(read_table(spark, dataset, "api_responses"))


def secondary_conditions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the weather conditions dropped by keeping only each payload's primary condition."""
    return payloads.count_secondary_conditions(
        read_table(spark, dataset, "raw_payloads")
    )


def api_health_hourly(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize API responses by hour and status code."""
    return collection.summarize_api_health(read_table(spark, dataset, "api_responses"))


def poll_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile scheduled requests with the response log to find polls that produced no reading."""
    return collection.reconcile_polls(
        read_table(spark, dataset, "api_requests"),
        read_table(spark, dataset, "api_responses"),
    )


def request_city_resolution(spark: SparkSession, dataset: str) -> DataFrame:
    """Resolve each requested place to a city to find misspelled and ambiguous place names."""
    return collection.resolve_places(
        read_table(spark, dataset, "api_requests"),
        read_table(spark, dataset, "api_responses"),
    )


def collection_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find each city's collection gaps longer than four hours, including ongoing ones."""
    return collection.find_gaps(read_observations(spark, dataset))


def daily_completeness(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute reading counts and hourly coverage per city and day."""
    return collection.compute_completeness(read_observations(spark, dataset))


def load_lateness_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the latency between collection and load, per load date and country."""
    return collection.compute_load_latency(read_observations(spark, dataset))


def approx_distinct_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct readings and stations from sketches, per load date and cumulatively."""
    sketch_table = Warehouse.scratch(spark).table(collection.LOAD_SKETCHES)
    collection.record_load_sketches(
        sketch_table, read_observations(spark, dataset), "history"
    )
    return collection.estimate_distinct_counts(sketch_table.read())


def reading_range_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the range check and return one row per rule violation in the quarantine table."""
    observations_df = read_observations(spark, dataset)
    quarantined_df = readings.split_by_range(Warehouse.scratch(spark), observations_df)
    return quarantined_df.select("id", inline("broken_rules"))


def temperature_spikes(spark: SparkSession, dataset: str) -> DataFrame:
    """Find readings whose temperature is far above or far below both adjacent readings."""
    return readings.detect_spikes(read_observations(spark, dataset))


def stuck_sensor_runs(spark: SparkSession, dataset: str) -> DataFrame:
    """Find runs of consecutive readings in which a station reported the same temperature."""
    return readings.detect_stuck_runs(read_observations(spark, dataset))


def city_name_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build, save and return the SCD Type 2 history of each city's name."""
    history_df = names.build_name_history(read_observations(spark, dataset))
    return Warehouse.scratch(spark).save("city_name_history", history_df).read()


def city_name_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find shared names and variant spellings that merge or split cities in name-keyed gold tables."""
    return names.find_name_conflicts(read_observations(spark, dataset))


def gold_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Build gold from the history, load staged rows into silver, then audit gold for staleness."""
    warehouse = Warehouse.scratch(spark)
    silver = warehouse.table(load.SILVER)
    load.import_history(silver, read_observations(spark, dataset))
    gold.refresh(warehouse, silver.read())
    load.load_stage(
        silver, read_table(spark, dataset, "staged_observations"), "stage_id", "stage"
    )
    return audit.audit_gold(warehouse, silver.read())
