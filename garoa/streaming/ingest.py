"""Streaming versions of the hourly pipeline tasks: route responses, load silver, refresh gold."""

from pyspark.sql import DataFrame

from garoa.functions.clock import UTC
from garoa.functions.limits import all_not_null
from garoa.plans import extract, gold
from garoa.plans.incremental import catch_up
from garoa.plans.load import SILVER, load_stage, get_silver_table
from garoa.plans.transform import to_readings
from garoa.schemas import READING_SCHEMA
from garoa.sources.keyed import insert_if_absent
from garoa.sources.table import Layout, Warehouse
from garoa.streaming.job import StreamJob

_DEDUP_KEYS = ("city_id", "sys_id", "coletado_em", "temperatura", "pressure")

DISTINCT_READINGS = Layout(
    "distinct_readings",
    {name: READING_SCHEMA[name] for name in _DEDUP_KEYS},
    keys=_DEDUP_KEYS,
    dated_by="coletado_em",
)


def extract_valid_readings(payloads: DataFrame) -> DataFrame:
    """Convert payloads to readings, dropping those with a null city id or timestamp."""
    return to_readings(payloads).filter(all_not_null("city_id", "coletado_em"))


def route_responses(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Build a job that lands or quarantines each response once, even if late or redelivered."""

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        extract.route(warehouse, batch, batch_label)

    return StreamJob(warehouse, "route_responses", responses, write_batch)


def ingest_silver(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Build a job that appends each payload to silver once, with a new id and its ``payload_id``."""
    silver = warehouse.table(SILVER)
    silver.add_columns({"payload_id": "bigint"})
    readings = to_readings(payloads.drop("landed_at"))
    return StreamJob(warehouse, "ingest_silver", readings, silver.append)


def refresh_gold(
    warehouse: Warehouse,
    readings: DataFrame,
    zone: str = UTC,
    order_col: str | None = None,
    silver_name: str = SILVER.name,
) -> StreamJob:
    """Build a job that appends each batch to silver and incrementally refreshes the gold tables.

    For readings without an ``id``, pass a unique column as ``order_col``. Ids are then assigned in
    that order within each batch, so tie-breaking in gold does not depend on its partitioning.
    """
    silver = get_silver_table(warehouse, silver_name)
    for layout in gold.GOLD_TABLES:
        warehouse.table(layout)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        if order_col is None:
            silver.append(batch, batch_label, arranged=silver.layout.is_arranged(batch))
        else:
            load_stage(silver, batch, order_col, batch_label)
        catch_up(warehouse, silver, zone)

    return StreamJob(warehouse, "refresh_gold", readings, write_batch)


def deduplicate_readings(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Build a job that writes each distinct reading on first arrival. Revisions count as distinct."""
    table = warehouse.table(DISTINCT_READINGS)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        insert_if_absent(table, batch.distinct(), label=batch_label)

    readings = extract_valid_readings(payloads).select(*_DEDUP_KEYS)
    return StreamJob(warehouse, "deduplicate_readings", readings, write_batch)
