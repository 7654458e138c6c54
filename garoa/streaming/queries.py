"""Queries that replay a full dataset through each streaming job in arrival order.

Each query creates a new warehouse in the session's shared folder, stops and resumes its job
between input chunks, and returns the job's final output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from garoa.functions.clock import hour_start
from garoa.plans import extract, gold
from garoa.plans.load import SILVER
from garoa.sources.dataset import TABLES, read_table
from garoa.sources.inbox import Inbox
from garoa.sources.table import Warehouse
from garoa.streaming import alerts, boards, deadlines, episodes, ingest
from garoa.streaming.job import StreamJob
from garoa.streaming.replay import split_by_arrival_time, replay

# The arrival timestamp column of each table.
_ARRIVALS = {
    "observations": "carregado_em",
    "raw_payloads": "landed_at",
    "api_requests": "scheduled_at",
    "api_responses": "received_at",
}


def _run_replay(
    spark: SparkSession, dataset: str, make_job: Callable[..., StreamJob], *tables: str
) -> Warehouse:
    """Replay ``tables`` through ``make_job(warehouse, *streams)`` and return the new warehouse."""
    warehouse = Warehouse.scratch(spark)
    source_chunks = {}
    for name in tables:
        inbox = Inbox(warehouse.root / f"inbox/{name}", TABLES[name])
        source_chunks[inbox] = split_by_arrival_time(
            read_table(spark, dataset, name), _ARRIVALS[name]
        )
    replay(
        make_job(warehouse, *(inbox.stream() for inbox in source_chunks)), source_chunks
    )
    return warehouse


def stream_refresh_gold(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream readings into silver and return the union of the four upserted gold tables.

    The insert-only pressure trend is also maintained, but is omitted as it depends on arrival order.
    """

    def make_job(warehouse: Warehouse, observations: DataFrame) -> StreamJob:
        return ingest.refresh_gold(warehouse, observations.drop("carregado_em"))

    return gold.read_gold_tables(
        _run_replay(spark, dataset, make_job, "observations"), gold.UPSERTED_TABLES
    )


def stream_route_responses(spark: SparkSession, dataset: str) -> DataFrame:
    """Count landed and quarantined responses per hour and verdict."""
    return (
        extract.read_routed_responses(
            _run_replay(spark, dataset, ingest.route_responses, "api_responses")
        )
        .groupBy(hour_start("received_at").alias("hour_start"), "verdict")
        .agg(
            count("*").alias("responses"),
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
    )


def stream_deduplicate_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return deduplicated readings, dropping redeliveries but keeping revisions."""
    warehouse = _run_replay(spark, dataset, ingest.deduplicate_readings, "raw_payloads")
    return warehouse.read(ingest.DISTINCT_READINGS.name)


def stream_current_conditions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the latest reading for each city, enriched from the catalogue."""
    make_job = partial(
        boards.current_conditions, cities=read_table(spark, dataset, "cities")
    )
    return _run_replay(spark, dataset, make_job, "raw_payloads").read(
        boards.CURRENT_CONDITIONS.name
    )


def stream_sliding_weather(spark: SparkSession, dataset: str) -> DataFrame:
    """Return temperature and gust metrics per city over 24-hour sliding windows."""
    warehouse = _run_replay(spark, dataset, boards.sliding_weather, "raw_payloads")
    return warehouse.read(boards.SLIDING_WINDOWS.name).drop("temp_sum", "temp_count")


def stream_pressure_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the pressure drop alerts that remain after all late readings are processed."""
    warehouse = _run_replay(spark, dataset, alerts.pressure_alerts, "raw_payloads")
    return warehouse.read(alerts.ALERTS.name)


def stream_rain_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each city's rain episodes, merged where a late reading connected them."""
    warehouse = _run_replay(spark, dataset, episodes.rain_sessions, "raw_payloads")
    return warehouse.read(episodes.EPISODES.name)


def stream_request_deadlines(spark: SparkSession, dataset: str) -> DataFrame:
    """Return whether each request received a successful response within 15 minutes."""
    tables = ("api_requests", "api_responses")
    warehouse = _run_replay(spark, dataset, deadlines.request_deadlines, *tables)
    return warehouse.read(deadlines.DEADLINES.name)
