"""Sessionize rain readings into episodes, which late-arriving readings can extend or merge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    timestamp_seconds,
    unix_seconds,
)

from garoa.functions.clock import HOUR, date_of, seconds_between, time_bucket
from garoa.functions.labels import RAIN_CONDITIONS
from garoa.sources.table import Layout, Warehouse, collect_date_partitions
from garoa.streaming.ingest import extract_valid_readings
from garoa.streaming.job import StreamJob

EPISODES = Layout(
    "rain_episodes",
    {
        "city_id": "bigint",
        "episode_start": "timestamp",
        "episode_end": "timestamp",
        "readings": "bigint",
        "thunder": "boolean",
    },
    dated_by="episode_end",
)


def _merge_episodes(episodes: DataFrame, *group_cols: Column | str) -> DataFrame:
    merged = episodes.groupBy("city_id", *group_cols).agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("readings").alias("readings"),
        bool_or("thunder").alias("thunder"),
    )
    return merged.select(*EPISODES.columns)


def rain_sessions(
    warehouse: Warehouse, payloads: DataFrame, max_gap: int = 2 * HOUR
) -> StreamJob:
    """Build a job that sessionizes each city's rain readings into episodes.

    Each rain reading starts as its own episode and is merged with any within ``max_gap`` seconds.
    Stored episodes that ended well before the batch's earliest reading are not scanned.
    """
    episodes = warehouse.table(EPISODES)
    city_window = Window.partitionBy("city_id").orderBy("episode_start")
    previous_end = F.max("episode_end").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        lookback_start = timestamp_seconds(unix_seconds("episode_start") - max_gap)
        affected_dates = episodes.periods_from(
            collect_date_partitions(batch, date_of(lookback_start))
        )
        # Readings in the same max_gap bucket share an episode, so pre-aggregate to reduce skew.
        batch_episodes = _merge_episodes(batch, time_bucket("episode_start", max_gap))
        sessionized = (
            episodes.read(affected_dates)
            .unionByName(batch_episodes)
            .withColumn(
                "opens", seconds_between(previous_end, "episode_start") > max_gap
            )
            .withColumn("chain", count_if("opens").over(city_window))
        )
        episodes.overwrite(
            _merge_episodes(sessionized, "chain"), affected_dates, batch_label
        )

    rain_readings = extract_valid_readings(payloads).filter(
        col("weather_main").isin(*RAIN_CONDITIONS)
    )
    initial_episodes = rain_readings.selectExpr(
        "city_id",
        "coletado_em AS episode_start",
        "coletado_em AS episode_end",
        "1 AS readings",
        "weather_main = 'Thunderstorm' AS thunder",
    )
    return StreamJob(warehouse, "rain_sessions", initial_episodes, write_batch)
