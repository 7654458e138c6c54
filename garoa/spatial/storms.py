"""Detect storms by clustering rainy city-hours in space and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, timestamp_seconds

from garoa.functions.clock import HOUR, time_bucket
from garoa.functions.limits import all_not_null
from garoa.spatial import NEIGHBOUR_RADIUS_KM, get_city_positions
from garoa.spatial.linking import with_storm

STORM_CONDITIONS = ("Rain", "Thunderstorm")


def detect_storm_systems(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return the time span and extent of each cluster of city-hours with rain or thunderstorms."""
    city_hours = (
        readings.filter(
            all_not_null("coletado_em") & col("weather_main").isin(*STORM_CONDITIONS)
        )
        .groupBy("city_id", time_bucket("coletado_em", HOUR).alias("hour"))
        .agg(F.min("id").alias("id"))
        .join(get_city_positions(cities), "city_id")
    )
    return (
        with_storm(city_hours, radius_km)
        .groupBy("storm", "city_id")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            count("*").alias("cells"),
        )
        .groupBy("storm")
        .agg(
            timestamp_seconds(F.min("first") * HOUR).alias("first_hour"),
            min_by("city_id", struct("first", "city_id")).alias("first_city_id"),
            timestamp_seconds(F.max("last") * HOUR).alias("last_hour"),
            F.sum("cells").alias("cells"),
            count("*").alias("cities"),
        )
        .drop("storm")
    )
