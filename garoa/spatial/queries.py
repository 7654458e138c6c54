"""Entry points for running the spatial jobs on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from garoa.sources.dataset import read_observations, read_table
from garoa.spatial import storms, temperature, tracks


def _load_readings_and_cities(
    spark: SparkSession, dataset: str
) -> tuple[DataFrame, DataFrame]:
    return read_observations(spark, dataset), read_table(spark, dataset, "cities")


def neighbour_temperature_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each city's daily mean with those of nearby cities to detect biased stations."""
    return temperature.check_against_neighbours(
        *_load_readings_and_cities(spark, dataset)
    )


def nearest_reporting_cities(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the three nearest reporting cities to use as fallbacks for each catalogue city."""
    return temperature.find_fallback_cities(*_load_readings_and_cities(spark, dataset))


def temperature_grid(spark: SparkSession, dataset: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a half-degree grid."""
    return temperature.interpolate_grid(*_load_readings_and_cities(spark, dataset))


def spatial_fill_temperature(spark: SparkSession, dataset: str) -> DataFrame:
    """Impute missing daily temperatures for cities transitively connected to a reporting city."""
    return temperature.impute_from_neighbours(
        *_load_readings_and_cities(spark, dataset)
    )


def storm_systems(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster rainy hours of neighbouring cities into storms, with their extent and duration."""
    return storms.detect_storm_systems(*_load_readings_and_cities(spark, dataset))


def storm_tracks(spark: SparkSession, dataset: str) -> DataFrame:
    """Track the hourly position, speed and next cities of areas of rain and falling pressure."""
    return tracks.track_storms(*_load_readings_and_cities(spark, dataset))
