"""Queries that fit each model to a dataset. Predictions cover the days from ``start`` on."""

import logging

from pyspark.sql import DataFrame, SparkSession

from garoa.functions.clock import midnight
from garoa.models import climates, faults, forecasts, normals
from garoa.sources.dataset import read_observations, read_table

log = logging.getLogger(__name__)

# Default start date of the holdout period, which is excluded from training.
HELD_OUT = "2018-11-12"


def clipped_temperature_normals(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each city's normal temperature per hour of day, excluding outliers."""
    return normals.compute_clipped_normals(read_observations(spark, dataset))


def fit_daily_cycle(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit the mean level, amplitude and peak hour of each city's daily temperature cycle."""
    return normals.fit_daily_cycles(read_observations(spark, dataset))


def learn_feels_like(
    spark: SparkSession, dataset: str, start: str = HELD_OUT
) -> DataFrame:
    """Predict feels-like temperatures from temperature, humidity and wind."""
    return forecasts.feels_like(read_observations(spark, dataset), midnight(start))


def forecast_temperature(
    spark: SparkSession, dataset: str, start: str = HELD_OUT
) -> DataFrame:
    """Return six-hour temperature forecasts with the actual values, and log the forecast error."""
    forecast_df = forecasts.temperature(
        read_observations(spark, dataset), midnight(start)
    )
    log.info(
        "Over %s city-hours, the mean absolute error is %s, against %s for expecting no change",
        *forecasts.compute_forecast_errors(forecast_df).first(),
    )
    return forecast_df


def predict_rain_onset(
    spark: SparkSession, dataset: str, start: str = HELD_OUT
) -> DataFrame:
    """Return each dry city-hour's probability of rain within three hours, with the outcome."""
    return forecasts.rain_onset(read_observations(spark, dataset), midnight(start))


def cluster_city_climates(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster cities into five climate types."""
    return climates.cluster_climates(read_observations(spark, dataset))


def detect_faulty_stations(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank stations by likelihood of sensor drift or failure."""
    cities = read_table(spark, dataset, "cities")
    return faults.rank_stations(read_observations(spark, dataset), cities)
