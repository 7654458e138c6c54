"""Query entry points that run each climate report on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from garoa.climate import (
    conditions,
    daily,
    precipitation,
    pressure,
    resampling,
    summaries,
)
from garoa.plans.recovery import readings_with_precipitation
from garoa.sources.dataset import read_observations, read_table
from garoa.sources.table import Warehouse


def city_daily_dashboard(spark: SparkSession, dataset: str) -> DataFrame:
    """Build, save and return the dashboard table, with one row per city and day."""
    dashboard_df = summaries.build_dashboard(read_observations(spark, dataset))
    return Warehouse.scratch(spark).save("city_daily_dashboard", dashboard_df).read()


def climate_rollup(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll up monthly temperature and wet weather metrics by city, by country and overall."""
    return summaries.rollup(read_observations(spark, dataset))


def diurnal_profile_local(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each city's diurnal profile by local hour."""
    return summaries.compute_diurnal_profile(read_observations(spark, dataset))


def wind_rose(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute wind frequency and speed by city and direction."""
    return summaries.wind_rose(read_observations(spark, dataset))


def day_night_contrast(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare daytime and night-time temperatures per city and local day."""
    return summaries.compute_day_night_contrast(read_observations(spark, dataset))


def feels_like_drivers(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare feels-like and measured temperatures by temperature, humidity and wind."""
    return summaries.compute_feels_like_diff_by_weather(
        read_observations(spark, dataset)
    )


def amplitude_by_cloud_cover(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the daily temperature range by country and cloud cover class."""
    return summaries.compute_amplitude_by_cloud_cover(read_observations(spark, dataset))


def daily_precipitation(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute daily rain and snow totals per city from accepted API responses."""
    responses_df = read_table(spark, dataset, "api_responses")
    return precipitation.compute_daily_totals(
        readings_with_precipitation(responses_df, spans=("1h", "3h"))
    )


def approx_temperature_percentiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate temperature percentiles per country, by day and overall."""
    return summaries.estimate_temperature_percentiles(read_observations(spark, dataset))


def approx_frequent_conditions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 20 most frequent (city, weather description) pairs."""
    return conditions.get_top_conditions(read_observations(spark, dataset))


def sample_readings_by_condition(
    spark: SparkSession, dataset: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample that covers rare conditions and small countries."""
    return summaries.stratified_sample(read_observations(spark, dataset), seed=seed)


def daily_city_ranking(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank each country's five hottest and five coldest cities per day."""
    cities_df = read_table(spark, dataset, "cities")
    return daily.rank_cities(read_observations(spark, dataset), cities_df)


def rolling_temperature_anomaly(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each city's daily temperature anomaly against the preceding week."""
    return daily.compute_rolling_anomaly(read_observations(spark, dataset))


def temperature_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the days on which a city set a record high or low."""
    return daily.find_record_temperatures(read_observations(spark, dataset))


def heat_and_cold_waves(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect heat and cold waves of at least three days, using per-city thresholds."""
    return daily.detect_temperature_waves(read_observations(spark, dataset))


def hourly_resample(spark: SparkSession, dataset: str) -> DataFrame:
    """Resample each city's temperature to an hourly grid, interpolating short gaps."""
    return resampling.resample_hourly_temperatures(read_observations(spark, dataset))


def time_weighted_daily_temperature(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute time-weighted daily mean temperatures."""
    return resampling.compute_time_weighted_means(read_observations(spark, dataset))


def pressure_tendency_3h(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the pressure change over a fixed three-hour lookback."""
    return pressure.compute_tendency(read_observations(spark, dataset))


def pressure_alert_skill(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute how often each pressure trend was followed by wet weather."""
    return pressure.compute_alert_skill(read_observations(spark, dataset))


def smoothed_pressure(spark: SparkSession, dataset: str) -> DataFrame:
    """Smooth each city's pressure with an exponential moving average (three-hour half-life)."""
    return pressure.compute_pressure_ema(read_observations(spark, dataset))


def condition_spells(spark: SparkSession, dataset: str) -> DataFrame:
    """Sessionize each city's readings into runs of the same condition."""
    return conditions.sessionize_conditions(read_observations(spark, dataset))


def condition_transitions(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute counts and probabilities of hourly condition transitions per city."""
    return conditions.compute_transitions(read_observations(spark, dataset))


def condition_outlook(spark: SparkSession, dataset: str) -> DataFrame:
    """Forecast each city's condition probabilities for the next 12 hours."""
    return conditions.forecast_conditions(read_observations(spark, dataset))
