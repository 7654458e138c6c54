"""Forecast models trained on readings before a cutoff time and applied to those from then on."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    exp,
    pmod,
    sin,
    sqrt,
    timestamp_seconds,
)

from garoa.functions.clock import HOUR, time_bucket
from garoa.functions.labels import is_wet
from garoa.functions.limits import (
    all_not_null,
    null_if_out_of_range,
    is_within_limits,
    is_valid_reading,
)
from garoa.functions.numeric import abs_diff
from garoa.models.regression import fit_linear, fit_logistic
from garoa.session import checkpoint_reliably

# Features are centred on these values, so a missing hourly measurement is imputed as typical.
_TYPICAL_VALUES = {
    "pressure": 1013,
    "humidity": 70,
    "nuvens_cobertura": 50,
    "vento_velocidade": 3,
}


def with_predicted_feels_like(readings: DataFrame, learn_where: Column) -> DataFrame:
    """Return readings with valid temperature, humidity and wind, plus ``predicted`` feels-like.

    The model is trained on the rows matching ``learn_where``. Humid air feels warmer in
    proportion to its vapour pressure, and wind chill is stronger at lower temperatures.
    """
    temperature = col("temperatura")
    wind = col("vento_velocidade")
    # Saturation vapour pressure in hPa, from the Magnus formula.
    saturation = 6.112 * exp(17.62 * temperature / (243.12 + temperature))
    derived_features = {
        "vapour": col("humidity") / 100 * saturation,
        "chill": temperature * sqrt(wind),
    }
    base_features = ["temperatura", "humidity", "vento_velocidade"]
    features_df = readings.filter(is_within_limits(*base_features)).withColumns(
        derived_features
    )
    feels_like_delta = null_if_out_of_range("feels_like") - temperature
    model = fit_linear(
        features_df.filter(learn_where),
        [*base_features, *derived_features],
        feels_like_delta,
    )
    return features_df.withColumn("predicted", temperature + model.score()).drop(
        *derived_features
    )


def feels_like(readings: DataFrame, start: Column) -> DataFrame:
    """Predict the feels-like temperature of readings from ``start`` on, trained on earlier ones."""
    predictions = with_predicted_feels_like(readings, col("coletado_em") < start)
    return predictions.filter(col("coletado_em") >= start).select(
        "id", "temperatura", "feels_like", "predicted"
    )


def _aggregate_by_city_hour(readings: DataFrame, **aggregates: Column) -> DataFrame:
    hourly_df = readings.groupBy(
        "city_id", time_bucket("coletado_em", HOUR).alias("hour")
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return hourly_df.withColumn("hour_start", timestamp_seconds(col("hour") * HOUR))


def _hour_window(start_offset: int, end_offset: int) -> Window:
    """Return a per-city range window between two offsets from the current hour, inclusive."""
    return (
        Window.partitionBy("city_id")
        .orderBy("hour")
        .rangeBetween(start_offset, end_offset)
    )


def _label_known_before(start: Column, hours_ahead: int) -> Column:
    """Check that an hour's label was known before ``start``, to avoid leakage in training."""
    return timestamp_seconds((col("hour") + hours_ahead + 1) * HOUR) <= start


def temperature(readings: DataFrame, start: Column, hours_ahead: int = 6) -> DataFrame:
    """Forecast the temperature ``hours_ahead`` hours after each city-hour from ``start`` on.

    A single linear model for all cities predicts the temperature change. Features include the
    change at this time of day over the past week, recent anomalies and, for cities without
    history, the sun's position. No feature uses data from after its own hour.
    """
    if not 0 < hours_ahead <= 24:
        raise ValueError("hours_ahead must be from 1 to 24")
    hourly_df = _aggregate_by_city_hour(
        readings.filter(is_valid_reading("temperatura")),
        temp_now=avg("temperatura"),
        clouds=avg(null_if_out_of_range("nuvens_cobertura")) / 100 - 0.5,
        days_east=coalesce(
            F.max("longitude") / 360, F.max("fuso_horario") / (24 * HOUR)
        ),
    ).withColumn(
        "actual", F.max("temp_now").over(_hour_window(hours_ahead, hours_ahead))
    )

    change = col("actual") - col("temp_now")
    past_week = (
        Window.partitionBy("city_id", pmod("hour", 24))
        .orderBy("hour")
        .rangeBetween(-7 * 24, -24)
    )
    history_features = {
        "usual_change": F.sum(change).over(past_week)
        / (count(change).over(past_week) + 1),
        "novelty": 1 / (count(change).over(past_week) + 1),
        "anomaly": col("temp_now") - avg("temp_now").over(past_week),
    }
    sun_angle = 2 * math.pi * (pmod("hour", 24) / 24 + col("days_east"))
    derived_features = {
        "sun_sine": col("novelty") * sin(sun_angle),
        "sun_cosine": col("novelty") * cos(sun_angle),
        "clouded_change": col("clouds") * col("usual_change"),
        "sudden_anomaly": col("anomaly") - avg("anomaly").over(_hour_window(-3, 0)),
        "lasting_anomaly": avg("anomaly").over(_hour_window(-23, 0)),
    }
    features_df = checkpoint_reliably(
        hourly_df.withColumns(history_features).withColumns(derived_features)
    )

    train_df = features_df.filter(_label_known_before(start, hours_ahead))
    model = fit_linear(
        train_df, ["clouds", *history_features, *derived_features], change
    )
    forecast = (col("temp_now") + model.score()).alias("forecast")
    return features_df.filter(col("hour_start") >= start).select(
        "city_id", "hour_start", "temp_now", "actual", forecast
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a no-change baseline."""
    return forecasts.agg(
        count("actual").alias("verified_hours"),
        avg(abs_diff("forecast", "actual")).alias("forecast_error"),
        avg(abs_diff("temp_now", "actual")).alias("baseline_error"),
    )


def rain_onset(readings: DataFrame, start: Column, hours_ahead: int = 3) -> DataFrame:
    """Predict the ``probability`` of rain onset for each dry city-hour from ``start`` on.

    Uses logistic regression on pressure, humidity, cloud and wind, their changes and recent rain.
    """
    hourly_df = _aggregate_by_city_hour(
        readings.filter(all_not_null("city_id", "coletado_em", "weather_main")),
        wet=bool_or(is_wet()),
        clear=avg((col("weather_main") == "Clear").cast("double")),
        **{
            name: avg(null_if_out_of_range(name)) - typical
            for name, typical in _TYPICAL_VALUES.items()
        },
    )
    history_features = {
        **{
            f"{name}_rise": col(name) - avg(name).over(_hour_window(-3, -1))
            for name in _TYPICAL_VALUES
        },
        "pressure_swing": col("pressure") - avg("pressure").over(_hour_window(-12, -1)),
        "just_wet": avg(col("wet").cast("double")).over(_hour_window(-3, -1)),
        "lately_wet": avg(col("wet").cast("double")).over(_hour_window(-12, -1)),
    }
    turned_wet = bool_or("wet").over(_hour_window(1, hours_ahead))
    features_df = hourly_df.withColumns({**history_features, "turned_wet": turned_wet})
    dry_df = checkpoint_reliably(features_df.filter(~col("wet")))

    train_df = dry_df.filter(_label_known_before(start, hours_ahead))
    model = fit_logistic(
        train_df, ["clear", *_TYPICAL_VALUES, *history_features], col("turned_wet")
    )
    return dry_df.filter(col("hour_start") >= start).select(
        "city_id", "hour_start", "turned_wet", model.probability().alias("probability")
    )
