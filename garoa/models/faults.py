"""Rank stations by anomaly score to detect sensor faults.

A set of fault indicators is computed per station. Each indicator's baseline (median and scale) is
estimated across all stations from quartiles, which are robust to a few faulty stations.

Bias and drift are offsets from a reference (the ``witness`` column): nearby stations, the station's
own feels-like temperatures, or the whole network. The estimate with the largest magnitude is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    max_by,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from garoa.functions.clock import DAY, hour_of, count_distinct_hours, time_bucket
from garoa.functions.geo import grid_cell_id
from garoa.functions.limits import all_not_null, null_if_out_of_range, is_within_limits
from garoa.functions.numeric import abs_diff
from garoa.models.forecasts import with_predicted_feels_like
from garoa.operators.columns import union_by_name
from garoa.operators.neighbourhoods import with_neighbour_median
from garoa.operators.numbering import number_rows
from garoa.quality.readings import RANGE_RULES, STATION_KEYS
from garoa.session import checkpoint_reliably
from garoa.spatial import NEIGHBOUR_RADIUS_KM, get_city_positions

# Each indicator's minimum scale. A floor is needed because some are zero for most stations.
FAULT_INDICATORS = {
    "temperature_bias": 0.5,
    "temperature_drift": 0.5,
    "humidity_bias": 3.0,
    "pressure_bias": 1.0,
    "stuck_share": 0.01,
    "impossible_share": 0.01,
    "inconsistent_share": 0.01,
}

# Standard atmosphere lapse rate, in degrees per metre of altitude.
LAPSE_RATE = 0.0065

# The daily means that are compared between neighbours.
_COMPARED_MEASURES = ["temperature", "humidity", "pressure"]
# Weather and seasons differ between distant stations, so drift relative to the network only counts
# beyond a tolerance of this many standard errors plus this many degrees.
_WEATHER_ERRORS = 3.0
_SEASON_DEGREES = 2.0
# Tolerance, in degrees, between the feels-like temperature and what the other measures predict.
_INCONSISTENCY_THRESHOLD = 3.0
# Pseudocounts of fault-free readings and days, which shrink small-sample estimates towards zero.
_PRIOR_READINGS = 24
_PRIOR_DAYS = 3
# The score, in standard deviations, that maps to a fault likelihood of 0.5.
_EVEN_ODDS_SCORE = 5.0
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _smoothed_ratio(count: Column, total: Column, prior: int) -> Column:
    return count / (total + prior)


def _diurnal_offset(readings: DataFrame, measure: Column) -> Column:
    """Return a measure's network-wide mean offset from its daily mean at a reading's local hour."""
    local_hour = hour_of("coletado_em", zeroifnull("fuso_horario"))
    hourly_means = dict(
        readings.groupBy(local_hour).agg(avg(measure)).dropna().collect()
    )
    daily_mean = sum(hourly_means.values()) / max(len(hourly_means), 1)
    return lit([hourly_means.get(hour, daily_mean) - daily_mean for hour in range(24)])[
        local_hour
    ]


def _aggregate_station_days(readings: DataFrame, full_day_hours: int) -> DataFrame:
    """Aggregate per station-day, with a coverage ``weight`` and diurnally adjusted means."""
    temperature = null_if_out_of_range("temperatura")
    humidity = null_if_out_of_range("humidity")
    valid_hours = count_distinct_hours(
        when(is_within_limits("temperatura"), col("coletado_em"))
    )
    return readings.groupBy(
        *STATION_KEYS, time_bucket("coletado_em", DAY).alias("day")
    ).agg(
        F.count("*").alias("readings"),
        count_if(~is_within_limits(*RANGE_RULES.values())).alias("impossible"),
        least(count_distinct_hours("coletado_em") / full_day_hours, lit(1.0)).alias(
            "weight"
        ),
        least(F.pow(valid_hours / full_day_hours, 4), lit(1.0)).alias("flat_weight"),
        (F.max(temperature) == F.min(temperature)).alias("flat"),
        avg(temperature - _diurnal_offset(readings, temperature)).alias("temperature"),
        avg(humidity - _diurnal_offset(readings, humidity)).alias("humidity"),
        avg(null_if_out_of_range("pressure")).alias("pressure"),
    )


def _temporal_indicators(station_days: DataFrame) -> DataFrame:
    """Compute out-of-range and stuck-temperature rates, down-weighting days with low coverage."""
    stuck_days = F.sum(when(col("flat"), col("flat_weight")).otherwise(0.0))
    return station_days.groupBy(*STATION_KEYS).agg(
        F.sum("readings").alias("readings"),
        _smoothed_ratio(F.sum("impossible"), F.sum("readings"), _PRIOR_READINGS).alias(
            "impossible_share"
        ),
        _smoothed_ratio(stuck_days, F.sum("flat_weight"), _PRIOR_DAYS).alias(
            "stuck_share"
        ),
    )


def _compare_with_feels_like(readings: DataFrame, full_day_hours: int) -> DataFrame:
    """Estimate each station-day's temperature offset as predicted minus reported feels-like.

    A persistent ``offset`` indicates bias or drift. ``misfits`` counts the outliers around it.
    """
    day_keys = [*STATION_KEYS, "day"]
    day_window = Window.partitionBy(*day_keys)
    outlier_count = when(
        abs_diff("degrees", "offset") > _INCONSISTENCY_THRESHOLD, col("count")
    )
    return (
        with_predicted_feels_like(readings, learn_where=lit(True))
        .withColumn("excess", col("predicted") - col("feels_like"))
        .filter(all_not_null("excess"))
        .groupBy(
            *STATION_KEYS,
            time_bucket("coletado_em", DAY).alias("day"),
            rint("excess").alias("degrees"),
        )
        .agg(F.count("*").alias("count"), F.sum("excess").alias("excess"))
        .withColumn(
            "offset", F.sum("excess").over(day_window) / F.sum("count").over(day_window)
        )
        .groupBy(*day_keys, "offset")
        .agg(
            F.sum("count").alias("checked"),
            zeroifnull(F.sum(outlier_count)).alias("misfits"),
        )
        .withColumn("weight", least(col("checked") / full_day_hours, lit(1.0)))
        .withColumns({"witness": lit("felt"), "measure": lit("temperature")})
    )


def _compare_with_neighbours(
    station_days: DataFrame, cities: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each daily mean's ``offset`` from the median of its neighbours.

    Missing altitudes are imputed with the grid cell's mean altitude.
    """
    positions = get_city_positions(cities, "altitude").withColumn(
        "area", grid_cell_id("site", radius_km)
    )
    area_altitudes = positions.groupBy("area").agg(
        avg("altitude").alias("area_altitude")
    )
    altitude = coalesce("altitude", "area_altitude", lit(0.0))
    daily_means = checkpoint_reliably(
        station_days.join(positions.join(area_altitudes, "area"), "city_id")
        .withColumn("temperature", col("temperature") + LAPSE_RATE * altitude)
        .unpivot(
            [*STATION_KEYS, "site", "day", "weight"],
            _COMPARED_MEASURES,
            "measure",
            "mean",
        )
        .filter(all_not_null("mean"))
    )
    return (
        with_neighbour_median(daily_means, "mean", radius_km, ["day", "measure"])
        # With only two stations, the offset cannot be attributed to either one.
        .filter(col("neighbours") >= 2)
        .withColumn("offset", col("mean") - col("neighbour_median"))
        .withColumn("witness", lit("neighbours"))
    )


def _compare_with_network(station_days: DataFrame) -> DataFrame:
    """Compute the ``offset`` of each station's daily temperature anomaly from the network's."""
    baseline = avg("temperature").over(Window.partitionBy(*STATION_KEYS))
    anomalies = station_days.filter(all_not_null("temperature")).withColumn(
        "anomaly", col("temperature") - baseline
    )
    network_anomalies = anomalies.groupBy("day").agg(avg("anomaly").alias("everywhere"))
    return (
        anomalies.join(network_anomalies, "day")
        .withColumn("offset", col("anomaly") - col("everywhere"))
        .withColumns({"witness": lit("network"), "measure": lit("temperature")})
    )


def _estimate_bias_and_drift(*comparisons: DataFrame) -> DataFrame:
    """Estimate each station's bias (weighted mean offset) and drift (fitted change over its days)."""
    series_keys = [*STATION_KEYS, "witness", "measure"]
    offsets = union_by_name(
        df.select(*series_keys, "day", "offset", "weight") for df in comparisons
    )
    day = col("day").cast("double")
    offset = col("offset")
    total_weight = F.sum("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("weight") * value) / total_weight

    def covariance(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    span = F.max(day) - F.min(day)
    shrinkage = _smoothed_ratio(total_weight, total_weight, _PRIOR_DAYS)
    slope = when(span > 0, try_divide(covariance(day, offset), covariance(day, day)))
    residual_variance = covariance(offset, offset) - slope * covariance(day, offset)
    std_error = span * sqrt(
        F.abs(try_divide(residual_variance, total_weight * covariance(day, day)))
    )
    is_network = col("witness") == "network"
    tolerance = when(
        is_network, _WEATHER_ERRORS * std_error + _SEASON_DEGREES
    ).otherwise(0.0)
    drift = signum(slope) * greatest(
        F.abs(slope) * span * shrinkage - tolerance, lit(0.0)
    )
    bias = when(~is_network, weighted_mean(offset) * shrinkage)

    def max_by_magnitude(metric: str, measure: str) -> Column:
        magnitude = when(col("measure") == measure, F.abs(metric))
        return max_by(metric, magnitude).alias(f"{measure}_{metric}")

    return (
        offsets.groupBy(*series_keys)
        .agg(bias.alias("bias"), drift.alias("drift"))
        .groupBy(*STATION_KEYS)
        .agg(
            *(max_by_magnitude("bias", measure) for measure in _COMPARED_MEASURES),
            max_by_magnitude("drift", "temperature"),
        )
    )


def rank_stations(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    full_day_hours: int = 6,
) -> DataFrame:
    """Return one row per station with its fault indicators, ranked by descending anomaly score.

    ``score`` is the Euclidean norm of the robust z-scores of all ``FAULT_INDICATORS``, and
    ``main_symptom`` is its largest contributor. ``fault_likelihood`` maps the score to the range 0
    to 1; it is uncalibrated because there are no repair records to train on. An indicator is null
    if it cannot be measured, such as the humidity bias of a station without neighbours. All days
    are included, but those covering fewer than ``full_day_hours`` hours are down-weighted.
    """
    keyed_readings = readings.filter(all_not_null("city_id", "coletado_em"))
    station_days = checkpoint_reliably(
        _aggregate_station_days(keyed_readings, full_day_hours)
    )
    feels_like = checkpoint_reliably(
        _compare_with_feels_like(keyed_readings, full_day_hours)
    )
    inconsistent_share = _smoothed_ratio(
        F.sum("misfits"), F.sum("checked"), _PRIOR_READINGS
    )
    indicator_dfs = [
        _temporal_indicators(station_days),
        feels_like.groupBy(*STATION_KEYS).agg(
            inconsistent_share.alias("inconsistent_share")
        ),
        _estimate_bias_and_drift(
            feels_like,
            _compare_with_neighbours(station_days, cities, radius_km),
            _compare_with_network(station_days),
        ),
    ]
    stations = checkpoint_reliably(
        union_by_name(indicator_dfs)
        .groupBy(*STATION_KEYS)
        .agg(
            *(
                F.round(F.max(name), 6).alias(name)
                for name in ("readings", *FAULT_INDICATORS)
            )
        )
    )

    all_quartiles = stations.approxQuantile(
        list(FAULT_INDICATORS), [0.25, 0.5, 0.75], 0.001
    )
    z_scores = {}
    for (name, min_scale), quartiles in zip(FAULT_INDICATORS.items(), all_quartiles):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, min_scale)
        z_scores[name] = zeroifnull(F.abs(col(name) - median) / scale)

    score = sqrt(sum(z * z for z in z_scores.values()))
    named_scores = [
        struct(z.alias("excess"), lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    scored = stations.withColumns(
        {
            "score": score,
            "order": -score,
            "fault_likelihood": 1 / (1 + exp(_EVEN_ODDS_SCORE - score)),
            "main_symptom": greatest(*named_scores)["name"],
        }
    )
    return number_rows(scored, ["order", *STATION_KEYS], "rank").select(
        "rank",
        *STATION_KEYS,
        "readings",
        "fault_likelihood",
        "score",
        "main_symptom",
        *FAULT_INDICATORS,
    )
