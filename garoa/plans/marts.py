"""DataFrame transformations that compute the five gold tables from readings.

Cities are grouped by exact ``city_nome``; pass ``city`` to use other key columns. Dates and hours
are in the time zone ``zone``. Readings with a null timestamp are dropped. All others are included,
even duplicates and outliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from garoa.functions.clock import UTC, date_of, hour_of
from garoa.functions.labels import STABLE_THRESHOLD_HPA, trend_label
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import abs_diff, percent, round_half_up
from garoa.operators.groups import (
    max_by_measure,
    min_by_measure,
    most_frequent,
    group_total,
)
from garoa.operators.series import repartition_by_day, with_previous

CITY = ("city_nome",)

# Skew threshold: the maximum number of readings per city and day to sort in a single task.
MAX_DAY_READINGS = 1_000_000


def aggregate_by_city_day(
    readings: DataFrame,
    aggregates: Sequence[Column],
    zone: str = UTC,
    city: Sequence[str] = CITY,
) -> DataFrame:
    """Aggregate readings by city and date. Aggregates for several tables can share a single pass."""
    timestamped = readings.filter(all_not_null("coletado_em"))
    return timestamped.groupBy(*city, date_of("coletado_em", zone).alias("data")).agg(
        *aggregates
    )


def temperature_aggregates() -> list[Column]:
    return [
        round_half_up(avg("temperatura")).alias("temp_media"),
        F.max("temperatura").alias("temp_max"),
        F.min("temperatura").alias("temp_min"),
    ]


def amplitude_aggregates(zone: str = UTC) -> list[Column]:
    """Return the ``thermal_amplitude`` aggregates, for use in an aggregation that already sorts."""
    hottest_at = max_by_measure("coletado_em", "temperatura", "coletado_em")
    coldest_at = min_by_measure("coletado_em", "temperatura", "coletado_em")
    return [
        (F.max("temperatura") - F.min("temperatura")).alias("amplitude"),
        hour_of(hottest_at, zone).alias("hora_mais_quente"),
        F.max("temperatura").alias("temp_mais_quente"),
        hour_of(coldest_at, zone).alias("hora_mais_fria"),
        F.min("temperatura").alias("temp_mais_fria"),
    ]


def feels_like_aggregates(zone: str = UTC, nulls_first: bool = False) -> list[Column]:
    temp_diff = abs_diff("temperatura", "feels_like")
    reading = struct("coletado_em", "weather_description")
    peak = max_by_measure(
        reading, temp_diff, "coletado_em", "id", nulls_first=nulls_first
    )
    return [
        round_half_up(avg(temp_diff)).alias("diff_media"),
        round_half_up(F.max(temp_diff)).alias("diff_max"),
        hour_of(peak["coletado_em"], zone).alias("hora_maior_divergencia"),
        peak["weather_description"].alias("condicao_maior_divergencia"),
    ]


def daily_temperature(
    readings: DataFrame, zone: str = UTC, city: Sequence[str] = CITY
) -> DataFrame:
    """Compute the mean, maximum and minimum ``temperatura`` per city and day."""
    return aggregate_by_city_day(readings, temperature_aggregates(), zone, city)


def thermal_amplitude(
    readings: DataFrame,
    zone: str = UTC,
    city: Sequence[str] = CITY,
    nulls_first: bool = False,
) -> DataFrame:
    """Compute the temperature range per city and day, and the first hour of each extreme.

    Aggregating numeric extremes per hour avoids the sort that selecting a reading would require.
    With ``nulls_first``, the first reading with a null temperature determines the hottest hour.
    """

    def aggregate_by_hour(agg_func: str) -> Column:
        hourly_exprs = (
            f"{agg_func}(temperatura) FILTER (WHERE hora = {hour})"
            for hour in range(24)
        )
        return expr(f"array({', '.join(hourly_exprs)})")

    def find_first_hour(hourly_col: str, value: Column) -> Column:
        return coalesce(
            array_position(hourly_col, value).cast("int") - 1, col("unmeasured")
        )

    first_null_hour = F.min(when(isnull("temperatura"), col("hora"))).alias(
        "unmeasured"
    )
    aggregates = [
        aggregate_by_hour("max").alias("highs"),
        aggregate_by_hour("min").alias("lows"),
        first_null_hour,
    ]
    with_hour = readings.withColumn("hora", hour_of("coletado_em", zone))
    max_temp = array_max("highs")
    min_temp = array_min("lows")
    hottest_hour = find_first_hour("highs", max_temp)
    return aggregate_by_city_day(with_hour, aggregates, zone, city).select(
        *city,
        "data",
        (max_temp - min_temp).alias("amplitude"),
        (coalesce("unmeasured", hottest_hour) if nulls_first else hottest_hour).alias(
            "hora_mais_quente"
        ),
        max_temp.alias("temp_mais_quente"),
        find_first_hour("lows", min_temp).alias("hora_mais_fria"),
        min_temp.alias("temp_mais_fria"),
    )


def feels_like_divergence(
    readings: DataFrame,
    zone: str = UTC,
    city: Sequence[str] = CITY,
    nulls_first: bool = False,
) -> DataFrame:
    """Compute the measured vs. feels-like temperature difference per city and day, and its peak hour."""
    return aggregate_by_city_day(
        readings, feels_like_aggregates(zone, nulls_first), zone, city
    )


def pressure_trend(
    readings: DataFrame,
    city: Sequence[str] = CITY,
    stable_hpa: int = STABLE_THRESHOLD_HPA,
    crowded: bool = True,
) -> DataFrame:
    """Compute the pressure change per city and timestamp, labelled falling, rising or stable.

    When readings share a timestamp, the first loaded supplies the row, and the last loaded is the
    baseline for the next timestamp, regardless of the gap. Set ``crowded`` if skew may make a city's
    day too large for one task: readings are then pre-aggregated by timestamp, at one extra shuffle.
    """
    timestamped = readings.filter(all_not_null("coletado_em"))
    if crowded:
        grouped = timestamped.groupBy(*city, "coletado_em")
    else:
        grouped = repartition_by_day(timestamped, city).groupBy(
            "coletado_em", "_day", *city
        )
    pressure_series = grouped.agg(
        min_by("pressure", "id").alias("pressure"),
        min_by("weather_description", "id").alias("weather_description"),
        max_by("pressure", "id").alias("last_pressure"),
    )
    return (
        with_previous(pressure_series, city, "last_pressure")
        .withColumn("variacao", try_subtract("pressure", "previous.last_pressure"))
        .withColumn("tendencia", trend_label("variacao", stable_hpa))
        .select(
            *city,
            "coletado_em",
            "pressure",
            "variacao",
            "tendencia",
            "weather_description",
        )
    )


def pressure_trend_from_history(history: DataFrame) -> DataFrame:
    """Compute ``pressure_trend`` for stored readings, counting them first to detect skew."""
    daily_counts = aggregate_by_city_day(history, [count("*").alias("readings")])
    max_daily_count = daily_counts.agg(F.max("readings")).first()[0] or 0
    return pressure_trend(history, crowded=max_daily_count > MAX_DAY_READINGS)


def condition_counts(
    readings: DataFrame, zone: str = UTC, city: Sequence[str] = CITY
) -> DataFrame:
    """Count readings per city, hour of day, condition and description. Counts are additive across loads."""
    hour = hour_of("coletado_em", zone).alias("hora")
    return (
        readings.filter(all_not_null("coletado_em"))
        .groupBy(*city, hour, "weather_main", "weather_description")
        .agg(count("*").alias("readings"))
    )


def pattern_from_counts(counts: DataFrame, city: Sequence[str] = CITY) -> DataFrame:
    """Compute the hourly pattern from the output of ``condition_counts``.

    Readings with a null condition count towards the hourly total but produce no output row.
    """
    city_hour_keys = [*city, "hora"]
    return (
        counts.groupBy(*city_hour_keys, "weather_main")
        .agg(
            most_frequent("weather_description", "readings").alias(
                "weather_description"
            ),
            F.sum("readings").alias("ocorrencias"),
        )
        .withColumn(
            "percentual",
            percent("ocorrencias", group_total("ocorrencias", city_hour_keys)),
        )
        .filter(all_not_null("weather_main"))
    )


def hourly_pattern(
    readings: DataFrame, zone: str = UTC, city: Sequence[str] = CITY
) -> DataFrame:
    """Compute each condition's frequency and most common description per city and hour of day."""
    return pattern_from_counts(condition_counts(readings, zone, city), city)
