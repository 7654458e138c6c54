"""Temperature, wind and cloud cover aggregations by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    least,
    lit,
    percentile_approx,
    row_number,
    trunc,
    when,
    xxhash64,
)

from garoa.functions.clock import (
    date_of,
    hour_of,
    count_distinct_hours,
    seconds_between,
)
from garoa.functions.labels import FALLING, RISING, cloud_class, is_wet
from garoa.functions.limits import all_not_null, is_within_limits, is_valid_reading
from garoa.functions.numeric import floor_to_multiple, percent, round_half_up
from garoa.operators.groups import (
    most_frequent,
    group_total,
    histogram,
    null_safe_join,
    exact_percentile,
    top_n_per_key,
)
from garoa.plans import marts
from garoa.plans.gold import CITY_DAY_KEYS, daily_aggregates

# Compass sectors, clockwise from north, and the speed in m/s below which wind counts as calm.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5


def _get_most_frequent_condition(
    readings: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    counts = (
        readings.filter(all_not_null("weather_main"))
        .groupBy(*keys, "weather_main")
        .count()
    )
    return counts.groupBy(*keys).agg(
        most_frequent("weather_main", "count").alias(output_col)
    )


def build_dashboard(readings: DataFrame) -> DataFrame:
    """Combine the key gold table metrics into one row per city and day."""
    daily_stats = marts.aggregate_by_city_day(readings, daily_aggregates())
    alerts = marts.aggregate_by_city_day(
        marts.pressure_trend(readings),
        [
            count_if(col("tendencia") == FALLING).alias("falling_alerts"),
            count_if(col("tendencia") == RISING).alias("rising_alerts"),
        ],
    )
    with_date = readings.withColumn("data", date_of("coletado_em"))
    conditions = _get_most_frequent_condition(
        with_date, list(CITY_DAY_KEYS), "main_condition"
    )
    metrics = daily_stats.select(
        *CITY_DAY_KEYS, "temp_media", "amplitude", "diff_media"
    )
    return null_safe_join(
        null_safe_join(metrics, alerts, CITY_DAY_KEYS),
        conditions,
        CITY_DAY_KEYS,
        "left",
    )


def rollup(readings: DataFrame) -> DataFrame:
    """Roll up monthly temperature and wet weather statistics by city, country and overall."""
    month_start = trunc(date_of("coletado_em"), "month").alias("month_start")
    # Pre-aggregate to the finest grain, since rollup replicates its input once per level.
    city_months = (
        readings.filter(is_valid_reading("temperatura"))
        .groupBy(month_start, "pais", "city_id")
        .agg(
            count("*").alias("readings"),
            F.sum("temperatura").alias("temp_sum"),
            F.max("temperatura").alias("temp_max"),
            F.min("temperatura").alias("temp_min"),
            count_if(is_wet()).alias("wet_readings"),
        )
    )
    level = (
        when(grouping("month_start") == 1, "all")
        .when(grouping("pais") == 1, "month")
        .when(grouping("city_id") == 1, "country")
        .otherwise("city")
    )
    rolled_up = city_months.rollup("month_start", "pais", "city_id").agg(
        level.alias("level"),
        F.sum("readings").alias("readings"),
        count_distinct("city_id").alias("cities"),
        (F.sum("temp_sum") / F.sum("readings")).alias("temp_mean"),
        F.max("temp_max").alias("temp_max"),
        F.min("temp_min").alias("temp_min"),
        F.sum("wet_readings").alias("wet_readings"),
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)


def compute_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute temperature statistics and the most frequent condition per city and local hour."""
    group_keys = ["city_id", "hora_local"]
    with_local_hour = readings.filter(
        is_valid_reading("temperatura") & all_not_null("fuso_horario")
    ).withColumn("hora_local", hour_of("coletado_em", col("fuso_horario")))
    temp_stats = (
        histogram(with_local_hour, group_keys, "temperatura")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("readings"),
            (F.sum(col("temperatura") * col("count")) / F.sum("count")).alias(
                "temp_mean"
            ),
            *(
                exact_percentile("temperatura", p).alias(f"temp_p{p}")
                for p in (10, 50, 90)
            ),
        )
    )
    return temp_stats.join(
        _get_most_frequent_condition(with_local_hour, group_keys, "usual_condition"),
        group_keys,
        "left",
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and maximum gust per city and compass sector."""
    sector_index = F.round(col("vento_direcao") / (360 / len(SECTORS))).cast(
        "int"
    ) % len(SECTORS)
    sector = when(col("vento_velocidade") < CALM_WIND_THRESHOLD, "calm").when(
        is_within_limits("vento_direcao"), get(lit(list(SECTORS)), sector_index)
    )
    sector_stats = (
        readings.withColumn("sector", sector)
        .filter(
            all_not_null("city_id", "sector") & is_within_limits("vento_velocidade")
        )
        .groupBy("city_id", "sector")
        .agg(
            count("*").alias("readings"),
            avg("vento_velocidade").alias("speed_mean"),
            F.max("vento_rajada").alias("gust_max"),
        )
    )
    percentage = percent("readings", group_total("readings", ["city_id"])).alias(
        "percentual"
    )
    return sector_stats.select(
        "city_id", "sector", "readings", percentage, "speed_mean", "gust_max"
    )


def compute_day_night_contrast(readings: DataFrame) -> DataFrame:
    """Compute mean day (sunrise to sunset) and night temperatures per city and local date."""
    collected_at = col("coletado_em")
    is_daytime = (collected_at >= col("nascer_sol")) & (collected_at < col("por_sol"))
    daylight_seconds = seconds_between("nascer_sol", "por_sol").cast("bigint")
    return (
        readings.filter(
            is_valid_reading("temperatura")
            & all_not_null("fuso_horario", "nascer_sol", "por_sol")
        )
        .groupBy(
            "city_id", date_of(collected_at, col("fuso_horario")).alias("data_local")
        )
        .agg(
            count_if(is_daytime).alias("day_readings"),
            count_if(~is_daytime).alias("night_readings"),
            avg(when(is_daytime, col("temperatura"))).alias("day_mean"),
            avg(when(~is_daytime, col("temperatura"))).alias("night_mean"),
            F.max(daylight_seconds).alias("daylight_seconds"),
        )
    )


def compute_feels_like_diff_by_weather(readings: DataFrame) -> DataFrame:
    """Compare feels-like and actual temperature per temperature, humidity and wind speed bucket."""
    temp_diff = col("feels_like") - col("temperatura")
    return (
        readings.filter(
            is_within_limits(
                "temperatura", "feels_like", "humidity", "vento_velocidade"
            )
        )
        .groupBy(
            floor_to_multiple("temperatura", 5).alias("temp_band"),
            floor_to_multiple("humidity", 20).alias("humidity_band"),
            floor_to_multiple("vento_velocidade", 2).alias("wind_band"),
        )
        .agg(
            count("*").alias("readings"),
            count_if(temp_diff > 0).alias("feels_warmer"),
            count_if(temp_diff < 0).alias("feels_colder"),
            round_half_up(avg(temp_diff)).alias("gap_mean"),
        )
    )


def compute_amplitude_by_cloud_cover(
    readings: DataFrame, min_hours: int = 6
) -> DataFrame:
    """Aggregate the daily temperature range by country and daily cloud class.

    Days with readings in fewer than ``min_hours`` distinct hours are excluded because they would
    understate the range.
    """
    daily_stats = (
        readings.filter(is_valid_reading("temperatura", "nuvens_cobertura"))
        .groupBy("pais", "city_id", date_of("coletado_em"))
        .agg(
            (F.max("temperatura") - F.min("temperatura")).alias("amplitude"),
            cloud_class(avg("nuvens_cobertura")).alias("condicao_nuvens"),
            count_distinct_hours("coletado_em").alias("hours"),
        )
    )
    return (
        daily_stats.filter(col("hours") >= min_hours)
        .groupBy("pais", "condicao_nuvens")
        .agg(
            count("*").alias("city_days"),
            avg("amplitude").alias("amplitude_mean"),
            F.max("amplitude").alias("amplitude_max"),
        )
    )


def estimate_temperature_percentiles(
    readings: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate temperature percentiles per country and day, and per country overall (null date).

    Each estimate is an observed value with a rank error of at most ``relative_error`` times the
    group size.
    """
    percentiles = {"temp_p05": 0.05, "temp_p50": 0.5, "temp_p95": 0.95}
    estimates = percentile_approx(
        "temperatura", list(percentiles.values()), int(1 / relative_error)
    )
    return (
        readings.filter(all_not_null("coletado_em", "temperatura"))
        .withColumn("data", date_of("coletado_em"))
        .groupingSets([["pais", "data"], ["pais"]], "pais", "data")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def stratified_sample(
    readings: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` readings per country and condition, with sampling weights.

    Rows are selected by a seeded hash of their id, so the sample does not depend on row order.
    """
    stratum_keys = ["pais", "weather_main"]
    candidates = readings.select(
        *stratum_keys,
        "id",
        "coletado_em",
        "temperatura",
        xxhash64(lit(seed), "id").alias("lot"),
    )
    stratum_window = Window.partitionBy(*stratum_keys).orderBy("id")
    sampled = top_n_per_key(
        candidates, stratum_keys, ["lot", "id"], sample_size
    ).select(
        *stratum_keys,
        row_number().over(stratum_window).alias("slot"),
        "id",
        "coletado_em",
        "temperatura",
    )
    stratum_sizes = readings.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return null_safe_join(sampled, stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
