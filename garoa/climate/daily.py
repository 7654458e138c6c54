"""Reports that compare daily temperatures per city.

Readings are first aggregated by city and UTC day, so window partition size depends on the number of
days of history rather than on how often a city reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from garoa.functions.clock import date_of
from garoa.functions.limits import all_not_null, is_valid_reading
from garoa.functions.numeric import nearest_rank, round_half_up
from garoa.operators.groups import max_by_measure, top_n_per_key


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute ``temp_mean``, the unrounded mean of valid temperatures, per city and day."""
    return (
        readings.filter(is_valid_reading("temperatura"))
        .groupBy("city_id", date_of("coletado_em").alias("data"))
        .agg(avg("temperatura").alias("temp_mean"))
    )


def _compute_daily_extremes(
    readings: DataFrame, high_label: str, low_label: str
) -> DataFrame:
    """Return the max and min ``temperatura`` per city and day as two rows labelled by ``kind``.

    ``severity`` is the temperature, negated for lows, so the same logic handles heat and cold.
    """
    daily_df = (
        readings.filter(is_valid_reading("temperatura"))
        .groupBy("city_id", date_of("coletado_em").alias("data"))
        .agg(
            F.max("temperatura").alias(high_label),
            F.min("temperatura").alias(low_label),
        )
    )
    sign = when(col("kind") == high_label, 1).otherwise(-1)
    extremes_df = daily_df.unpivot(
        ["city_id", "data"], [high_label, low_label], "kind", "temperatura"
    )
    return extremes_df.withColumn("severity", sign * col("temperatura"))


def rank_cities(readings: DataFrame, cities: DataFrame, places: int = 5) -> DataFrame:
    """Rank each country's hottest and coldest cities per day, with names joined from ``cities``."""
    city_lookup_df = cities.filter(all_not_null("pais")).select(
        "city_id", "city_nome", "pais"
    )
    extremes_df = _compute_daily_extremes(readings, "hottest", "coldest").join(
        city_lookup_df, "city_id"
    )
    ranked_df = top_n_per_key(
        extremes_df, ["pais", "data", "kind"], [desc("severity"), "city_id"], places
    )
    return ranked_df.selectExpr(
        "pais",
        "data",
        "kind AS ranking",
        "place",
        "city_id",
        "city_nome",
        "temperatura",
    )


def compute_rolling_anomaly(
    readings: DataFrame, window_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Compute each city's daily temperature anomaly against the preceding ``window_days`` calendar days."""
    baseline_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("data"))
        .rangeBetween(-window_days, -1)
    )
    baseline_days = count("*").over(baseline_window).cast("int")
    baseline = when(baseline_days >= min_days, avg("temp_mean").over(baseline_window))
    return (
        compute_daily_means(readings)
        .withColumns({"baseline_days": baseline_days, "baseline": baseline})
        .withColumn("anomaly", round_half_up(col("temp_mean") - col("baseline")))
    )


def find_record_temperatures(readings: DataFrame) -> DataFrame:
    """Return the days on which a city set a record high or low, with the previous record."""
    history_window = (
        Window.partitionBy("city_id", "kind")
        .orderBy("data")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record = max_by_measure(
        struct("severity", "temperatura", "data"), "severity", "data"
    )
    return (
        _compute_daily_extremes(readings, "high", "low")
        .withColumn("record", record.over(history_window))
        .filter(col("severity") > col("record.severity"))
        .selectExpr(
            "city_id",
            "data",
            "kind",
            "temperatura",
            "record.temperatura AS previous_record",
            "record.data AS previous_date",
        )
    )


def detect_temperature_waves(
    readings: DataFrame, percentile: int = 75, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days at least as hot or cold as the city's ``percentile`` threshold."""
    series_window = Window.partitionBy("city_id", "kind")
    severity_window = series_window.orderBy("severity")
    unbounded_window = severity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_threshold = row_number().over(severity_window) == nearest_rank(
        count("*").over(unbounded_window), percentile
    )
    threshold = F.max(when(col("is_bar"), struct("severity", "temperatura"))).over(
        unbounded_window
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    island_id = unix_date("data") - row_number().over(series_window.orderBy("data"))
    return (
        _compute_daily_extremes(readings, "heat", "cold")
        .withColumn("is_bar", is_threshold)
        .withColumn("bar", threshold)
        .filter(col("severity") >= col("bar.severity"))
        .withColumn("stretch", island_id)
        .groupBy("city_id", "kind", "stretch")
        .agg(
            F.min("data").alias("start_date"),
            F.max("data").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("bar.temperatura").alias("threshold"),
            max_by("temperatura", "severity").alias("peak_temp"),
            max_by_measure("data", "severity", "data").alias("peak_date"),
        )
        .filter(col("days") >= min_days)
        .drop("stretch")
    )
