"""Pressure trends independent of polling frequency, and the skill of alerts at predicting rain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, when

from garoa.functions.clock import HOUR, MINUTE, date_of, seconds_between, time_bucket
from garoa.functions.labels import is_wet, trend_label
from garoa.functions.limits import all_not_null, is_valid_reading
from garoa.functions.numeric import percent
from garoa.operators.groups import null_safe_join
from garoa.operators.series import latest_per_timestamp, with_ema, with_lookback
from garoa.plans.marts import pressure_trend


def _get_pressure_series(readings: DataFrame) -> DataFrame:
    valid_df = readings.filter(is_valid_reading("pressure"))
    return latest_per_timestamp(valid_df, ["city_id"], "pressure").drop("id")


def compute_tendency(
    readings: DataFrame, lookback: int = 3 * HOUR, tolerance: int = 30 * MINUTE
) -> DataFrame:
    """Compute each timestamp's pressure change from the reading nearest ``lookback`` seconds earlier."""
    lookback_df = with_lookback(
        _get_pressure_series(readings), ["city_id"], "pressure", lookback, tolerance
    )
    pressure_change = col("pressure") - col("earlier.pressure")
    return lookback_df.withColumns(
        {
            "base_at": col("earlier.coletado_em"),
            "variacao": pressure_change,
            "tendencia": when(all_not_null("earlier"), trend_label(pressure_change)),
        }
    ).drop("earlier")


def compute_pressure_ema(readings: DataFrame, half_life: int = 3 * HOUR) -> DataFrame:
    """Return each city's pressure with its exponential moving average over the full history."""
    return with_ema(_get_pressure_series(readings), ["city_id"], "pressure", half_life)


def compute_alert_skill(readings: DataFrame, horizon: int = 6 * HOUR) -> DataFrame:
    """Compute how often wet weather followed within ``horizon`` seconds, per day and trend label.

    Time is bucketed by the horizon to avoid joining every case to every report. A report follows a
    case if the last one in its bucket is later, or the first in the next bucket is within the horizon.
    """
    event_time = col("coletado_em")
    report_time = when(all_not_null("weather_main"), event_time)
    wet_time = when(is_wet(), event_time)
    city_window = Window.partitionBy("city_nome").orderBy("slot")
    buckets_df = (
        readings.filter(all_not_null("coletado_em"))
        .withColumn("slot", time_bucket(event_time, horizon))
        .groupBy("city_nome", "slot")
        .agg(
            F.max(report_time).alias("last_report"),
            F.max(wet_time).alias("last_wet"),
            lead(F.min(report_time)).over(city_window).alias("next_report"),
            lead(F.min(wet_time)).over(city_window).alias("next_wet"),
        )
    )

    def is_followed_by(kind: str) -> Column:
        return (col(f"last_{kind}") > event_time) | (
            seconds_between(event_time, f"next_{kind}") <= horizon
        )

    cases_df = pressure_trend(readings).withColumn(
        "slot", time_bucket(event_time, horizon)
    )
    return (
        null_safe_join(cases_df, buckets_df, ["city_nome", "slot"])
        .groupBy(date_of(event_time).alias("data"), "tendencia")
        .agg(
            count("*").alias("cases"),
            count_if(is_followed_by("report")).alias("verifiable"),
            count_if(is_followed_by("wet")).alias("followed_by_wet"),
        )
        .withColumn("hit_pct", percent("followed_by_wet", "verifiable"))
    )
