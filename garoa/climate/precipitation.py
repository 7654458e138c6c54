"""Rain and snow totals from readings with overlapping accumulation periods.

A reading reports the amount for the previous hour, the previous three hours, or both; reporting
neither implies a dry hour. The previous hour is assigned to the clock hour containing its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from garoa.functions.clock import HOUR, date_of
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import round_half_up

PRECIPITATION_TYPES = ("rain", "snow")

# Amounts below this threshold (in mm) are floating-point error from subtraction.
_TRACE = 1e-9


def _reported_amount_aggs(precip_type: str) -> list[Column]:
    """Build aggregates that average an hour's readings, since they report the same precipitation."""
    amount_1h = col(f"{precip_type}_1h")
    amount_3h = col(f"{precip_type}_3h")
    reported_amount = when(amount_3h.isNull(), zeroifnull(amount_1h)).otherwise(
        amount_1h
    )
    return [
        avg(reported_amount).alias(precip_type),
        avg(amount_3h).alias(f"{precip_type}_3h"),
    ]


def _allocate_three_hour_amount(precip_type: str) -> Column:
    """Split the remainder of a three-hour amount evenly across its hours with no one-hour amount."""
    three_hour_window = (
        Window.partitionBy("city_id").orderBy("hour").rangeBetween(-2, 0)
    )
    remainder = col(f"{precip_type}_3h") - zeroifnull(
        F.sum(precip_type).over(three_hour_window)
    )
    return try_divide(
        when(remainder < 0, 0.0).otherwise(remainder),
        3 - count(precip_type).over(three_hour_window),
    )


def compute_hourly_amounts(readings: DataFrame) -> DataFrame:
    """Compute ``rain`` and ``snow`` in millimetres, with one row per city and epoch ``hour``.

    Use the reported one-hour amount if available. Otherwise fall back to the hour's share of the
    three-hour amount that covers it, averaging the shares if several overlap.
    """
    hour = floor((unix_seconds("coletado_em") - HOUR // 2) / HOUR)
    shares = {
        f"{precip_type}_share": _allocate_three_hour_amount(precip_type)
        for precip_type in PRECIPITATION_TYPES
    }
    lookback_hours = when(coalesce(*shares).isNull(), 0).otherwise(2)

    def resolve_amount(precip_type: str) -> Column:
        reported_amount = F.max(when(col("back") == 0, col(precip_type)))
        return coalesce(reported_amount, avg(f"{precip_type}_share"), lit(0.0)).alias(
            precip_type
        )

    return (
        readings.filter(all_not_null("city_id", "coletado_em"))
        .groupBy("city_id", hour.alias("hour"))
        .agg(
            *(
                agg_expr
                for precip_type in PRECIPITATION_TYPES
                for agg_expr in _reported_amount_aggs(precip_type)
            )
        )
        .withColumns(shares)
        .withColumn("back", explode(sequence(lit(0), lookback_hours)))
        .groupBy("city_id", (col("hour") - col("back")).alias("hour"))
        .agg(*map(resolve_amount, PRECIPITATION_TYPES))
    )


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate ``compute_hourly_amounts`` by city and UTC day. ``hours`` counts the hours covered."""
    total_precip = col("rain") + col("snow")
    day = date_of(timestamp_seconds(col("hour") * HOUR))
    return (
        compute_hourly_amounts(readings)
        .groupBy("city_id", day.alias("data"))
        .agg(
            count("*").alias("hours"),
            count_if(total_precip > _TRACE).alias("wet_hours"),
            round_half_up(F.sum("rain")).alias("rain_mm"),
            round_half_up(F.sum("snow")).alias("snow_mm"),
            round_half_up(F.max(total_precip)).alias("peak_hour_mm"),
        )
    )
