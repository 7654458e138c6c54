"""Resampling and time-weighted averaging of irregularly spaced temperature readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    least,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from garoa.functions.clock import DAY, HOUR, time_bucket
from garoa.functions.limits import is_valid_reading
from garoa.operators.series import latest_per_timestamp, with_previous_and_next


def resample_hourly_temperatures(
    readings: DataFrame, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each city's temperature hourly, labelling values observed, interpolated or missing.

    Gaps longer than ``max_gap`` seconds are not interpolated. Only the first and last reading of
    each hour can be adjacent to a grid point, so the others are dropped before the shuffle.
    """
    epoch_seconds = unix_seconds("coletado_em")
    reading = struct(epoch_seconds.alias("at"), col("temperatura").alias("value"))
    hourly_df = (
        readings.filter(is_valid_reading("temperatura"))
        .groupBy("city_id", time_bucket("coletado_em", HOUR).alias("hour"))
        .agg(
            max_by(reading, struct(-epoch_seconds, "id")).alias("after"),
            max_by(reading, struct(epoch_seconds, "id")).alias("closing"),
        )
    )
    city_window = Window.partitionBy("city_id").orderBy("hour")
    # Each hour with readings generates the grid points after the previous such hour, through its own start.
    first_grid_hour = coalesce(
        lag("hour").over(city_window) + 1, ceil(col("after.at") / HOUR)
    )
    grid_df = (
        hourly_df.withColumns(
            {"before": lag("closing").over(city_window), "first_due": first_grid_hour}
        )
        .filter(col("first_due") <= col("hour"))
        .withColumn("due", explode(sequence("first_due", "hour")))
    )

    grid_time = col("due") * HOUR
    before = col("before")
    after = col("after")
    gap_seconds = after["at"] - before["at"]
    is_observed = after["at"] == grid_time
    can_interpolate = gap_seconds <= max_gap
    interpolated = (
        before["value"]
        + (after["value"] - before["value"]) * (grid_time - before["at"]) / gap_seconds
    )
    method = (
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return grid_df.select(
        "city_id",
        timestamp_seconds(grid_time).alias("hour_start"),
        when(is_observed, after["value"])
        .when(can_interpolate, interpolated)
        .alias("temperatura"),
        method.alias("method"),
    )


def compute_time_weighted_means(
    readings: DataFrame, max_duration: int = 3 * HOUR
) -> DataFrame:
    """Compute daily mean temperatures, weighting each reading by its duration.

    A reading is carried forward until the city's next one, up to ``max_duration`` seconds, even past midnight.
    """
    valid_df = readings.filter(is_valid_reading("temperatura"))
    series_df = latest_per_timestamp(valid_df, ["city_id"], "temperatura")
    start = unix_seconds("coletado_em")
    end = least(unix_seconds("next.coletado_em"), start + max_duration)
    days_spanned = sequence(floor(start / DAY), floor((end - 1) / DAY))
    day_start = col("day") * DAY
    overlap_seconds = least(end, day_start + DAY) - greatest(start, day_start)
    return (
        with_previous_and_next(series_df, ["city_id"], max_duration)
        .withColumn("day", explode(days_spanned))
        .groupBy("city_id", date_from_unix_date("day").alias("data"))
        .agg(
            F.sum(overlap_seconds).alias("covered_seconds"),
            (
                F.sum(overlap_seconds * col("temperatura")) / F.sum(overlap_seconds)
            ).alias("temp_weighted"),
        )
    )
