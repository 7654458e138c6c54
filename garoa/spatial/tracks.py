"""Track areas of rain and falling pressure from hour to hour.

Areas are detected independently for each hour. Adjacent areas in consecutive hours belong to the
same track if they are mutual nearest neighbours. Otherwise, an earlier area is treated as merging
into its nearest successor, and a later area as splitting from its nearest predecessor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lag,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from garoa.functions.clock import HOUR, time_bucket
from garoa.functions.geo import bearing, distance_km, from_cartesian, to_cartesian
from garoa.functions.labels import STABLE_THRESHOLD_HPA, is_wet
from garoa.functions.limits import all_not_null, null_if_out_of_range
from garoa.operators.components import label_connected_components
from garoa.operators.proximity import find_nearest_neighbours
from garoa.session import checkpoint_reliably, materialize
from garoa.spatial import NEIGHBOUR_RADIUS_KM, get_city_positions
from garoa.spatial.linking import find_adjacent_groups, with_area

# Window length for measuring pressure drops and area motion.
_LOOKBACK_HOURS = 3

# Areas slower than this, in km/h, are treated as stationary and get no forecast.
_MIN_SPEED = 5.0

_AXES = ("x", "y", "z")
_VELOCITY = ("x_per_hour", "y_per_hour", "z_per_hour")


def _aggregate_city_hours(readings: DataFrame) -> DataFrame:
    """Aggregate by city and hour, flagging ``wet``, ``falling`` pressure and ``unsettled`` (either)."""
    lookback_window = (
        Window.partitionBy("city_id").orderBy("hour").rangeBetween(-_LOOKBACK_HOURS, -1)
    )
    pressure_change = col("pressure") - first("pressure", ignorenulls=True).over(
        lookback_window
    )
    return (
        readings.filter(all_not_null("city_id", "coletado_em"))
        .groupBy("city_id", time_bucket("coletado_em", HOUR).alias("hour"))
        .agg(
            F.min("id").alias("id"),
            bool_or(is_wet()).alias("wet"),
            avg(null_if_out_of_range("pressure")).alias("pressure"),
        )
        .withColumn("falling", pressure_change < -STABLE_THRESHOLD_HPA)
        .withColumn("unsettled", (col("wet") | col("falling")).eqNullSafe(True))
    )


def _aggregate_areas(area_members: DataFrame) -> DataFrame:
    return area_members.groupBy("area", "hour").agg(
        count("*").alias("cities"),
        count_if("wet").alias("wet_cities"),
        count_if("falling").alias("falling_cities"),
        F.min("pressure").alias("lowest_pressure"),
        *(avg(axis).alias(name) for name, axis in zip(_AXES, to_cartesian("site"))),
    )


def _with_track(
    areas: DataFrame, area_members: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``track``, the nearest areas ``before`` and ``after``, and adjacent-area counts for both."""
    centroids = areas.select("area", from_cartesian(*map(col, _AXES)))
    grouped = area_members.withColumnRenamed("area", "group")
    adjacent_pairs = materialize(
        find_adjacent_groups(
            grouped, grouped.withColumn("hour", col("hour") - 1), radius_km
        )
        .join(centroids.toDF("one", "site"), "one")
        .join(centroids.toDF("other", "near"), "other")
        # Round to metres so that floating-point summation order cannot affect tie-breaking.
        .select("one", "other", F.round(distance_km("site", "near"), 3).alias("apart"))
    )

    def find_nearest_area(
        direction: str, area_col: str, neighbour_col: str
    ) -> DataFrame:
        return adjacent_pairs.groupBy(col(area_col).alias("area")).agg(
            min_by(neighbour_col, struct("apart", neighbour_col)).alias(direction),
            count("*").alias(f"touching_{direction}"),
        )

    successors = find_nearest_area("after", "one", "other")
    predecessors = find_nearest_area("before", "other", "one")
    mutual_pairs = successors.select("area", "after").intersect(
        predecessors.select("before", "area")
    )
    matched = areas.join(successors, "area", "left").join(predecessors, "area", "left")
    initial_tracks = matched.withColumn("track", col("area"))
    return label_connected_components(
        initial_tracks, "track", mutual_pairs.toDF("one", "other")
    )


def _compute_track_motion(areas: DataFrame) -> DataFrame:
    """Add velocity, speed and heading, keeping only tracks with both rain and falling pressure."""
    track_window = Window.partitionBy("track").orderBy("hour")
    full_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_window = track_window.rowsBetween(1 - _LOOKBACK_HOURS, 0)
    is_storm = (
        least(
            F.max("wet_cities").over(full_window),
            F.max("falling_cities").over(full_window),
        )
        > 0
    )

    # Exclude merges and splits, which shift the centroid without any real motion.
    is_one_to_one = (col("touching_before") == 1) & (
        lag("touching_after").over(track_window) == 1
    )
    displacements = [
        when(is_one_to_one, col(axis) - lag(axis).over(track_window)) for axis in _AXES
    ]
    previous_centroid = from_cartesian(
        *(col(axis) - col(rate) for axis, rate in zip(_AXES, _VELOCITY))
    )
    return (
        areas.withColumns(dict(zip(_VELOCITY, displacements)))
        .withColumns({rate: avg(rate).over(rolling_window) for rate in _VELOCITY})
        .withColumns({"step": row_number().over(track_window), "is_storm": is_storm})
        .filter("is_storm")
        .withColumns(
            {"centre": from_cartesian(*map(col, _AXES)), "came_from": previous_centroid}
        )
        # Round so that floating-point noise does not make a stationary area appear to move.
        .withColumn("speed_kmh", F.round(distance_km("came_from", "centre"), 2))
        .withColumn(
            "heading", when(col("speed_kmh") > 0, bearing("came_from", "centre"))
        )
    )


def _project_fronts(
    tracks: DataFrame, area_members: DataFrame, hours_ahead: int
) -> DataFrame:
    """Extrapolate the leading city of each moving area (``id``) to its future position (``site``)."""
    point = to_cartesian("site")
    velocity = [col(rate) for rate in _VELOCITY]
    along_track = F.round(sum(coord * rate for coord, rate in zip(point, velocity)), 3)
    projected_site = from_cartesian(
        *(coord + hours_ahead * rate for coord, rate in zip(point, velocity))
    )
    return (
        tracks.filter(col("speed_kmh") >= _MIN_SPEED)
        .join(area_members.select("area", "city_id", "site"), "area")
        .groupBy(col("area").alias("id"))
        .agg(max_by(projected_site, struct(along_track, "city_id")).alias("site"))
    )


def _evaluate_outlook(
    forecast_cities: DataFrame, city_hours: DataFrame, hours_ahead: int
) -> DataFrame:
    """List each area's forecast cities that are not yet unsettled, and count their later outcomes."""
    is_later = col("later") > 0
    return (
        forecast_cities.withColumn(
            "later", explode(sequence(lit(0), lit(hours_ahead + 1)))
        )
        .withColumn("hour", col("hour") + col("later"))
        .join(city_hours, ["city_id", "hour"], "left")
        .groupBy("area", "place", "city_id")
        .agg(
            count_if(~is_later & col("unsettled")).alias("already"),
            bool_or(when(is_later, col("unsettled"))).alias("reached"),
        )
        .filter(col("already") == 0)
        .groupBy("area")
        .agg(
            array_sort(collect_list(struct("place", "city_id")))["city_id"].alias(
                "next"
            ),
            count("reached").alias("next_observed"),
            count_if("reached").alias("next_reached"),
        )
    )


def track_storms(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    hours_ahead: int = 2,
    num_neighbours: int = 5,
) -> DataFrame:
    """Return one row per hour for each track that has both rain and falling pressure at some point.

    A track's first row may reference the track it ``split_from``, and its last row the track it
    ``merged_into``. Speed and heading describe the centroid's motion over the last three hours,
    and are null until that motion can be measured.

    ``next_cities`` lists the ``num_neighbours`` catalogue cities nearest to the front's projected
    position in ``hours_ahead`` hours, excluding any that are already unsettled. It is empty for
    stationary areas. For forecast verification, ``next_observed`` counts those that reported within
    ``hours_ahead + 1`` hours, and ``next_reached`` counts those that became unsettled.
    """
    positions = get_city_positions(cities)
    city_hours = checkpoint_reliably(_aggregate_city_hours(readings))
    unsettled = city_hours.filter("unsettled").join(positions, "city_id")
    area_members = materialize(with_area(unsettled, radius_km))
    tracks = materialize(
        _compute_track_motion(
            _with_track(
                checkpoint_reliably(_aggregate_areas(area_members)),
                area_members,
                radius_km,
            )
        )
    )

    fronts = checkpoint_reliably(_project_fronts(tracks, area_members, hours_ahead))
    forecast_cities = (
        find_nearest_neighbours(
            fronts,
            positions.toDF("id", "site"),
            num_neighbours,
            radius_km,
            among_candidates=False,
        )
        .selectExpr("id AS area", "place", "neighbour_id AS city_id")
        .join(tracks.select("area", "hour"), "area")
    )

    def build_track_lookup(join_key: str, output_col: str) -> DataFrame:
        return tracks.select(
            col("area").alias(join_key), col("track").alias(output_col)
        )

    return (
        tracks.join(
            _evaluate_outlook(forecast_cities, city_hours, hours_ahead), "area", "left"
        )
        .withColumns(
            {
                direction: coalesce(direction, "area")
                for direction in ("before", "after")
            }
        )
        .join(build_track_lookup("before", "split_from"), "before", "left")
        .join(build_track_lookup("after", "merged_into"), "after", "left")
        .select(
            col("track").alias("track_id"),
            "step",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "centre.*",
            "cities",
            "wet_cities",
            "falling_cities",
            "lowest_pressure",
            "speed_kmh",
            "heading",
            *(
                nullif(name, "track").alias(name)
                for name in ("split_from", "merged_into")
            ),
            coalesce("next", array()).alias("next_cities"),
            *(
                zeroifnull(name).alias(name)
                for name in ("next_observed", "next_reached")
            ),
        )
    )
