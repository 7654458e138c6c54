"""Spatial validation, interpolation and imputation of daily temperatures."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
    zeroifnull,
)

from garoa.climate.daily import compute_daily_means
from garoa.functions.geo import EARTH_RADIUS_KM, distance_km, geo_point
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import abs_diff
from garoa.operators.columns import union_by_name
from garoa.operators.neighbourhoods import (
    choose_bucket_count,
    sum_within_radius,
    with_neighbour_median,
)
from garoa.operators.proximity import find_nearest_neighbours
from garoa.session import checkpoint_reliably, materialize
from garoa.spatial import NEIGHBOUR_RADIUS_KM, get_city_positions

_COORDINATES = ("latitude", "longitude")


def check_against_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance: float = 5.0,
) -> DataFrame:
    """Flag daily means that differ from the neighbour median by more than ``tolerance``.

    City-days with fewer than two neighbours are excluded.
    """
    daily_means = checkpoint_reliably(
        compute_daily_means(readings).join(get_city_positions(cities), "city_id")
    )
    return (
        with_neighbour_median(daily_means, "temp_mean", radius_km, on=["data"])
        .filter(col("neighbours") >= 2)
        .withColumn("suspect", abs_diff("temp_mean", "neighbour_median") > tolerance)
        .drop("site")
    )


def find_fallback_cities(
    readings: DataFrame,
    cities: DataFrame,
    num_neighbours: int = 3,
    radius_km: float = 100.0,
) -> DataFrame:
    """Find each catalogue city's nearest neighbours that have ever reported a temperature."""
    reporting_ids = (
        readings.filter(all_not_null("temperatura")).select("city_id").distinct()
    )
    positions = get_city_positions(cities)
    candidates = checkpoint_reliably(positions.join(reporting_ids, "city_id"))
    neighbours = find_nearest_neighbours(
        positions.toDF("id", "site"),
        candidates.toDF("id", "site"),
        num_neighbours,
        radius_km,
    )
    return neighbours.withColumnRenamed("id", "city_id")


def _grid_weights(
    cities: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Return weights for the grid nodes within each city's radius, prefiltered by bounding box."""
    latitude = col("site.latitude")
    longitude = col("site.longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    covers_pole = F.abs(latitude) + lat_delta >= 90
    lon_delta = when(covers_pole, 180.0).otherwise(
        degrees(
            asin(least(math.sin(angular_radius) / cos(radians(latitude)), lit(1.0)))
        )
    )
    max_lat_index = 90 * nodes_per_degree
    num_lon_nodes = 360 * nodes_per_degree
    south = greatest(
        floor((latitude - lat_delta) * nodes_per_degree), lit(-max_lat_index)
    )
    north = least(ceil((latitude + lat_delta) * nodes_per_degree), lit(max_lat_index))
    west = floor((longitude - lon_delta) * nodes_per_degree)
    east = least(
        ceil((longitude + lon_delta) * nodes_per_degree), west + num_lon_nodes - 1
    )

    node = geo_point(
        col("lat_index") / nodes_per_degree, col("lon_index") / nodes_per_degree
    )
    wrapped_lon_index = (
        pmod(col("column") + num_lon_nodes // 2, num_lon_nodes) - num_lon_nodes // 2
    )
    return (
        get_city_positions(cities)
        .withColumn("row", explode(sequence(south, north)))
        .withColumn("column", explode(sequence(west, east)))
        .withColumns(
            {
                "lat_index": col("row").cast("int"),
                "lon_index": wrapped_lon_index.cast("int"),
            }
        )
        .withColumn("distance", distance_km("site", node))
        .filter(col("distance") <= radius_km)
        .withColumn("weight", F.pow(greatest("distance", lit(1.0)), -2))
        .select("city_id", "lat_index", "lon_index", "weight")
    )


def interpolate_grid(
    readings: DataFrame,
    cities: DataFrame,
    nodes_per_degree: int = 2,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate daily means onto a regular grid using inverse distance weighting (1 / km**2)."""
    return (
        compute_daily_means(readings)
        .join(_grid_weights(cities, nodes_per_degree, radius_km), "city_id")
        .groupBy("data", "lat_index", "lon_index")
        .agg(
            count("*").alias("cities"),
            (F.sum(col("weight") * col("temp_mean")) / F.sum("weight")).alias(
                "temp_estimate"
            ),
        )
    )


def _propagate_step(
    recent_steps: list[DataFrame], sites: DataFrame, radius_km: float, num_buckets: int
) -> DataFrame:
    """Return the site-days imputed in the next step, given the results of the last two steps.

    Only the latest step propagates values, because neighbours of earlier steps are already filled.
    For the same reason, a candidate site can only have been filled in the last two steps.
    """
    frontier = recent_steps[-1].withColumn("site", geo_point())
    contributions = frontier.selectExpr(
        "site", "data", "valued AS sources", "temp_mean * valued AS total"
    )
    neighbour_sums = sum_within_radius(
        sites, contributions, radius_km, "data", num_buckets
    )
    return (
        union_by_name(
            [
                neighbour_sums,
                *(step.select("site_id", "data", "valued") for step in recent_steps),
            ]
        )
        .groupBy("site_id", "data")
        .agg(
            (F.sum("total") / F.sum("sources")).alias("temp_mean"),
            (F.max("size") - zeroifnull(F.sum("valued"))).alias("valued"),
            F.sum("sources").cast("bigint").alias("sources"),
            *(F.max(name).alias(name) for name in _COORDINATES),
        )
        .filter(col("valued") > 0)
    )


def impute_from_neighbours(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute missing daily means by propagating breadth-first from cities with readings.

    In each step, recorded in ``fill_round``, a city gets the mean of its neighbours that already
    have a value. Propagation runs on distinct sites, with ``valued`` counting the cities filled at
    each, so cities with identical coordinates add no extra cost.
    """
    positions = get_city_positions(cities)
    sites = materialize(
        positions.groupBy("site")
        .agg(F.min("city_id").alias("site_id"), count("*").alias("size"))
        .select("*", "site.*")
    )
    city_sites = positions.join(sites, "site").select(
        "city_id", "site_id", *_COORDINATES
    )
    daily_means = checkpoint_reliably(
        compute_daily_means(readings).join(city_sites, "city_id")
    )
    num_buckets = choose_bucket_count(daily_means, ["data"])

    initial_frontier = daily_means.groupBy("site_id", *_COORDINATES, "data").agg(
        avg("temp_mean").alias("temp_mean"), count("*").alias("valued")
    )
    steps = [materialize(initial_frontier)]
    while not (
        step := materialize(_propagate_step(steps[-2:], sites, radius_km, num_buckets))
    ).isEmpty():
        steps.append(step)

    observed = daily_means.selectExpr(
        "city_id", "data", "temp_mean", "0 AS fill_round", "0L AS sources"
    )
    fill_rounds = [
        step.withColumn("fill_round", lit(n)) for n, step in enumerate(steps[1:], 1)
    ]
    if not fill_rounds:
        return observed
    imputed = (
        union_by_name(fill_rounds)
        .join(city_sites, "site_id")
        .join(daily_means, ["city_id", "data"], "left_anti")
    )
    return observed.unionByName(imputed.select(*observed.columns))
