"""Tests for the spatial operators and jobs, against brute-force Python references."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import count, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from garoa.climate.sql import DAILY_FIGURES
from garoa.functions.geo import geo_point
from garoa.functions.sql import hour_start
from garoa.operators import neighbourhoods, proximity
from garoa.sources.dataset import TABLES
from garoa.spatial import linking, queries, tracks
from tests.support import (
    assert_rows_equal,
    at,
    find_connected_components,
    make_df,
    make_observations_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def haversine_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point_a), map(math.radians, point_b)
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


@pytest.fixture(scope="module")
def points():
    """Point clusters metres to hundreds of km wide, with date line, polar and duplicate cases."""
    rng = random.Random(7)
    cluster_specs = [
        (10, 20, 1e-4),
        (10, 20, 0.01),
        (10.3, 20, 0.1),
        (10, 21, 1.5),
        (-40, 180, 0.7),
    ]
    clustered_points = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread in cluster_specs
        for _ in range(40)
    ]
    polar_points = [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(30)]
    return [*clustered_points, *polar_points, *[(10.1, 20.1)] * 30, (-70.0, 0.0)]


@pytest.fixture(scope="module")
def sites(spark, points):
    rows = [
        {"id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    schema = {"id": "bigint", "latitude": "double", "longitude": "double"}
    return make_df(spark, schema, rows).select("id", geo_point().alias("site"))


@pytest.mark.parametrize("rows_per_shard", [3, 1000])
def test_each_pair_within_radius_is_found_once(points, sites, rows_per_shard):
    candidates_df = sites.toDF("other", "near")
    pairs_df = proximity.within(
        sites, candidates_df, 50.0, rows_per_shard=rows_per_shard
    )
    all_pairs = [
        (a, b, haversine_km(p, q))
        for a, p in enumerate(points)
        for b, q in enumerate(points)
    ]
    expected = [row for row in all_pairs if row[2] <= 50]
    assert_rows_equal(
        collect_sorted_tuples(pairs_df, "id", "other", "distance_km"), expected
    )


def test_nearest_neighbours_are_exact_at_every_density(points, sites):
    expected = []
    for site_id, point in enumerate(points):
        ranked = sorted(
            (haversine_km(point, p), n)
            for n, p in enumerate(points)
            if n % 3 and n != site_id
        )
        expected += [
            (site_id, rank, n, d)
            for rank, (d, n) in enumerate(ranked[:3], 1)
            if d <= 100
        ]
    assert_rows_equal(
        collect_sorted_tuples(
            proximity.find_nearest_neighbours(sites, sites.filter("id % 3 > 0"), 3, 100)
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_shard", [20, 1000])
def test_neighbour_median_excludes_current_row(points, sites, rows_per_shard):
    expected = []
    for site_id, point in enumerate(points):
        values = [
            float(n % 7)
            for n, p in enumerate(points)
            if n != site_id and haversine_km(point, p) <= 50
        ]
        expected.append(
            (site_id, len(values), statistics.median(values) if values else None)
        )
    values_df = sites.selectExpr("*", "double(id % 7) AS value")
    medians_df = neighbourhoods.with_neighbour_median(
        values_df, "value", 50.0, [], rows_per_shard
    )
    assert_rows_equal(
        collect_sorted_tuples(medians_df, "id", "neighbours", "neighbour_median"),
        expected,
    )


def find_expected_neighbours(dataset):
    cities = collect_sorted_tuples(
        run_sql(dataset, "SELECT city_id, latitude, longitude FROM cities")
    )
    coordinates = {city: point for city, *point in cities if None not in point}
    return {
        a: [
            b
            for b in coordinates
            if a != b and haversine_km(coordinates[a], coordinates[b]) <= 50
        ]
        for a in coordinates
    }


def test_spatial_fill_propagates_one_hop_per_iteration(spark, each_dataset):
    neighbours = find_expected_neighbours(each_dataset)
    values_by_day = defaultdict(dict)
    for city, day, mean, *_ in collect_sorted_tuples(
        run_sql(each_dataset, DAILY_FIGURES)
    ):
        if city in neighbours:
            values_by_day[day][city] = (mean, 0, 0)
    for city_values in values_by_day.values():
        for hop in count(1):
            neighbour_values = {
                city: [
                    city_values[neighbour_id][0]
                    for neighbour_id in neighbour_ids
                    if neighbour_id in city_values
                ]
                for city, neighbour_ids in neighbours.items()
                if city not in city_values
            }
            if not any(neighbour_values.values()):
                break
            city_values.update(
                {
                    c: (statistics.fmean(v), hop, len(v))
                    for c, v in neighbour_values.items()
                    if v
                }
            )
    expected = [
        (city, day, *fields)
        for day, city_values in values_by_day.items()
        for city, fields in city_values.items()
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.spatial_fill_temperature(spark, each_dataset)),
        expected,
    )


def test_storm_systems_are_connected_components_of_rainy_city_hours(
    spark, each_dataset
):
    neighbours = find_expected_neighbours(each_dataset)
    rainy_hours_sql = f"""SELECT city_id, {hour_start()} FROM observations
        WHERE weather_main IN ('Rain', 'Thunderstorm') AND coletado_em IS NOT NULL"""
    rainy_hours = collect_sorted_tuples(run_sql(each_dataset, rainy_hours_sql))
    nodes = {(hour, city) for city, hour in rainy_hours if city in neighbours}

    def get_adjacent_nodes(hour, city):
        return {
            (hour + timedelta(hours=1), city),
            *((hour, neighbour) for neighbour in neighbours[city]),
        }

    edges = [
        (node, other) for node in nodes for other in get_adjacent_nodes(*node) & nodes
    ]
    expected = [
        (*min(system), max(system)[0], len(system), len({city for _, city in system}))
        for system in find_connected_components(nodes, edges)
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.storm_systems(spark, each_dataset)), expected
    )


@pytest.mark.parametrize("few", [1, 10**6])
def test_storm_linking_is_exact_in_dense_areas(points, sites, few):
    nodes = {
        node for node in product(range(len(points)), range(8)) if sum(node) % 5 < 2
    }
    edges = [
        ((city, hour), (other_city, other_hour))
        for city, hour in nodes
        for other_city, other_hour in nodes
        if (city == other_city and other_hour == hour + 1)
        or (other_hour == hour and haversine_km(points[city], points[other_city]) <= 50)
    ]
    city_hours_df = (
        sites.selectExpr("id AS city_id", "site", "explode(sequence(0, 7)) AS hour")
        .filter("(city_id + hour) % 5 < 2")
        .selectExpr("*", "city_id * 8 + hour AS id")
    )
    linked_df = linking.with_storm(city_hours_df, 50, few)
    nodes_by_storm = defaultdict(set)
    for storm, *node in collect_sorted_tuples(linked_df, "storm", "city_id", "hour"):
        nodes_by_storm[storm].add(tuple(node))
    assert sorted(map(sorted, nodes_by_storm.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )


def test_dense_clusters_just_outside_radius_avoid_quadratic_comparisons(spark):
    def count_comparisons(size):
        # Two diagonal strips, 51 km apart, whose bounding boxes are well within the radius.
        along = rand(1) * 0.2
        across = rand(2) * 0.05 + col("id") % 2 * 0.51
        point = geo_point(0.6 * along + 0.8 * across, 0.8 * along - 0.6 * across)
        clusters_df = spark.range(2 * size).select(
            point.alias("site"), lit(0).alias("hour")
        )
        cells_df = (
            linking.with_cube(clusters_df, 50)
            .withColumn("group", col("cube"))
            .checkpoint()
        )
        comparison_count = F.sum(
            when(col("outcome") == "few", col("site_pairs")).otherwise(1)
        )
        return sum(
            candidates_df.agg(comparison_count).first()[0]
            for candidates_df in linking.refine_candidate_pairs(cells_df, None, 50)
        )

    small_count = count_comparisons(500)
    large_count = count_comparisons(2000)
    assert large_count < 4 * small_count < 500**2 / 2


def track_rain_on_equator(spark, *wet_cities_by_hour):
    """Return storm tracks sorted by starting longitude.

    The cities are 0.3 degrees (33 km) apart along the equator and span the date line.
    """
    cities = [
        {"city_id": n, "latitude": 0.0, "longitude": (359 + 0.3 * n) % 360 - 180}
        for n in range(41)
    ]
    readings = [
        {
            "city_id": city,
            "coletado_em": at("2018-11-01 19:00") + timedelta(hours=hour),
            "weather_main": "Rain" if city in wet_cities else "Clear",
            "pressure": 1005 if city in wet_cities else 1012,
        }
        for city in range(41)
        for hour, wet_cities in enumerate([(), (), (), *wet_cities_by_hour])
    ]
    # Rain without falling pressure must not produce a track.
    readings.append(
        {"city_id": 0, "coletado_em": at("2018-11-09"), "weather_main": "Rain"}
    )
    tracks_df = tracks.track_storms(
        make_observations_df(spark, readings), make_df(spark, TABLES["cities"], cities)
    )
    return sorted(
        group_points_by_track(tracks_df), key=lambda path: path[0]["longitude"] % 360
    )


def group_points_by_track(points):
    by_track = defaultdict(list)
    for point in collect_dicts(points.orderBy("step")):
        by_track[point["track_id"]].append(point)
    return list(by_track.values())


def test_converging_fronts_keep_separate_tracks_until_they_merge(spark):
    wet_cities_by_hour = [(step, 20 - step, 30) for step in range(11)]
    eastward, westward, stationary = track_rain_on_equator(spark, *wet_cities_by_hour)
    for path, heading in ((eastward, 90), (westward, 270)):
        assert path[0]["speed_kmh"] is None and path[0]["next_cities"] == []
        for point in path[1:]:
            assert point["speed_kmh"] == pytest.approx(33.36, abs=0.02)
            assert point["heading"] == pytest.approx(heading)
    for city, point in enumerate(eastward[1:8], 1):
        assert point["longitude"] % 360 == pytest.approx(179 + 0.3 * city)
        assert point["next_cities"][0] == city + 2
        assert sorted(point["next_cities"]) == [city + 1, city + 2, city + 3]
        assert point["next_reached"] == point["next_observed"] == 3

    absorbed, surviving = sorted((eastward, westward), key=len)
    assert (len(absorbed), len(surviving)) == (10, 11)
    assert [point["merged_into"] for point in absorbed] == [None] * 9 + [
        surviving[0]["track_id"]
    ]
    assert {
        (point["speed_kmh"], *point["next_cities"]) for point in stationary[1:]
    } == {(0,)}


def test_storm_split_starts_a_second_track(spark):
    wet_cities_by_hour = [
        (10,),
        (9, 10, 11),
        *((10 - step, 10 + step) for step in range(2, 6)),
    ]
    child, parent = sorted(track_rain_on_equator(spark, *wet_cities_by_hour), key=len)
    assert [point["split_from"] for point in child] == [
        parent[0]["track_id"],
        None,
        None,
        None,
    ]
    assert sorted(path[-1]["heading"] for path in (child, parent)) == pytest.approx(
        [90, 270]
    )
    max_speed = max(point["speed_kmh"] or 0 for point in child + parent)
    assert max_speed == pytest.approx(33.36, abs=0.02)


def test_tracks_cover_consecutive_hours(spark, each_dataset):
    paths = group_points_by_track(queries.storm_tracks(spark, each_dataset))
    assert max(map(len, paths)) > 3
    for path in paths:
        start = path[0]["hour_start"]
        hour_offsets = [
            (point["hour_start"] - start) / timedelta(hours=1) for point in path
        ]
        assert (
            hour_offsets
            == [point["step"] - 1 for point in path]
            == list(range(len(path)))
        )
        assert any(point["wet_cities"] for point in path)
        assert any(point["falling_cities"] for point in path)
        assert all(point["speed_kmh"] for point in path if point["next_cities"])
