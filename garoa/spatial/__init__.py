"""Spatial weather analysis: neighbour checks, interpolation, imputation and storm detection."""

from pyspark.sql import DataFrame

from garoa.functions.geo import geo_point
from garoa.functions.limits import all_not_null

# Cities within this distance are assumed to have similar weather.
NEIGHBOUR_RADIUS_KM = 50.0


def get_city_positions(cities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``city_id``, ``site`` and ``extra_cols`` for cities with non-null coordinates."""
    geocoded_cities = cities.filter(all_not_null("latitude", "longitude"))
    return geocoded_cities.select("city_id", geo_point().alias("site"), *extra_cols)
