"""Geospatial distances and grid indexing. A point is a struct of ``latitude`` and ``longitude``."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    atan2,
    cos,
    degrees,
    floor,
    hypot,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from garoa.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# A cell id packs three 21-bit coordinates, enough for cells as small as ten metres.
_CELL_STRIDES = (2**42, 2**21, 1)


def geo_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def _to_radians(point: ColumnOrName) -> tuple[Column, Column]:
    point = as_column(point)
    return radians(point["latitude"]), radians(point["longitude"])


def distance_km(point1: ColumnOrName, point2: ColumnOrName) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = _to_radians(point1), _to_radians(point2)
    sin_half_dlat = sin((lat2 - lat1) / 2)
    sin_half_dlon = sin((lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(lat1) * cos(lat2) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / 2 / EARTH_RADIUS_KM)


def bearing(origin: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute the initial bearing from ``origin`` to ``target``, in degrees clockwise from north."""
    (lat1, lon1), (lat2, lon2) = _to_radians(origin), _to_radians(target)
    east = sin(lon2 - lon1) * cos(lat2)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(lon2 - lon1)
    return (degrees(atan2(east, north)) + 360) % 360


def to_cartesian(point: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z in km, which avoids longitude wraparound."""
    latitude, longitude = _to_radians(point)
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def from_cartesian(x: Column, y: Column, z: Column) -> Column:
    """Project Earth-centred Cartesian coordinates onto the surface as a point."""
    return geo_point(degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x)))


def grid_cell_id(
    point: ColumnOrName, cell_size_km: float | Column, shift: float = 0.0
) -> Column:
    """Return the id of the cell containing the point, in a 3D grid offset by ``shift`` cells.

    A Cartesian grid needs no special cases at the poles or the date line.
    """
    x, y, z = (
        floor(coord / cell_size_km - shift) * stride
        for coord, stride in zip(to_cartesian(point), _CELL_STRIDES)
    )
    return x + y + z


def neighbor_cell_ids(
    point: ColumnOrName, cell_size_km: float, radius_km: float
) -> Column:
    """Return the ids of cells within ``radius_km`` (at most half a cell) of the point on every axis."""
    x, y, z = (
        [
            floor((coord + offset) / cell_size_km) * stride
            for offset in (-radius_km, radius_km)
        ]
        for coord, stride in zip(to_cartesian(point), _CELL_STRIDES)
    )
    return array_distinct(array(*map(sum, product(x, y, z))))


def cell_offsets(steps: Sequence[int]) -> list[int]:
    """Return the cell id offsets for every combination of ``steps`` along the three axes."""
    axis_offsets = ([step * stride for step in steps] for stride in _CELL_STRIDES)
    return [sum(offsets) for offsets in product(*axis_offsets)]
