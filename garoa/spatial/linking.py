"""Cluster city-hours into areas and storms without all-pairs comparisons in dense regions.

Space is divided into a grid of cubes small enough that all sites in a cube are neighbours. Two
cubes are then connected by any one pair of sites within the radius, which bounding box checks can
usually confirm or rule out.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode_outer,
    expr,
    floor,
    lag,
    last,
    when,
    xxhash64,
)

from garoa.functions.geo import (
    grid_cell_id,
    cell_offsets,
    neighbor_cell_ids,
    chord_km,
    distance_km,
    to_cartesian,
)
from garoa.operators.columns import union_by_name
from garoa.operators.components import label_connected_components
from garoa.session import checkpoint_reliably, materialize

# Slightly more than sqrt(3), the diagonal of a cube in edge lengths.
_EDGES_PER_RADIUS = 1.75

# Side length, in cubes, of the blocks used as join keys. A power of two, so that rounding cannot
# split a cube across blocks.
_CUBES_PER_BLOCK = 16

# Each refinement divides the subcube edge by four. At this depth, subcubes are about 1 cm wide.
_MAX_REFINEMENTS = 11

# Two subcubes with at most this many site pairs are compared by brute force.
BRUTE_FORCE_MAX_PAIRS = 256

_CUBE_HOUR_KEYS = ["cube", "hour"]


def with_cube(city_hours: DataFrame, radius_km: float) -> DataFrame:
    """Add ``cube``, the grid cell id of each row's ``site``."""
    return city_hours.withColumn(
        "cube", grid_cell_id("site", radius_km / _EDGES_PER_RADIUS)
    )


def _add_near_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"near_{name}" for name in df.columns))


def _subdivide_cubes(df: DataFrame, radius_km: float, depth: int) -> DataFrame:
    """Add each row's hourly subcube id at ``depth`` (``part``) and its parent id (``whole``)."""

    def subcube_id(level: int) -> Column:
        grid_coords = (
            axis / (radius_km / _EDGES_PER_RADIUS) for axis in to_cartesian("site")
        )
        return xxhash64("hour", *(floor(coord * 4.0**level) for coord in grid_coords))

    return df.withColumns({"whole": subcube_id(depth - 1), "part": subcube_id(depth)})


def _bounding_boxes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, bounding box and a representative ``site`` for each subcube."""
    point = to_cartesian("site")
    return df.groupBy(*keys, "part").agg(
        count("*").alias("size"),
        F.min("site").alias("site"),
        array(*map(F.min, point)).alias("low"),
        array(*map(F.max, point)).alias("high"),
    )


def _join_adjacent_boxes(
    left: DataFrame, right: DataFrame, radius_km: float, offsets: list[int]
) -> DataFrame:
    """Join same-hour boxes whose cube ids differ by one of ``offsets`` (up to two cubes per axis).

    A right-side box is replicated to a neighbouring block only if it is near the boundary, giving
    about two copies per box instead of one per offset. The number of boxes per block and hour is
    bounded regardless of site density.
    """
    edge_km = radius_km / _EDGES_PER_RADIUS
    block_km = edge_km * _CUBES_PER_BLOCK
    # The margin allows for rounding errors at block boundaries.
    with_blocks = right.withColumn(
        "block", neighbor_cell_ids("near_site", block_km, 2.001 * edge_km)
    )
    replicated = with_blocks.withColumn("block", explode_outer("block"))
    return (
        left.withColumn("block", grid_cell_id("site", block_km))
        .join(replicated.withColumnRenamed("near_hour", "hour"), ["block", "hour"])
        .filter((col("near_cube") - col("cube")).isin(offsets))
        .withColumnsRenamed({"group": "one", "near_group": "other"})
    )


def _classify_pairs(
    pairs: DataFrame, radius_km: float, brute_force_limit: int
) -> DataFrame:
    """Assign an ``outcome`` to each subcube pair.

    Resolved pairs are ``touching`` or ``apart``. Unresolved pairs are ``few`` or ``many``,
    depending on the number of site pairs to check.
    """
    gaps = [
        expr(
            f"greatest(low[{axis}] - near_high[{axis}], near_low[{axis}] - high[{axis}], 0)"
        )
        for axis in range(3)
    ]
    are_points = expr("low = high AND near_low = near_high")
    outcome = (
        when(distance_km("site", "near_site") <= radius_km, "touching")
        .when(
            are_points | (sum(gap * gap for gap in gaps) > chord_km(radius_km) ** 2),
            "apart",
        )
        .when(col("site_pairs") <= brute_force_limit, "few")
        .otherwise("many")
    )
    with_counts = pairs.withColumn("site_pairs", col("size") * col("near_size"))
    return with_counts.select(
        "one", "other", "part", "near_part", "site_pairs", outcome.alias("outcome")
    )


def _filter_by_outcome(pairs: DataFrame, *outcomes: str) -> DataFrame:
    return pairs.filter(col("outcome").isin(*outcomes))


def refine_candidate_pairs(
    left: DataFrame,
    right: DataFrame | None,
    radius_km: float,
    brute_force_limit: int = BRUTE_FORCE_MAX_PAIRS,
) -> Iterator[DataFrame]:
    """Yield the classified subcube pairs at each refinement depth.

    A pair is subdivided only if it is unresolved, too large for brute force, and its groups are not
    already linked by another pair. Such pairs occur where two dense clusters are about one radius
    apart. See ``find_adjacent_groups`` for the arguments.
    """
    offsets = cell_offsets(range(-2, 3))
    if right is None:
        right, offsets = left, [offset for offset in offsets if offset > 0]

    def build_boxes(depth: int, *keys: str) -> tuple[DataFrame, DataFrame]:
        left_boxes, right_boxes = (
            _bounding_boxes(_subdivide_cubes(df, radius_km, depth), *keys)
            for df in (left, right)
        )
        return left_boxes, _add_near_prefix(right_boxes)

    pairs = _join_adjacent_boxes(
        *build_boxes(0, *_CUBE_HOUR_KEYS, "group"), radius_km, offsets
    )
    for depth in range(1, _MAX_REFINEMENTS + 2):
        yield (
            classified := materialize(
                _classify_pairs(pairs, radius_km, brute_force_limit)
            )
        )
        linked = (
            _filter_by_outcome(classified, "touching").select("one", "other").distinct()
        )
        unresolved = _filter_by_outcome(classified, "many").join(
            linked, ["one", "other"], "left_anti"
        )
        if unresolved.isEmpty():
            return
        left_boxes, right_boxes = build_boxes(depth, "whole")
        parent_pairs = unresolved.selectExpr(
            "one", "other", "part AS whole", "near_part AS near_whole"
        )
        pairs = parent_pairs.join(left_boxes, "whole").join(right_boxes, "near_whole")


def find_adjacent_groups(
    left: DataFrame,
    right: DataFrame | None,
    radius_km: float,
    brute_force_limit: int = BRUTE_FORCE_MAX_PAIRS,
) -> DataFrame:
    """Return the pairs of groups that have sites within ``radius_km`` in the same hour.

    Both inputs need ``hour``, ``site``, ``cube`` and a ``group`` that is constant per cube and
    hour. In the result, ``one`` is the group from ``left`` and ``other`` the group from ``right``.
    If ``right`` is None, ``left`` is self-joined.
    """
    matches = []
    for depth, classified in enumerate(
        refine_candidate_pairs(left, right, radius_km, brute_force_limit)
    ):
        left_sites, right_sites = (
            _subdivide_cubes(df, radius_km, depth).select("part", "site").distinct()
            for df in (left, left if right is None else right)
        )
        brute_force_outcomes = (
            ("few", "many") if depth == _MAX_REFINEMENTS else ("few",)
        )
        site_pairs = (
            _filter_by_outcome(classified, *brute_force_outcomes)
            .join(left_sites, "part")
            .join(_add_near_prefix(right_sites), "near_part")
        )
        within_radius = site_pairs.filter(distance_km("site", "near_site") <= radius_km)
        matches += [_filter_by_outcome(classified, "touching"), within_radius]
    return union_by_name(pairs.select("one", "other") for pairs in matches).distinct()


def _merge_adjacent_groups(
    df: DataFrame, groups: DataFrame, radius_km: float, brute_force_limit: int
) -> DataFrame:
    """Add each row's ``group`` by cube and hour, then merge groups into connected components."""
    grouped = checkpoint_reliably(df.join(groups, _CUBE_HOUR_KEYS))
    return label_connected_components(
        grouped,
        "group",
        find_adjacent_groups(grouped, None, radius_km, brute_force_limit),
    )


def with_area(city_hours: DataFrame, radius_km: float) -> DataFrame:
    """Add ``cube`` and ``area`` to rows that have ``site``, ``hour`` and a unique ``id``.

    An area is a connected component in which same-hour rows within the radius are linked.
    """
    indexed = checkpoint_reliably(with_cube(city_hours, radius_km))
    groups = indexed.groupBy(*_CUBE_HOUR_KEYS).agg(F.min("id").alias("group"))
    return _merge_adjacent_groups(
        indexed, groups, radius_km, BRUTE_FORCE_MAX_PAIRS
    ).withColumnRenamed("group", "area")


def with_storm(
    city_hours: DataFrame,
    radius_km: float,
    brute_force_limit: int = BRUTE_FORCE_MAX_PAIRS,
) -> DataFrame:
    """Add ``storm`` to rows that have ``city_id``, ``site``, ``hour`` and a unique ``id``.

    A storm is a connected component in which two rows are linked if they are within the radius in
    the same hour, or are consecutive hours of the same city.
    """
    previous_hour = lag("hour").over(Window.partitionBy("city_id").orderBy("hour"))
    is_consecutive = col("hour") - previous_hour == 1
    indexed = checkpoint_reliably(
        with_cube(city_hours, radius_km).withColumn("goes_on", is_consecutive)
    )

    # Sessionize each cube: a run of linked hours starts as one group, labelled by its first row id.
    cube_window = Window.partitionBy("cube").orderBy("hour")
    sessions = (
        indexed.groupBy(*_CUBE_HOUR_KEYS)
        .agg(when(bool_or("goes_on"), None).otherwise(F.min("id")).alias("opener"))
        .select(
            *_CUBE_HOUR_KEYS,
            last("opener", ignorenulls=True).over(cube_window).alias("group"),
        )
    )
    storms = _merge_adjacent_groups(
        indexed, sessions, radius_km, brute_force_limit
    ).withColumnRenamed("group", "storm")
    return storms.drop("cube", "goes_on")
