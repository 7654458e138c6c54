"""Geospatial distance joins. Only sites in the same or adjacent grid cells are compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from garoa.functions.geo import grid_cell_id, cell_offsets, distance_km
from garoa.operators.groups import top_n_per_key
from garoa.session import get_shuffle_partitions

# A cell with more rows than this on the left side of a join is split across several tasks.
ROWS_PER_SHARD = 256

# Maximum number of times the nearest-neighbour search radius is divided by 4 in dense areas.
_MAX_REFINEMENTS = 5


def assign_shards(
    left: DataFrame,
    right: DataFrame,
    radius_km: float | Column,
    on: Sequence[str],
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Shard both sides so that each pair of rows within the radius shares exactly one shard.

    A left row is assigned to one shard by ``site``, and a right row is replicated to every shard
    in range of ``near``. Return both DataFrames and the shard key columns.
    """
    # The margin allows for floating-point error at cell boundaries.
    cell_size_km = radius_km * 2.001
    cell_keys = [*on, "_cell"]
    sharded_left = left.withColumn("_cell", grid_cell_id("site", cell_size_km))
    # A 2x2x2 block of cells covers every point within half a cell width of a site.
    sharded_right = (
        right.withColumn("_corner", grid_cell_id("near", cell_size_km, shift=0.5))
        .withColumn("_offset", explode(lit(cell_offsets([0, 1]))))
        .withColumn("_cell", col("_corner") + col("_offset"))
    )

    skewed_cells = (
        sharded_left.groupBy(*cell_keys)
        .agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        .filter(col("_shards") > 1)
    )
    num_shards = coalesce("_shards", lit(1))
    sharded_left = sharded_left.join(skewed_cells, cell_keys, "left").select(
        *left.columns,
        "_cell",
        pmod(xxhash64(*left.columns), num_shards).alias("_shard")
    )
    sharded_right = sharded_right.join(skewed_cells, cell_keys, "left").select(
        *right.columns,
        "_cell",
        explode(sequence(lit(0), num_shards - 1)).alias("_shard")
    )
    # Set the partition count so that AQE does not coalesce: small inputs can produce many pairs.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    shard_keys = [*cell_keys, "_shard"]
    return (
        sharded_left.repartition(num_partitions, *shard_keys),
        sharded_right.repartition(num_partitions, *shard_keys),
        shard_keys,
    )


def within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float | Column,
    on: Sequence[str] = (),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join rows whose ``site`` (left) and ``near`` (right) are in range, adding ``distance_km``.

    ``on`` lists additional join keys, which ``radius_km`` may reference. Deduplicate or aggregate
    rows with identical coordinates first, or the output grows quadratically with their number.
    """
    sharded_left, sharded_right, shard_keys = assign_shards(
        left, right, radius_km, on, rows_per_shard
    )
    return (
        sharded_left.join(sharded_right, shard_keys)
        .withColumn("distance_km", distance_km("site", "near"))
        .filter(col("distance_km") <= radius_km)
        .drop("_cell", "_shard")
    )


def find_nearest_neighbours(
    query_points: DataFrame,
    candidates: DataFrame,
    k: int,
    radius_km: float,
    among_candidates: bool = True,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query point within the radius.

    Both inputs have a unique ``id`` and a ``site``. The result has ``id``, ``place``,
    ``neighbour_id`` and ``distance_km``, with ties broken by lowest ``neighbour_id``. Pairs with
    equal IDs are excluded as self-matches only if ``among_candidates`` is true.

    Two optimisations keep dense areas cheap. Candidates at the same site are pruned to the lowest
    IDs. And if a query point's small cell has enough candidates, its search radius shrinks to
    span just that cell.
    """
    required_count = k + 1
    pruned_candidates = top_n_per_key(
        candidates, ["site"], ["id"], required_count
    ).selectExpr("id AS neighbour_id", "site AS near")
    search_radii = [float(radius_km) / 4**step for step in range(_MAX_REFINEMENTS + 1)]
    search_radius = col("reach")

    def explode_radii(df: DataFrame, radii: list[float]) -> DataFrame:
        return df.withColumn("reach", explode(lit(radii)))

    # Any two sites in the same cell are less than two cell widths apart.
    dense_cells = (
        explode_radii(pruned_candidates, search_radii[1:])
        .groupBy("reach", grid_cell_id("near", search_radius / 2).alias("small_cell"))
        .count()
        .filter(col("count") >= required_count)
    )
    points_with_radius = (
        explode_radii(query_points, search_radii)
        .withColumn("small_cell", grid_cell_id("site", search_radius / 2))
        .join(dense_cells, ["reach", "small_cell"], "left")
        .filter(isnotnull("count") | (search_radius == search_radii[0]))
        .groupBy("id", "site")
        .agg(F.min(search_radius).alias("reach"))
    )
    pairs = within(
        points_with_radius,
        explode_radii(pruned_candidates, search_radii),
        search_radius,
        on=["reach"],
    )
    neighbours = (
        pairs.filter(col("id") != col("neighbour_id")) if among_candidates else pairs
    )
    return top_n_per_key(neighbours, ["id"], ["distance_km", "neighbour_id"], k).select(
        "id", "place", "neighbour_id", "distance_km"
    )
