"""Exact sums and medians within a radius, without materialising pairs of rows.

Values are replicated once to each grid cell in range. A task then applies a distance mask to one
batch of the cell's sites at a time. Dense cells are split into shards, and long histories into
hash buckets (``_lane``). ``homes`` holds the query points and ``visitors`` their candidate
neighbours.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    xxhash64,
)

from garoa.functions.geo import EARTH_RADIUS_KM, grid_cell_id, neighbor_cell_ids
from garoa.operators.proximity import assign_shards
from garoa.session import get_shuffle_partitions

ROWS_PER_SHARD = 16_384

_GROUPS_PER_LANE = 64
_DISTANCES_AT_ONCE = 1 << 22

# Cell width for sums, in radii. Cells are wide because each costs a UDF call, even with few sites.
_RADII_PER_CELL = 8


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    """Convert each row's ``site`` to a 3D unit vector."""
    latitude, longitude = (
        np.radians(field.to_numpy()) for field in rows["site"].flatten()
    )
    cos_lat = np.cos(latitude)
    return np.column_stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )


def _in_reach(
    homes: np.ndarray, visitors: np.ndarray, radius_km: float
) -> Iterator[np.ndarray]:
    """Yield a boolean mask per batch of ``homes``, marking the ``visitors`` in range of each."""
    batch_size = max(_DISTANCES_AT_ONCE // max(len(visitors), 1), 1)
    for start in range(0, len(homes), batch_size):
        yield homes[start : start + batch_size] @ visitors.T >= np.cos(
            radius_km / EARTH_RADIUS_KM
        )


def choose_bucket_count(rows: DataFrame, on: Sequence[str]) -> int:
    """Choose the number of hash buckets so that each holds few distinct values of ``on``."""
    return rows.select(lit(0), *on).distinct().count() // _GROUPS_PER_LANE + 1


def _with_group_bucket(
    rows: DataFrame, on: Sequence[str], num_buckets: int
) -> DataFrame:
    group_hash = xxhash64(lit(0), *on)
    return rows.withColumns(
        {"_group": group_hash, "_lane": pmod(group_hash, lit(num_buckets))}
    )


def _apply_per_shard(
    homes: DataFrame,
    visitors: DataFrame,
    radius_km: float,
    rows_per_shard: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of ``homes``, cogrouped with its candidate neighbours."""
    # Re-alias the columns to avoid ambiguous self-join references when both sides share a source.
    candidates = visitors.toDF(*visitors.columns).withColumnRenamed("site", "near")
    homes, candidates, shard_keys = assign_shards(
        homes, candidates, radius_km, ["_lane"], rows_per_shard
    )
    visitors = candidates.withColumnRenamed("near", "site")
    return (
        homes.groupBy(*shard_keys)
        .cogroup(visitors.groupBy(*shard_keys))
        .applyInArrow(func, schema)
    )


def _row_indices_by_group(rows: pa.Table) -> dict[int, np.ndarray]:
    return rows.select(["_group"]).to_pandas().groupby("_group").indices


def _neighbour_medians(
    mask: np.ndarray, values: np.ndarray, query_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the leave-one-out count and median of the sorted ``values`` per row of ``mask``."""
    cumulative_counts = np.cumsum(mask, axis=1, dtype=np.int32)
    neighbour_counts = cumulative_counts[:, -1] - 1

    def value_at_rank(rank: np.ndarray) -> np.ndarray:
        value, next_value = (
            values[(cumulative_counts > (rank + n)[:, None]).argmax(axis=1)]
            for n in (0, 1)
        )
        return np.where(value < query_values, value, next_value)

    return (
        neighbour_counts,
        (
            value_at_rank((neighbour_counts - 1) // 2)
            + value_at_rank(neighbour_counts // 2)
        )
        / 2,
    )


def with_neighbour_median(
    rows: DataFrame,
    value: str,
    radius_km: float,
    on: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Add ``neighbours`` and ``neighbour_median``: the count and median of each row's neighbours.

    Neighbours are the other rows with the same ``on`` keys and a ``site`` within the radius. Values
    must not be null. ``rows`` is read several times and must be deterministic, so checkpoint it.
    """
    columns = rows.columns

    def compute_shard_medians(homes: pa.Table, visitors: pa.Table) -> pa.Table:
        visitors = visitors.sort_by(value)
        query_vectors = _unit_vectors(homes)
        candidate_vectors = _unit_vectors(visitors)
        query_values = homes[value].to_numpy()
        candidate_values = visitors[value].to_numpy()
        query_groups = _row_indices_by_group(homes)
        candidate_groups = _row_indices_by_group(visitors)
        counts = np.zeros(len(homes), np.int64)
        medians = np.zeros(len(homes))
        for group, remaining_idx in query_groups.items():
            for mask in _in_reach(
                query_vectors[remaining_idx],
                candidate_vectors[candidate_groups[group]],
                radius_km,
            ):
                batch_idx, remaining_idx = np.split(remaining_idx, [len(mask)])
                counts[batch_idx], medians[batch_idx] = _neighbour_medians(
                    mask,
                    candidate_values[candidate_groups[group]],
                    query_values[batch_idx],
                )
        result = homes.select(columns).append_column("neighbours", pa.array(counts))
        return result.append_column(
            "neighbour_median", pa.array(medians, mask=counts == 0)
        )

    bucketed_df = _with_group_bucket(rows, on, choose_bucket_count(rows, on))
    candidates = bucketed_df.select("site", value, "_group", "_lane")
    schema = f"{rows.schema.toDDL()}, neighbours long, neighbour_median double"
    return _apply_per_shard(
        bucketed_df,
        candidates,
        radius_km,
        rows_per_shard,
        compute_shard_medians,
        schema,
    )


def _assign_matched_shards(
    sites: DataFrame, values: DataFrame, radius_km: float, rows_per_shard: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Shard like ``assign_shards``, but use wider cells and keep only those on both sides."""
    cell_size_km = radius_km * _RADII_PER_CELL
    homes = sites.withColumn("_cell", grid_cell_id("site", cell_size_km))
    # The margin allows for floating-point error at cell boundaries.
    values_with_cells = values.withColumn(
        "_cell", neighbor_cell_ids("site", cell_size_km, radius_km * 1.001)
    )
    visitors = values_with_cells.withColumn("_cell", explode_outer("_cell"))

    shard_counts = homes.groupBy("_cell").agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    homes = (
        homes.join(visitors.select("_cell", "_lane").distinct(), "_cell")
        .join(shard_counts, "_cell")
        .withColumn("_shard", pmod(xxhash64(*sites.columns), col("_shards")))
    )
    visitors = visitors.join(shard_counts, "_cell").withColumn(
        "_shard", expr("explode(sequence(0L, _shards - 1))")
    )
    num_partitions = get_shuffle_partitions(sites.sparkSession)
    shard_keys = ["_lane", "_cell", "_shard"]
    # Re-alias the columns to avoid ambiguous self-join references when both sides share a source.
    homes, visitors = (
        df.toDF(*df.columns).repartition(num_partitions, *shard_keys)
        for df in (homes, visitors)
    )
    return homes, visitors, shard_keys


def sum_within_radius(
    sites: DataFrame,
    values: DataFrame,
    radius_km: float,
    group_key: str,
    num_buckets: int,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Sum the ``values`` within the radius of each site by ``group_key``, omitting empty groups.

    Both inputs need a ``site``, which the result drops. All other columns of ``values`` are summed.
    """
    passthrough_columns = sites.drop("site").columns
    sum_columns = values.drop("site", group_key).columns

    def compute_shard_sums(homes: pa.Table, visitors: pa.Table) -> pa.Table:
        latitude, longitude = (field.to_numpy() for field in visitors["site"].flatten())
        _, unique_idx, location_idx = np.unique(
            latitude + 1j * longitude, return_index=True, return_inverse=True
        )
        query_vectors = _unit_vectors(homes)
        candidate_vectors = _unit_vectors(visitors.select(["site"]).take(unique_idx))
        group_codes, groups = pd.factorize(visitors["_group"].to_numpy())
        location_sums = np.zeros(
            (len(candidate_vectors), len(groups), 1 + len(sum_columns))
        )
        input_arrays = [
            np.ones(len(visitors)),
            *(visitors[name].to_numpy() for name in sum_columns),
        ]
        np.add.at(
            location_sums, (location_idx, group_codes), np.column_stack(input_arrays)
        )

        # Sort for spatial locality, so that each batch can prune most candidates as out of range.
        spatial_order = np.lexsort(
            np.floor(query_vectors.T * EARTH_RADIUS_KM / radius_km)
        )
        batch_sums = [location_sums[:0]]
        for mask in _in_reach(
            query_vectors[spatial_order], candidate_vectors, radius_km
        ):
            in_range = mask.any(axis=0)
            batch_sums.append(
                np.tensordot(mask[:, in_range], location_sums[in_range], 1)
            )
        totals = np.vstack(batch_sums)
        sorted_idx, group_idx = np.nonzero(totals[:, :, 0])
        query_idx = spatial_order[sorted_idx]
        group_row_idx = np.unique(group_codes, return_index=True)[1][group_idx]
        result = (
            homes.select(passthrough_columns)
            .take(query_idx)
            .append_column(group_key, visitors[group_key].take(group_row_idx))
        )
        for name, column in zip(sum_columns, totals[sorted_idx, group_idx, 1:].T):
            result = result.append_column(name, pa.array(column))
        return result

    bucketed_df = _with_group_bucket(values, [group_key], num_buckets)
    homes, visitors, shard_keys = _assign_matched_shards(
        sites, bucketed_df, radius_km, rows_per_shard
    )
    fields = [
        sites.drop("site").schema.toDDL(),
        values.select(group_key).schema.toDDL(),
    ]
    schema = ", ".join(fields + [f"{name} double" for name in sum_columns])
    return (
        homes.groupBy(*shard_keys)
        .cogroup(visitors.groupBy(*shard_keys))
        .applyInArrow(compute_shard_sums, schema)
    )
