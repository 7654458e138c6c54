"""Temperature normals per city: sigma-clipped means by hour of day and fitted daily cycles."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    covar_pop,
    explode,
    greatest,
    hypot,
    isnull,
    lit,
    pmod,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from garoa.functions.clock import DAY, hour_of, count_distinct_hours
from garoa.functions.limits import all_not_null, is_valid_reading
from garoa.functions.numeric import abs_diff
from garoa.schemas import to_ddl
from garoa.session import checkpoint_reliably, get_shuffle_partitions, materialize

_GROUP_KEYS = ["city_id", "hora"]
_NORMALS_SCHEMA = {
    "city_id": "bigint",
    "hora": "int",
    "kept": "bigint",
    "discarded": "bigint",
    "rounds": "int",
    "temp_normal": "double",
    "temp_low": "double",
    "temp_high": "double",
}

# Prevents floating-point error from clipping values in a group with zero variance.
_CLIP_TOLERANCE = 1e-9

# A daily cycle with an amplitude below this many degrees has no meaningful peak.
_MIN_SPREAD = 1e-6


def _clip_batch(batch: pa.RecordBatch, num_stddevs: float) -> pa.RecordBatch:
    """Sigma-clip all groups in a batch at once. Each row holds one group's sorted ``histogram``."""
    histograms = batch.column("histogram")
    group_idx = histograms.value_parent_indices().to_numpy()
    value, count = (field.to_numpy() for field in histograms.flatten().flatten())
    total_count = np.bincount(group_idx, count)
    iterations = np.zeros(len(batch), np.int32)
    while True:
        inlier_count = np.bincount(group_idx, count)
        mean = np.bincount(group_idx, count * value) / inlier_count
        deviation = np.abs(value - mean[group_idx])
        stddev = np.sqrt(
            np.bincount(group_idx, count * deviation**2)
            / np.maximum(inlier_count - 1, 1)
        )
        is_inlier = deviation <= num_stddevs * stddev[group_idx] + _CLIP_TOLERANCE
        if is_inlier.all():
            break
        iterations[np.unique(group_idx[~is_inlier])] += 1
        group_idx = group_idx[is_inlier]
        value = value[is_inlier]
        count = count[is_inlier]
    offsets = np.searchsorted(group_idx, np.arange(len(batch) + 1))
    counts = inlier_count.astype(np.int64), (total_count - inlier_count).astype(
        np.int64
    )
    stats = [*counts, iterations, mean, value[offsets[:-1]], value[offsets[1:] - 1]]
    return pa.record_batch(
        [*batch.select(_GROUP_KEYS).columns, *stats], names=list(_NORMALS_SCHEMA)
    )


def _clip_locally(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_clip_batch(batch, num_stddevs) for batch in batches)

    histogram = sort_array(collect_list(struct("temperatura", "count"))).alias(
        "histogram"
    )
    return (
        value_counts.groupBy(*_GROUP_KEYS)
        .agg(histogram)
        .mapInArrow(clip_batches, to_ddl(_NORMALS_SCHEMA))
    )


def _clip_distributed(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip with one Spark job per iteration, recording an outlier's in ``dropped_in``."""
    value = when(isnull("dropped_in"), col("temperatura"))
    count = when(isnull("dropped_in"), col("count"))
    inlier_count = F.sum(count)
    mean = F.sum(count * value) / F.sum(count)
    deviation = abs_diff(value, "mean")
    stddev = sqrt(
        F.sum(count * deviation * deviation) / greatest(inlier_count - 1, lit(1))
    )

    # Salt the join to avoid skew: each group's aggregates are replicated to all of its shards.
    num_shards = get_shuffle_partitions(value_counts.sparkSession)
    shard_ids = explode(sequence(lit(0), lit(num_shards - 1)))

    def with_group_aggregate(df: DataFrame, aggregate: Column) -> DataFrame:
        aggregated_df = (
            df.groupBy(*_GROUP_KEYS).agg(aggregate).withColumn("shard", shard_ids)
        )
        return df.join(aggregated_df, [*_GROUP_KEYS, "shard"])

    state_columns = {
        "shard": pmod(F.hash("temperatura"), num_shards),
        "dropped_in": lit(None).cast("int"),
    }
    flagged_df = materialize(value_counts.withColumns(state_columns))
    for iteration in itertools.count(1):
        mean_df = with_group_aggregate(flagged_df, mean.alias("mean"))
        threshold_df = with_group_aggregate(
            mean_df, (num_stddevs * stddev + _CLIP_TOLERANCE).alias("limit")
        )
        dropped_in = coalesce("dropped_in", when(deviation > col("limit"), iteration))
        flagged_df = materialize(
            threshold_df.withColumn("dropped_in", dropped_in).drop("mean", "limit")
        )
        if flagged_df.filter(col("dropped_in") == iteration).isEmpty():
            break
    stats = [
        inlier_count,
        F.sum("count") - inlier_count,
        zeroifnull(F.max("dropped_in")),
        mean,
    ]
    return (
        flagged_df.groupBy(*_GROUP_KEYS)
        .agg(*stats, F.min(value), F.max(value))
        .toDF(*_NORMALS_SCHEMA)
    )


def compute_clipped_normals(
    readings: DataFrame, num_stddevs: float = 3.0, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Compute each city's mean temperature per UTC hour of day with iterative sigma clipping.

    Values more than ``num_stddevs`` standard deviations from the current mean are dropped until
    convergence. Groups of up to ``rows_per_task`` readings are clipped within a single task.
    Larger groups use a distributed implementation that gives the same result.
    """
    if num_stddevs < 1:
        raise ValueError(
            "deviations must be at least 1, or a group could lose all its values"
        )
    temperatures = readings.filter(
        all_not_null("city_id", "coletado_em", "temperatura")
    ).select("city_id", hour_of("coletado_em").alias("hora"), "temperatura")
    value_counts = temperatures.groupBy(*_GROUP_KEYS, "temperatura").count()
    large_groups = checkpoint_reliably(
        temperatures.groupBy(*_GROUP_KEYS).count().filter(col("count") > rows_per_task)
    )
    if large_groups.isEmpty():
        return _clip_locally(value_counts, num_stddevs)
    return _clip_locally(
        value_counts.join(large_groups, _GROUP_KEYS, "left_anti"), num_stddevs
    ).unionByName(
        _clip_distributed(
            value_counts.join(large_groups, _GROUP_KEYS, "left_semi"), num_stddevs
        )
    )


def fit_daily_cycles(readings: DataFrame, min_hours: int = 8) -> DataFrame:
    """Fit a cosine over the UTC day for each city covering at least ``min_hours`` hours of day.

    A phase-shifted cosine is a weighted sum of a cosine and a sine, so this is linear least
    squares. The two normal equations are solved from covariances in a single aggregation.
    """
    angle = 2 * math.pi * pmod(unix_seconds("coletado_em"), DAY) / DAY
    features_df = readings.filter(is_valid_reading("temperatura")).withColumns(
        {"c": cos(angle), "s": sin(angle), "t": col("temperatura")}
    )
    cc, ss, cs, ct, st, tt = (
        covar_pop(*pair) for pair in ("cc", "ss", "cs", "ct", "st", "tt")
    )
    determinant = cc * ss - cs * cs
    cos_coef = try_divide(ct * ss - st * cs, determinant)
    sin_coef = try_divide(st * cc - ct * cs, determinant)
    amplitude = hypot(cos_coef, sin_coef)
    peak_hour = (atan2(sin_coef, cos_coef) * 12 / math.pi + 24) % 24
    return (
        features_df.groupBy("city_id")
        .agg(
            count_distinct_hours("coletado_em").alias("hours"),
            F.count("*").alias("readings"),
            (avg("t") - cos_coef * avg("c") - sin_coef * avg("s")).alias("level"),
            when(amplitude >= _MIN_SPREAD, amplitude).otherwise(0.0).alias("swing"),
            when(amplitude >= _MIN_SPREAD, peak_hour).alias("peak_hour"),
            sqrt(greatest(tt - cos_coef * ct - sin_coef * st, lit(0.0))).alias("rmse"),
        )
        .filter(col("hours") >= min_hours)
        .drop("hours")
    )
