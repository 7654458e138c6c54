"""Time series operators for weather readings.

A window over a whole series would sort the largest city in a single task. To avoid that skew, these
operators partition by series and day (at most 86,400 timestamps), then resolve day boundaries from
one or two rows per day. The input must have one row per series and ``coletado_em``, as produced by
``latest_per_timestamp``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from garoa.functions.clock import DAY, seconds_between, time_bucket
from garoa.operators.groups import null_safe_join, last_per_key
from garoa.schemas import quoted

TIME_COLUMN = "coletado_em"

_HALF_LIVES_PER_BLOCK = 8
# After this many half-lives, a double-precision weight underflows to exactly zero.
_UNDERFLOW_HALF_LIVES = 1075


def latest_per_timestamp(
    readings: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the latest revision (highest ``id``)."""
    return last_per_key(
        readings.select(*keys, TIME_COLUMN, "id", *value_cols),
        [*keys, TIME_COLUMN],
        "id",
    )


def repartition_by_day(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_day`` and repartition by series and day."""
    return readings.withColumn("_day", time_bucket(TIME_COLUMN, DAY)).repartition(
        *keys, "_day"
    )


def _prepare_day_window(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition by series and ``_day``, and return the result with its window partition columns.

    The first column is a hash, which lets the sort skip most full key comparisons. It is added after
    the shuffle, as any other column derivable from the row should be.
    """
    partitioned = df.repartition(*keys, "_day").withColumn(
        "_hash", xxhash64(*keys, "_day")
    )
    return partitioned, ["_hash", *keys, "_day"]


def _days_within(seconds: int) -> Column:
    """Return the day buckets within ``seconds`` of a row's timestamp."""
    epoch = unix_seconds(TIME_COLUMN)
    return sequence(floor((epoch - seconds) / DAY), floor((epoch + seconds) / DAY))


def with_previous(
    series: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add a ``previous`` struct with the prior row's timestamp and ``value_cols``, regardless of age.

    A series aggregated from ``repartition_by_day`` that retains ``_day`` is not reshuffled by day.
    """
    dated = (
        series
        if "_day" in series.columns
        else series.withColumn("_day", time_bucket(TIME_COLUMN, DAY))
    )
    partitioned, partition_cols = _prepare_day_window(dated, keys)
    day_window = Window.partitionBy(*partition_cols).orderBy(TIME_COLUMN)
    lagged = partitioned.withColumn(
        "_reading", struct(TIME_COLUMN, *value_cols)
    ).withColumns(
        {
            "previous": lag("_reading").over(day_window),
            "_next_at": lead(TIME_COLUMN).over(day_window),
        }
    )
    is_boundary = isnull("previous") | isnull("_next_at")
    cross_day_lag = lag("_reading").over(Window.partitionBy(*keys).orderBy(TIME_COLUMN))
    boundary_rows = lagged.filter(is_boundary).withColumn(
        "previous", coalesce("previous", cross_day_lag)
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(boundary_rows)
        .select(*series.columns, "previous")
    )


def with_previous_and_next(
    series: DataFrame, keys: Sequence[str], max_gap: int, *value_cols: str
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' timestamp and ``value_cols``.

    Each is null unless that row is within ``max_gap`` seconds. Rows near midnight are replicated into
    the adjacent day's partition, so a single pass is enough.
    """
    partitioned, partition_cols = _prepare_day_window(
        series.withColumn("_day", explode(_days_within(max_gap))), keys
    )
    day_window = Window.partitionBy(*partition_cols).orderBy(TIME_COLUMN)
    with_neighbors = partitioned.withColumn(
        "_reading", struct(TIME_COLUMN, *value_cols)
    ).withColumns(
        {
            "previous": lag("_reading").over(day_window),
            "next": lead("_reading").over(day_window),
        }
    )
    neighbor_cols = [
        when(
            F.abs(seconds_between(TIME_COLUMN, f"{side}.{TIME_COLUMN}")) <= max_gap,
            col(side),
        ).alias(side)
        for side in ("previous", "next")
    ]
    return with_neighbors.filter(col("_day") == time_bucket(TIME_COLUMN, DAY)).select(
        *series.columns, *neighbor_cols
    )


def _merge_run_segments(
    segments: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    max_gap: int | None,
) -> DataFrame:
    """Merge consecutive segments of a run within each partition, extending the last to cover them all.

    Only a segment flagged ``_first`` can continue the previous one, since any other is already known
    to start a run. In the result, the flag marks the first segment of each partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy("run_end")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    continues_run = col("_first") & (lag(value_col).over(window) == col(value_col))
    if max_gap is not None:
        continues_run &= (
            seconds_between(lag("run_end").over(window), "run_start") <= max_gap
        )
    flagged = segments.withColumns(
        {
            "_starts": ~continues_run.eqNullSafe(True),
            "_before": F.sum("readings").over(cumulative_window) - col("readings"),
            "next_start": coalesce("next_start", lead("run_start").over(window)),
            "next_value": coalesce("next_value", lead(value_col).over(window)),
        }
    )

    def value_at_run_start(name: str) -> Column:
        return F.max(when(col("_starts"), col(name))).over(cumulative_window)

    merged = flagged.withColumns(
        {
            "run_start": value_at_run_start("run_start"),
            "readings": col("_before")
            - value_at_run_start("_before")
            + col("readings"),
            "_first": value_at_run_start("_before") == 0,
            "_ends": lead("_starts", 1, True).over(window),
        }
    )
    return merged.filter("_ends").select(*segments.columns)


def find_runs(
    series: DataFrame, keys: Sequence[str], value_col: str, max_gap: int | None = None
) -> DataFrame:
    """Return one row per maximal run of consecutive readings with the same non-null ``value_col``.

    A gap of more than ``max_gap`` seconds also ends a run. The result has the keys, the value,
    ``run_start``, ``run_end`` and ``readings``, plus ``next_start`` and ``next_value`` from the
    following run.
    """
    partitioned, partition_cols = _prepare_day_window(
        series.withColumn("_day", time_bucket(TIME_COLUMN, DAY)), keys
    )
    initial_segments = partitioned.selectExpr(
        *map(quoted, [*partition_cols, value_col]),
        f"{TIME_COLUMN} AS run_start",
        f"{TIME_COLUMN} AS run_end",
        "1 AS readings",
        "NULL AS next_start",
        "NULL AS next_value",
        "true AS _first",
    )
    daily_runs = _merge_run_segments(
        initial_segments, partition_cols, value_col, max_gap
    )
    is_boundary = col("_first") | isnull("next_start")
    boundary_runs = _merge_run_segments(
        daily_runs.filter(is_boundary), keys, value_col, max_gap
    )
    return (
        daily_runs.filter(~is_boundary)
        .unionByName(boundary_runs)
        .drop("_first", "_hash", "_day")
    )


def with_lookback(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookback_seconds: int,
    tolerance: int,
) -> DataFrame:
    """Add an ``earlier`` struct with the timestamp and ``value_col`` nearest to ``lookback_seconds`` ago.

    It is null if no reading is within ``tolerance`` seconds of the target time; ties go to the earlier
    reading. This is an as-of self-join: each row is sorted among the readings at its target time and
    checks both neighbors, so the cost does not grow with the number of readings within the tolerance.
    """
    epoch = unix_seconds(TIME_COLUMN)
    target_epoch = epoch - lookback_seconds
    # The first copy of a row is the probe; the rest are match candidates, one per day within tolerance.
    days = concat(array(floor(target_epoch / DAY)), _days_within(tolerance))
    is_probe = col("_copy") == 0
    exploded = series.select("*", posexplode(days).alias("_copy", "_day"))
    partitioned, partition_cols = _prepare_day_window(exploded, keys)
    probes_and_candidates = partitioned.withColumns(
        {
            "_moment": when(is_probe, target_epoch).otherwise(epoch),
            "_offered": when(~is_probe, struct(TIME_COLUMN, value_col)),
        }
    )

    # The DataFrame API has no IGNORE NULLS for lag and lead.
    day_window = Window.partitionBy(*partition_cols).orderBy("_moment")
    with_neighbors = probes_and_candidates.withColumns(
        {
            "_before": expr("lag(_offered) IGNORE NULLS").over(day_window),
            "_after": expr("lead(_offered) IGNORE NULLS").over(day_window),
        }
    )
    gap_before = col("_moment") - unix_seconds(f"_before.{TIME_COLUMN}")
    gap_after = unix_seconds(f"_after.{TIME_COLUMN}") - col("_moment")
    nearest = when(gap_before <= least(gap_after, lit(tolerance)), col("_before")).when(
        gap_after <= tolerance, col("_after")
    )
    return with_neighbors.filter(is_probe).select(
        *series.columns, nearest.alias("earlier")
    )


def with_ema(
    series: DataFrame, keys: Sequence[str], value_col: str, half_life: int
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average of an irregularly sampled series.

    The recurrence ``s = w * s_previous + (1 - w) * value``, with ``w`` halving every ``half_life``
    seconds, unrolls to the current value minus all deltas so far, each decayed from the earlier of
    its two readings. Scaled to the start of a block of a few half-lives, so the weights cannot
    overflow, the deltas form a running sum. Each earlier block contributes a single total.
    """
    block_seconds = _HALF_LIVES_PER_BLOCK * half_life
    epoch = unix_seconds(TIME_COLUMN)
    value = col(value_col).cast("double")

    def weight_at(seconds: Column) -> Column:
        return F.pow(2.0, (seconds - col("_block") * block_seconds) / half_life)

    block_window = Window.partitionBy(*keys, "_block").orderBy(TIME_COLUMN)
    weighted_delta = (value - lag(value).over(block_window)) * weight_at(
        lag(epoch).over(block_window)
    )
    with_deltas = series.withColumn(
        "_block", time_bucket(TIME_COLUMN, block_seconds)
    ).withColumn("_step", coalesce(weighted_delta, lit(0.0)))

    blocks = with_deltas.groupBy(*keys, "_block").agg(
        F.sum("_step").alias("_inside"),
        min_by(value, TIME_COLUMN).alias("_opening"),
        max_by(value, TIME_COLUMN).alias("_closing"),
        F.max(epoch).alias("_closed_at"),
    )
    series_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_delta = (
        col("_opening") - lag("_closing").over(series_window)
    ) * weight_at(lag("_closed_at").over(series_window))
    lookback_window = series_window.rangeBetween(
        -_UNDERFLOW_HALF_LIVES // _HALF_LIVES_PER_BLOCK, -1
    )
    block_total = struct("_block", (col("_entering") + col("_inside")).alias("steps"))
    carryover = aggregate(
        "_earlier",
        "_entering",
        lambda acc, block: acc
        + block["steps"] * weight_at(block["_block"] * block_seconds),
    )
    block_carryovers = (
        blocks.withColumn("_entering", coalesce(boundary_delta, lit(0.0)))
        .withColumn("_earlier", collect_list(block_total).over(lookback_window))
        .select(*keys, "_block", carryover.alias("_carried"))
    )

    with_running_sum = with_deltas.withColumn(
        "_steps", F.sum("_step").over(block_window)
    )
    ema = value - (col("_carried") + col("_steps")) / weight_at(epoch)
    return null_safe_join(with_running_sum, block_carryovers, [*keys, "_block"]).select(
        *series.columns, ema.alias("smoothed")
    )
