"""Live metrics per city: the latest reading and sliding window aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    window,
)

from garoa.functions.limits import null_if_out_of_range
from garoa.operators.columns import union_by_name
from garoa.session import checkpoint_reliably
from garoa.sources.keyed import upsert
from garoa.sources.table import Layout, Warehouse
from garoa.streaming.ingest import extract_valid_readings
from garoa.streaming.job import StreamJob

CURRENT_CONDITIONS = Layout(
    "conditions_board",
    {
        "city_id": "bigint",
        "city_nome": "string",
        "pais": "string",
        "altitude": "int",
        "coletado_em": "timestamp",
        "temperatura": "double",
        "weather_main": "string",
        "payloads": "bigint",
    },
    keys=("city_id",),
)
SLIDING_WINDOWS = Layout(
    "sliding_weather",
    {
        "city_id": "bigint",
        "window_start": "timestamp",
        "readings": "bigint",
        "temp_mean": "double",
        "temp_max": "double",
        "temp_min": "double",
        "gust_max": "double",
        # Sum and count are stored so that later batches can update the mean incrementally.
        "temp_sum": "double",
        "temp_count": "bigint",
    },
    keys=("city_id", "window_start"),
    dated_by="window_start",
)


def current_conditions(
    warehouse: Warehouse, payloads: DataFrame, cities: DataFrame
) -> StreamJob:
    """Build a job that upserts each city's latest reading, payload count and catalogue fields."""
    table = warehouse.table(CURRENT_CONDITIONS)
    catalogue = cities.select("city_id", "city_nome", "pais", "altitude")
    reading_cols = ["coletado_em", "temperatura", "weather_main"]
    latest = max_by(struct(*reading_cols), struct("coletado_em", "payload_id"))
    updates = (
        extract_valid_readings(payloads)
        .groupBy("city_id")
        .agg(
            *(latest[name].alias(name) for name in reading_cols),
            count("*").alias("payloads"),
        )
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        # Evaluating a batch commits its state, so materialize it exactly once, even on a replay.
        upsert(
            table,
            checkpoint_reliably(batch).join(catalogue, "city_id", "left"),
            label=batch_label,
        )

    return StreamJob(
        warehouse, "current_conditions", updates, write_batch, output_mode="update"
    )


def sliding_weather(
    warehouse: Warehouse,
    payloads: DataFrame,
    length: str = "24 hours",
    step: str = "6 hours",
) -> StreamJob:
    """Build a job that aggregates temperature and gusts per city over sliding windows.

    Windows span ``length`` and slide by ``step``. Lateness is unbounded, so Spark's state store
    could never evict a window. Running aggregates are stored in the table instead, and each batch
    reads and overwrites only the date partitions it affects.
    """
    table = warehouse.table(SLIDING_WINDOWS)
    agg_funcs = {
        "readings": F.sum,
        "temp_sum": F.sum,
        "temp_count": F.sum,
        "temp_max": F.max,
        "temp_min": F.min,
        "gust_max": F.max,
    }
    temperature = null_if_out_of_range("temperatura")
    windowed_readings = extract_valid_readings(payloads).select(
        "city_id",
        window("coletado_em", length, step)["start"].alias("window_start"),
        lit(1).alias("readings"),
        isnotnull(temperature).cast("int").alias("temp_count"),
        *(temperature.alias(name) for name in ("temp_sum", "temp_max", "temp_min")),
        col("vento_rajada").alias("gust_max"),
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return df.groupBy(*SLIDING_WINDOWS.keys).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        batch_aggregates = checkpoint_reliably(aggregate_windows(batch))
        affected_dates = SLIDING_WINDOWS.periods_of(batch_aggregates)
        merged = aggregate_windows(
            union_by_name([table.read(affected_dates), batch_aggregates])
        )
        mean = try_divide("temp_sum", "temp_count")
        table.overwrite(
            merged.withColumn("temp_mean", mean), affected_dates, batch_label
        )

    return StreamJob(warehouse, "sliding_weather", windowed_readings, write_batch)
