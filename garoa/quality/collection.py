"""Data collection metrics: API health, missed polls, data gaps and load latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lead,
    lit,
    min_by,
    month,
    sequence,
    when,
    xxhash64,
    year,
)

from garoa.functions.clock import (
    HOUR,
    date_of,
    hour_start,
    count_distinct_hours,
    seconds_between,
    time_bucket,
)
from garoa.functions.labels import status_label
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import percent
from garoa.operators.columns import union_by_name
from garoa.operators.groups import (
    most_frequent_non_null,
    group_total,
    histogram,
    exact_percentile,
)
from garoa.plans.extract import ACCEPTED, validate_responses
from garoa.sources.table import Layout, Table

# 2**14 registers: sketches of at most 8 KiB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

LOAD_SKETCHES = Layout(
    "load_sketches",
    {
        "load_date": "date",
        "loaded_rows": "bigint",
        "readings": "binary",
        "stations": "binary",
    },
    keys=("load_date",),
)


def summarize_api_health(responses: DataFrame) -> DataFrame:
    """Count responses, requests and retries per UTC hour and status, with each status's share."""
    response_log = responses.select(
        "response_id", "request_id", "attempt", "received_at", "status_code"
    )
    return (
        response_log.distinct()
        .groupBy(hour_start("received_at").alias("hour_start"), "status_code")
        .agg(
            status_label("status_code").alias("status_descricao"),
            F.count("*").alias("responses"),
            count_distinct("request_id").alias("requests"),
            count_if(col("attempt") > 1).alias("retries"),
        )
        .withColumn(
            "percentual", percent("responses", group_total("responses", ["hour_start"]))
        )
    )


def reconcile_polls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each request as collected, rejected, unlogged or orphan (in the responses only)."""
    accepted_at = when(col("verdict") == ACCEPTED, col("received_at"))
    response_stats = (
        validate_responses(responses)
        .groupBy("request_id")
        .agg(F.count("*").alias("responses"), F.min(accepted_at).alias("accepted_at"))
    )
    outcome = (
        when(isnull("scheduled_at"), "orphan")
        .when(isnull("responses"), "unlogged")
        .when(isnull("accepted_at"), "rejected")
        .otherwise("collected")
    )
    return requests.join(response_stats, "request_id", "full").select(
        "request_id",
        "q",
        "scheduled_at",
        coalesce("responses", lit(0)).alias("responses"),
        outcome.alias("outcome"),
        seconds_between("scheduled_at", "accepted_at").alias("wait_seconds"),
    )


def resolve_places(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Report which city the API resolves each location query ``q`` to.

    ``cities`` is 0 if the query never returned a reading and only wastes API calls, and above 1 if
    it resolves to multiple cities. Only the first accepted response to each request is used.
    """
    accepted_id = when(col("verdict") == ACCEPTED, col("response_id"))
    resolved_cities = (
        validate_responses(responses)
        .groupBy("request_id")
        .agg(min_by("payload.id", accepted_id).alias("city_id"))
    )
    return (
        requests.join(resolved_cities, "request_id", "left")
        .groupBy("q", "city_id")
        .agg(F.count("*").alias("asked"), F.count("city_id").alias("answered"))
        .groupBy("q")
        .agg(
            F.sum("asked").alias("requests"),
            F.sum("answered").alias("resolved"),
            F.count("city_id").alias("cities"),
            most_frequent_non_null("city_id", "answered").alias("usual_city_id"),
        )
    )


def find_gaps(readings: DataFrame, max_gap_seconds: int = 4 * HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in each city's readings.

    A gap still open at the end of the history has a null ``gap_end``. No such gap fits within a
    time bucket of ``max_gap_seconds``, so only each bucket's first and last timestamps are needed.
    """
    valid_readings = readings.filter(all_not_null("city_id", "coletado_em"))
    bucket_bounds = valid_readings.groupBy(
        "city_id", time_bucket("coletado_em", max_gap_seconds)
    ).agg(
        F.min("coletado_em").alias("first_at"), F.max("coletado_em").alias("gap_start")
    )
    resumed_at = lead("first_at").over(
        Window.partitionBy("city_id").orderBy("first_at")
    )
    history_end = valid_readings.agg(F.max("coletado_em")).scalar()
    gap_seconds = seconds_between("gap_start", coalesce("gap_end", history_end))
    return (
        bucket_bounds.select("city_id", "gap_start", resumed_at.alias("gap_end"))
        .withColumn("gap_seconds", gap_seconds.cast("bigint"))
        .filter(col("gap_seconds") > max_gap_seconds)
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Count readings, distinct timestamps and hours with a temperature per city and day.

    Missing days between a city's first and last reading are filled with zeros.
    """
    counts = {
        "readings": F.count("*"),
        "instants": count_distinct("coletado_em"),
        "hours_covered": count_distinct_hours(
            when(all_not_null("temperatura"), col("coletado_em"))
        ),
    }
    daily_counts = (
        readings.filter(all_not_null("city_id", "coletado_em"))
        .groupBy("city_id", date_of("coletado_em").alias("reported"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    next_date = lead("reported").over(Window.partitionBy("city_id").orderBy("reported"))
    date_spine = daily_counts.withColumn(
        "until", coalesce(next_date - 1, "reported")
    ).withColumn("data", explode(sequence("reported", "until")))
    has_readings = col("data") == col("reported")
    filled_counts = date_spine.select(
        "city_id",
        "data",
        *(when(has_readings, col(name)).otherwise(0).alias(name) for name in counts),
    )
    return filled_counts.withColumn("coverage_pct", percent("hours_covered", lit(24)))


def compute_load_latency(
    readings: DataFrame, late_threshold_seconds: int = HOUR
) -> DataFrame:
    """Summarize event-to-load latency in seconds by load date and country (exact percentiles)."""
    group_keys = ["load_date", "pais"]
    delays = readings.filter(all_not_null("coletado_em")).select(
        date_of("carregado_em").alias("load_date"),
        "pais",
        floor(seconds_between("coletado_em", "carregado_em")).alias("delay"),
    )
    delay, count = col("delay"), col("count")
    return (
        histogram(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("readings"),
            F.sum(when(delay > late_threshold_seconds, count).otherwise(0)).alias(
                "late_rows"
            ),
            F.sum(when(delay < 0, count).otherwise(0)).alias("future_rows"),
            exact_percentile("delay", 50).alias("delay_p50"),
            exact_percentile("delay", 99).alias("delay_p99"),
            F.max(delay).alias("delay_max"),
        )
    )


def record_load_sketches(sketches: Table, readings: DataFrame, label: str) -> None:
    """Merge a batch into one row of HyperLogLog sketches per load date, once per ``label``."""
    batch_sketches = (
        readings.filter(all_not_null("city_id", "coletado_em"))
        .groupBy(date_of("carregado_em").alias("load_date"))
        .agg(
            F.count("*").alias("loaded_rows"),
            hll_sketch_agg(xxhash64("city_id", "coletado_em"), _HLL_LG_CONFIG_K).alias(
                "readings"
            ),
            hll_sketch_agg("sys_id", _HLL_LG_CONFIG_K).alias("stations"),
        )
    )
    merged = (
        sketches.read()
        .unionByName(batch_sketches)
        .groupBy("load_date")
        .agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            hll_union_agg("readings").alias("readings"),
            hll_union_agg("stations").alias("stations"),
        )
    )
    sketches.overwrite(merged, label=label)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings per load date, and cumulative distinct readings and stations.

    Only the sketches are read. The cumulative window is partitioned by month, and each partition is
    seeded with one merged sketch per earlier month.
    """
    daily_sketches = sketches.withColumn(
        "month", year("load_date") * 12 + month("load_date")
    )
    last_month = daily_sketches.agg(F.max("month")).scalar()
    prior_month_sketches = (
        daily_sketches.groupBy("month")
        .agg(*(hll_union_agg(name).alias(name) for name in ("readings", "stations")))
        .withColumn("later", explode(sequence("month", last_month)))
        .filter(col("later") > col("month"))
        .selectExpr("later AS month", "readings", "stations")
    )
    cumulative_window = Window.partitionBy("month").orderBy(
        asc_nulls_first("load_date")
    )

    def estimate_cumulative(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
            f"{name}_to_date"
        )

    daily_estimate = hll_sketch_estimate("readings").alias("readings_day")
    return (
        union_by_name([daily_sketches, prior_month_sketches])
        .select(
            "load_date",
            "loaded_rows",
            daily_estimate,
            estimate_cumulative("readings"),
            estimate_cumulative("stations"),
        )
        .filter(all_not_null("load_date"))
    )
