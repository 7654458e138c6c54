"""Weather condition sequences: sessionization, hourly transitions and Markov chain forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_sort,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    element_at,
    explode,
    lead,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    transform_values,
    when,
)

from garoa.functions.clock import HOUR, seconds_between, time_bucket
from garoa.functions.limits import all_not_null
from garoa.operators.groups import group_total
from garoa.operators.series import latest_per_timestamp, find_runs


def _filter_valid_conditions(readings: DataFrame) -> DataFrame:
    return readings.filter(all_not_null("city_id", "coletado_em", "weather_main"))


def sessionize_conditions(readings: DataFrame, max_gap: int = 4 * HOUR) -> DataFrame:
    """Group each city's readings into runs of the same condition, with the next condition, if any."""
    series_df = latest_per_timestamp(
        _filter_valid_conditions(readings), ["city_id"], "weather_main"
    )
    next_within_gap = seconds_between("run_end", "next_start") <= max_gap
    return find_runs(series_df, ["city_id"], "weather_main", max_gap).select(
        "city_id",
        col("run_start").alias("spell_start"),
        col("run_end").alias("spell_end"),
        "weather_main",
        "readings",
        when(next_within_gap, col("next_value")).alias("next_condition"),
    )


def _compute_transition_probabilities(readings: DataFrame) -> DataFrame:
    """Compute counts and probabilities of hourly condition transitions per city.

    ``to_condition`` is null when the next hour has no reading. ``last_hour`` is the latest hour
    counted in the row.
    """
    city_window = Window.partitionBy("city_id").orderBy("hour")
    has_next_hour = lead("hour").over(city_window) == col("hour") + 1
    observed_count = when(all_not_null("to_condition"), col("transitions"))
    return (
        _filter_valid_conditions(readings)
        .groupBy("city_id", time_bucket("coletado_em", HOUR).alias("hour"))
        .agg(
            max_by("weather_main", struct("coletado_em", "id")).alias("from_condition")
        )
        .withColumn(
            "to_condition",
            when(has_next_hour, lead("from_condition").over(city_window)),
        )
        .groupBy("city_id", "from_condition", "to_condition")
        .agg(count("*").alias("transitions"), F.max("hour").alias("last_hour"))
        .withColumn(
            "probability",
            observed_count / group_total(observed_count, ["city_id", "from_condition"]),
        )
    )


def compute_transitions(readings: DataFrame) -> DataFrame:
    """Return each city's condition transitions between consecutive clock hours."""
    return (
        _compute_transition_probabilities(readings)
        .filter(all_not_null("to_condition"))
        .drop("last_hour")
    )


def forecast_conditions(readings: DataFrame, hours: int = 12) -> DataFrame:
    """Forecast hourly condition probabilities for the next ``hours`` with a per-city Markov chain.

    The transition matrix has one entry per pair of conditions, so it is stored and iterated within
    a single row. A condition with no observed outgoing transitions is an absorbing state.
    """
    transition_struct = struct("from_condition", "to_condition", "probability")
    chains_df = (
        _compute_transition_probabilities(readings)
        .groupBy("city_id")
        .agg(
            collect_set("from_condition").alias("conditions"),
            array_sort(
                collect_list(when(all_not_null("to_condition"), transition_struct))
            ).alias("moves"),
            max_by("from_condition", "last_hour").alias("current"),
        )
    )

    def get_incoming_transitions(condition: Column) -> Column:
        incoming = F.filter(
            "moves", lambda transition: transition["to_condition"] == condition
        )
        self_loop = struct(
            condition.alias("from_condition"),
            condition.alias("to_condition"),
            lit(1.0).alias("probability"),
        )
        has_outgoing = array_contains("moves.from_condition", condition)
        return when(has_outgoing, incoming).otherwise(
            concat(incoming, array(self_loop))
        )

    def advance_chain(distribution: Column) -> Column:
        def add_contribution(acc: Column, transition: Column) -> Column:
            return (
                acc
                + transition["probability"] * distribution[transition["from_condition"]]
            )

        return transform_values(
            "ways", lambda _, incoming: aggregate(incoming, lit(0.0), add_contribution)
        )

    initial_distribution = transform_values(
        "ways", lambda name, _: (name == col("current")).cast("double")
    )
    hourly_distributions = aggregate(
        sequence(lit(1), lit(hours)),
        array(initial_distribution),
        lambda acc, _: array_append(acc, advance_chain(element_at(acc, -1))),
    )
    incoming_by_condition = map_from_arrays(
        "conditions", transform("conditions", get_incoming_transitions)
    )
    return (
        chains_df.withColumn("ways", incoming_by_condition)
        .select(
            "city_id", posexplode(hourly_distributions).alias("hours_ahead", "chances")
        )
        .select(
            "city_id",
            "hours_ahead",
            explode("chances").alias("weather_main", "probability"),
        )
        .filter((col("hours_ahead") > 0) & (col("probability") > 0))
    )


def get_top_conditions(readings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent (city, description) pairs with their counts and the overall total.

    Partial aggregation before the shuffle and a per-partition top-N after it cost no more than
    merging sketches, so ``estimated_readings`` is an exact count.
    """
    group_keys = ["city_nome", "weather_description"]
    counts_df = readings.filter(all_not_null(*group_keys)).groupBy(*group_keys).count()
    sort_keys = [desc("count"), *group_keys]
    return (
        counts_df.orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
            *group_keys,
            col("count").alias("estimated_readings"),
            counts_df.agg(F.sum("count")).scalar().alias("total_readings"),
        )
    )
