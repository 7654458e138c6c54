"""Data quality checks for out-of-range readings, temperature spikes and stuck sensors."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    trim,
    when,
)

from garoa.functions.clock import HOUR
from garoa.functions.limits import PHYSICAL_LIMITS, all_not_null
from garoa.operators.series import (
    latest_per_timestamp,
    find_runs,
    with_previous_and_next,
)
from garoa.session import run_concurrently
from garoa.sources.table import Warehouse

STATION_KEYS = ("city_id", "sys_id")

CLEAN_TABLE = "clean_readings"
QUARANTINE_TABLE = "quarantined_readings"

# Maps each range rule to the column it validates.
RANGE_RULES = {
    "temperature": "temperatura",
    "pressure": "pressure",
    "humidity": "humidity",
    "clouds": "nuvens_cobertura",
    "wind_speed": "vento_velocidade",
    "wind_direction": "vento_direcao",
}

Limits = Mapping[str, tuple[float, float]]


def _rule_violations(limits: Limits) -> dict[str, Column]:
    """Return a violation predicate per rule. A null measurement yields null, not a violation."""
    return {
        "missing_time": isnull("coletado_em"),
        "future_time": col("coletado_em") > col("carregado_em"),
        "missing_city": ~all_not_null("city_id", "city_nome")
        | (trim("city_nome") == ""),
        **{
            rule: ~col(name).between(*limits[name])
            for rule, name in RANGE_RULES.items()
        },
    }


def violates_any_rule(limits: Limits = PHYSICAL_LIMITS) -> Column:
    """Return a non-null boolean column that is true when a reading violates any rule."""
    return reduce(
        or_, _rule_violations({**PHYSICAL_LIMITS, **limits}).values()
    ).eqNullSafe(True)


def _violation_struct(rule: str) -> Column:
    value = col(RANGE_RULES[rule]) if rule in RANGE_RULES else lit(None)
    return struct(lit(rule).alias("rule"), value.cast("double").alias("bad_value"))


def split_by_range(
    warehouse: Warehouse, readings: DataFrame, limits: Limits = PHYSICAL_LIMITS
) -> DataFrame:
    """Write each reading to the clean or quarantine table and return the quarantined readings.

    The ``broken_rules`` column lists each violated ``rule`` with its ``bad_value``. ``limits`` may
    be partial; columns it omits use the default physical limits.
    """
    predicates = _rule_violations({**PHYSICAL_LIMITS, **limits})
    is_invalid = violates_any_rule(limits)
    violations = array(
        *(
            when(predicate, _violation_struct(rule))
            for rule, predicate in predicates.items()
        )
    )
    invalid_df = readings.filter(is_invalid).withColumn(
        "broken_rules", array_compact(violations)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            CLEAN_TABLE, readings.filter(~is_invalid), dated_by="coletado_em"
        ),
        lambda: warehouse.save(QUARANTINE_TABLE, invalid_df),
    )
    return warehouse.read(QUARANTINE_TABLE)


def _station_temperature_series(readings: DataFrame) -> DataFrame:
    non_null_df = readings.filter(all_not_null("city_id", "coletado_em", "temperatura"))
    return latest_per_timestamp(non_null_df, STATION_KEYS, "temperatura")


def detect_spikes(
    readings: DataFrame, threshold: float = 8.0, max_gap: int = 4 * HOUR
) -> DataFrame:
    """Find readings more than ``threshold`` degrees above, or below, both adjacent readings.

    The previous and next readings come from the same station and must be within ``max_gap``
    seconds, since the actual temperature can change over a longer gap.
    """
    series_df = with_previous_and_next(
        _station_temperature_series(readings), STATION_KEYS, max_gap, "temperatura"
    )
    deltas = [
        col("temperatura") - col(f"{side}.temperatura") for side in ("previous", "next")
    ]
    is_spike = (least(*deltas) > threshold) | (greatest(*deltas) < -threshold)
    return series_df.filter(all_not_null("previous", "next") & is_spike).selectExpr(
        "id",
        *STATION_KEYS,
        "coletado_em",
        "temperatura",
        "previous.temperatura AS previous_temp",
        "next.temperatura AS next_temp",
    )


def detect_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find each station's constant-temperature runs of at least ``min_readings`` timestamps."""
    return (
        find_runs(_station_temperature_series(readings), STATION_KEYS, "temperatura")
        .filter(col("readings") >= min_readings)
        .select(*STATION_KEYS, "run_start", "run_end", "readings", "temperatura")
    )
