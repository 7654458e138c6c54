from datetime import date

import pytest

from garoa.functions.clock import SAO_PAULO, UTC
from garoa.functions.labels import FALLING, RISING, STABLE
from garoa.plans import gold, load, marts, queries, sql
from garoa.sources.table import Warehouse
from tests.support import (
    at,
    fail_next_write,
    make_observations_df,
    collect_sorted_tuples,
)

FIELDS = (
    "temperatura",
    "feels_like",
    "pressure",
    "weather_main",
    "weather_description",
)


def reading(timestamp, *values):
    return {"coletado_em": at(timestamp), **dict(zip(FIELDS, values))}


# Three days of readings for one city. The expected gold rows were calculated by hand.
THREE_DAY_READINGS = [
    reading("2026-03-19 02:00", 18.00, 18.5, 1015, "Clear", "céu limpo"),
    reading("2026-03-19 09:00", 16.25, 16.0, 1013, "Clouds", "nublado"),
    reading("2026-03-19 17:00", 29.50, 32.0, 1010, "Clouds", "nublado"),
    reading("2026-03-19 18:00", 29.50, 27.0, 1012, "Rain", "chuva leve"),
    reading("2026-03-20 02:00", 20.00, 20.0, 1015, "Clear", "céu limpo"),
    reading("2026-03-20 17:00", 20.25, 21.5, 1015, "Rain", "chuva leve"),
    reading("2026-03-21 17:00", 25.00, 24.0, None, "Clouds", "nuvens dispersas"),
]
LATE_READING = reading("2026-03-19 12:00", 40.0, 40.0, 1011, "Clear", "céu limpo")
FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (19, 20, 21))


def collect_metrics(df):
    return collect_sorted_tuples(df.drop("city_nome"))


def test_daily_temperature(spark):
    assert collect_metrics(
        marts.daily_temperature(make_observations_df(spark, THREE_DAY_READINGS))
    ) == [
        (FIRST, 23.31, 29.5, 16.25),
        (SECOND, 20.13, 20.25, 20.0),
        (THIRD, 25.0, 25.0, 25.0),
    ]


def test_daily_temperature_uses_given_timezone(spark):
    daily_df = marts.daily_temperature(
        make_observations_df(spark, THREE_DAY_READINGS), SAO_PAULO
    )
    assert [row[1] for row in collect_metrics(daily_df)] == [18.0, 23.81, 20.25, 25.0]


def test_thermal_amplitude(spark):
    assert collect_metrics(
        marts.thermal_amplitude(make_observations_df(spark, THREE_DAY_READINGS))
    ) == [
        (FIRST, 13.25, 17, 29.5, 9, 16.25),
        (SECOND, 0.25, 17, 20.25, 2, 20.0),
        (THIRD, 0.0, 17, 25.0, 17, 25.0),
    ]


@pytest.mark.parametrize(("nulls_first", "hour"), [(False, 17), (True, 5)])
def test_null_temperature_ranks_hottest_only_with_nulls_first(spark, nulls_first, hour):
    readings_df = make_observations_df(
        spark, [*THREE_DAY_READINGS, reading("2026-03-20 05:00")]
    )
    daily_df = marts.thermal_amplitude(readings_df, nulls_first=nulls_first)
    assert (SECOND, hour) in collect_sorted_tuples(daily_df, "data", "hora_mais_quente")


def test_pressure_trend_has_one_row_per_timestamp(spark):
    trend_df = marts.pressure_trend(
        make_observations_df(spark, [*THREE_DAY_READINGS, THREE_DAY_READINGS[5]])
    )
    assert [row[2:4] for row in collect_metrics(trend_df)] == [
        (None, STABLE),
        (-2, STABLE),
        (-3, FALLING),
        (2, STABLE),
        (3, RISING),
        (0, STABLE),
        (None, STABLE),
    ]


def test_hourly_pattern_includes_null_conditions_in_total(spark):
    readings_df = make_observations_df(
        spark, [*THREE_DAY_READINGS, reading("2026-03-22 09:00")]
    )
    assert collect_metrics(marts.hourly_pattern(readings_df)) == [
        (2, "Clear", "céu limpo", 2, 100.0),
        (9, "Clouds", "nublado", 1, 50.0),
        (17, "Clouds", "nublado", 2, 66.67),
        (17, "Rain", "chuva leve", 1, 33.33),
        (18, "Rain", "chuva leve", 1, 100.0),
    ]


def test_feels_like_divergence(spark):
    assert collect_metrics(
        marts.feels_like_divergence(make_observations_df(spark, THREE_DAY_READINGS))
    ) == [
        (FIRST, 1.44, 2.5, 17, "nublado"),
        (SECOND, 0.63, 1.25, 17, "chuva leve"),
        (THIRD, 1.0, 1.0, 17, "nuvens dispersas"),
    ]


@pytest.mark.parametrize(
    "mart",
    [
        marts.daily_temperature,
        marts.thermal_amplitude,
        marts.pressure_trend,
        marts.hourly_pattern,
        marts.feels_like_divergence,
    ],
)
def test_grouping_by_id_separates_cities_with_same_name(spark, mart):
    two_cities_df = make_observations_df(
        spark,
        THREE_DAY_READINGS
        + [{**row, "city_id": 2} for row in [*THREE_DAY_READINGS, LATE_READING]],
    )
    first_city_df = (
        mart(two_cities_df, city=["city_id"]).filter("city_id = 1").drop("city_id")
    )
    assert collect_sorted_tuples(first_city_df) == collect_metrics(
        mart(make_observations_df(spark, THREE_DAY_READINGS))
    )


def collect_gold_tables(warehouse):
    return {
        layout.name: collect_sorted_tuples(warehouse.read(layout.name))
        for layout in gold.GOLD_TABLES
    }


def get_pressure_change_at(warehouse, timestamp):
    trend_df = warehouse.read(gold.PRESSURE_TREND.name)
    return dict(collect_sorted_tuples(trend_df, "coletado_em", "variacao"))[
        at(timestamp)
    ]


def test_refresh_recovers_from_partial_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    history_df = make_observations_df(spark, THREE_DAY_READINGS)
    fail_next_write(monkeypatch, gold.THERMAL_AMPLITUDE.name)
    with pytest.raises(OSError, match="made-up"):
        gold.refresh(warehouse, history_df)
    assert [len(rows) for rows in collect_gold_tables(warehouse).values()] == [
        3,
        0,
        7,
        5,
        3,
    ]

    gold.refresh(warehouse, history_df)
    snapshot = collect_gold_tables(warehouse)
    assert [len(rows) for rows in snapshot.values()] == [3, 3, 7, 5, 3]
    gold.refresh(warehouse, history_df)
    assert collect_gold_tables(warehouse) == snapshot


def rebuild_gold(silver, timezone=UTC):
    scratch_warehouse = Warehouse.scratch(silver.spark)
    gold.refresh(scratch_warehouse, silver.read(), timezone)
    return scratch_warehouse
