"""Boundary tests for the climate and collection reports, with hand-computed expected rows."""

from datetime import date, timedelta

from garoa.climate import conditions, daily, pressure, resampling, summaries
from garoa.functions.labels import FALLING, STABLE
from garoa.quality import collection
from garoa.sources.dataset import TABLES
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_observations_df,
    collect_sorted_tuples,
)


def hour(hours, seconds=0):
    """Return the timestamp at the given offset from the start of ``make_date(0)``."""
    return at("2018-11-10") + timedelta(hours=hours, seconds=seconds)


def make_date(day_offset):
    return date(2018, 11, 10 + day_offset)


def make_time_series_df(spark, column_names, *rows):
    """Build observations from ``(timestamp, *values)`` rows and space-separated column names."""
    return make_observations_df(
        spark, [dict(zip(["coletado_em", *column_names.split()], row)) for row in rows]
    )


def test_interval_of_exactly_four_hours_is_not_a_gap(spark):
    rows = [(hour(-2), 1), (hour(2), 1), (hour(6, 1), 1), (hour(2, 1), 2), (hour(2), 3)]
    assert collect_sorted_tuples(
        collection.find_gaps(make_time_series_df(spark, "city_id", *rows))
    ) == [
        (1, hour(2), hour(6, 1), 14_401),
        (3, hour(2), None, 14_401),
    ]


def test_completeness_includes_days_without_readings(spark):
    rows = [(hour(0, -1), 5.0), (hour(0, -1), 5.0), (hour(-1), 5.0), (hour(24), None)]
    assert collect_sorted_tuples(
        collection.compute_completeness(
            make_time_series_df(spark, "temperatura", *rows)
        )
    ) == [
        (1, make_date(-1), 3, 2, 1, 4.17),
        (1, make_date(0), 0, 0, 0, 0.0),
        (1, make_date(1), 1, 1, 0, 0.0),
    ]


def test_load_latency_of_exactly_one_hour_is_not_late(spark):
    rows = [(hour(2, -delay), hour(2, 0.5)) for delay in (-1, 0, 3600, 3601)]
    latency_df = collection.compute_load_latency(
        make_time_series_df(spark, "carregado_em", *rows)
    )
    assert collect_sorted_tuples(latency_df) == [
        (make_date(0), None, 4, 1, 1, 0, 3601, 3601)
    ]


def test_condition_session_spans_midnight_and_gap_of_exactly_four_hours(spark):
    rows = [
        (hour(-2), "Rain"),
        (hour(2), "Mist"),
        (hour(2), "Rain"),
        (hour(6), "Clear"),
    ]
    sessions_df = conditions.sessionize_conditions(
        make_time_series_df(spark, "weather_main", *rows, (hour(10, 1), "Clear"))
    )
    assert collect_sorted_tuples(sessions_df.drop("city_id")) == [
        (hour(-2), hour(2), "Rain", 2, "Clear"),
        (hour(6), hour(6), "Clear", 1, None),
        (hour(10, 1), hour(10, 1), "Clear", 1, None),
    ]


def test_transitions_require_consecutive_hours(spark):
    rows = [
        (hour(-1), "Rain"),
        (hour(0), "Mist"),
        (hour(0, 9), "Rain"),
        (hour(1), "Clear"),
    ]
    transitions_df = conditions.compute_transitions(
        make_time_series_df(spark, "weather_main", *rows, (hour(3), "Rain"))
    )
    assert collect_sorted_tuples(transitions_df.drop("city_id")) == [
        ("Rain", "Clear", 1, 0.5),
        ("Rain", "Rain", 1, 0.5),
    ]


def test_gap_of_exactly_six_hours_is_interpolated(spark):
    rows = [(hour(-3), 0.0), (hour(3), 12.0), (hour(9, 1), 0.0)]
    resampled_df = resampling.resample_hourly_temperatures(
        make_time_series_df(spark, "temperatura", *rows)
    )
    assert [row[2:] for row in collect_sorted_tuples(resampled_df)] == [
        (0.0, "observed"),
        *((2.0 * step, "interpolated") for step in range(1, 6)),
        (12.0, "observed"),
        *[(None, "missing")] * 6,
    ]


def test_time_weighted_mean_forward_fills_up_to_three_hours_across_midnight(spark):
    rows = [(hour(-1), 10.0), (hour(5), 20.0), (hour(6), 30.0)]
    means_df = resampling.compute_time_weighted_means(
        make_time_series_df(spark, "temperatura", *rows)
    )
    assert_rows_equal(
        collect_sorted_tuples(means_df),
        [(1, make_date(-1), 3600, 10.0), (1, make_date(0), 21_600, 130 / 6)],
    )


def test_pressure_tendency_breaks_ties_by_earlier_baseline(spark):
    rows = [(hour(-0.5), 1010), (hour(0.5), 1008), (hour(3), 1007), (hour(4), 1006)]
    tendency_df = pressure.compute_tendency(
        make_time_series_df(spark, "pressure", *rows, (hour(4, 1), 1000))
    )
    assert [row[3:] for row in collect_sorted_tuples(tendency_df)[2:]] == [
        (hour(-0.5), -3, FALLING),
        (hour(0.5), -2, STABLE),
        (None, None, None),
    ]


def test_rain_after_exactly_six_hours_confirms_an_alert(spark):
    rows = [
        (hour(0), 1010),
        *((time, 1005, "Rain") for time in (hour(1), hour(7), hour(13, 1))),
    ]
    skill_df = pressure.compute_alert_skill(
        make_time_series_df(spark, "pressure weather_main", *rows)
    )
    assert collect_sorted_tuples(skill_df) == [
        (make_date(0), FALLING, 1, 1, 1, 100.0),
        (make_date(0), STABLE, 3, 1, 1, 100.0),
    ]


def test_daily_amplitude_requires_six_distinct_hours(spark):
    six_hour_rows = [(hour(step), float(step), 25) for step in range(6)]
    five_hour_rows = [(hour(24 + min(step, 4)), 9.0 * step, 25) for step in range(6)]
    readings_df = make_time_series_df(
        spark, "temperatura nuvens_cobertura", *six_hour_rows, *five_hour_rows
    )
    amplitude_df = summaries.compute_amplitude_by_cloud_cover(readings_df)
    assert collect_sorted_tuples(amplitude_df) == [(None, "poucas nuvens", 1, 5.0, 5.0)]


def test_wind_rose_wraps_at_north_and_calm_threshold_is_exclusive(spark):
    winds = [(0.49, None), (0.5, 360), (1.5, 338), (1.0, 22), (2.0, 23), (3.0, 361)]
    rows = [(hour(0), *wind) for wind in winds]
    wind_rose_df = summaries.wind_rose(
        make_time_series_df(spark, "vento_velocidade vento_direcao", *rows)
    )
    assert collect_sorted_tuples(
        wind_rose_df, "sector", "readings", "percentual", "speed_mean"
    ) == [
        ("N", 3, 60.0, 1.0),
        ("NE", 1, 20.0, 2.0),
        ("calm", 1, 20.0, 0.49),
    ]


def test_daylight_includes_sunrise_and_excludes_sunset(spark):
    daylight_fields = (-3 * 3600, hour(9), hour(21))
    rows = [
        (hour(9), 20.0, *daylight_fields),
        (hour(21), 12.0, *daylight_fields),
        (hour(27, -1), 10.0, *daylight_fields),
    ]
    readings_df = make_time_series_df(
        spark, "temperatura fuso_horario nascer_sol por_sol", *rows
    )
    contrast_df = summaries.compute_day_night_contrast(readings_df)
    assert collect_sorted_tuples(contrast_df) == [
        (1, make_date(0), 1, 2, 20.0, 11.0, 43_200)
    ]


def test_tied_temperature_record_keeps_earliest_date(spark):
    rows = [
        (hour(0), 20.0),
        (hour(24), 20.0),
        (hour(48), 20.5),
        (hour(49), 19.5),
        (hour(72), 60.5),
    ]
    assert collect_sorted_tuples(
        daily.find_record_temperatures(make_time_series_df(spark, "temperatura", *rows))
    ) == [
        (1, make_date(2), "high", 20.5, 20.0, make_date(0)),
        (1, make_date(2), "low", 19.5, 20.0, make_date(0)),
    ]


def test_rolling_baseline_requires_three_days_in_seven_day_window(spark):
    rows = [(hour(24 * day), float(day)) for day in (0, 1, 2, 7, 9)]
    anomaly_df = daily.compute_rolling_anomaly(
        make_time_series_df(spark, "temperatura", *rows)
    )
    assert [row[3:] for row in collect_sorted_tuples(anomaly_df)[3:]] == [
        (3, 1.0, 6.0),
        (2, None, None),
    ]


def test_ranking_breaks_ties_by_lowest_city_id(spark):
    cities = [{"city_id": city, "pais": "XA" if city else None} for city in range(4)]
    readings_df = make_time_series_df(
        spark, "city_id temperatura", *((hour(0), n, 9.0) for n in (3, 2, 1, 0))
    )
    ranking_df = daily.rank_cities(
        readings_df, make_df(spark, TABLES["cities"], cities), places=2
    )
    assert collect_sorted_tuples(ranking_df, "place", "city_id") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
