"""Test the full-history pressure trend, with and without a day exceeding ``MAX_DAY_READINGS``."""

from garoa.plans import marts
from tests.support import count_shuffled_rows, collect_sorted_tuples


def test_readings_are_shuffled_once_unless_daily_limit_is_exceeded(spark, monkeypatch):
    history_df = spark.range(2000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'Vila', NULL) AS city_nome",
        "timestamp_seconds(id DIV 3 * 600) AS coletado_em",
        "int(1000 + id % 7) AS pressure",
        "string(id % 5) AS weather_description",
    )
    expected = collect_sorted_tuples(marts.pressure_trend(history_df))
    assert (
        collect_sorted_tuples(marts.pressure_trend_from_history(history_df)) == expected
    )
    assert (
        count_shuffled_rows(marts.pressure_trend_from_history(history_df)) < 1.1 * 2000
    )

    monkeypatch.setattr(marts, "MAX_DAY_READINGS", 100)
    assert (
        collect_sorted_tuples(marts.pressure_trend_from_history(history_df)) == expected
    )
    assert count_shuffled_rows(
        marts.pressure_trend_from_history(history_df)
    ) >= 2 * len(expected)
