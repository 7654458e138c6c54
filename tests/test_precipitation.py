"""Tests for daily precipitation totals, using hand-computed cases with one city per case."""

from datetime import date

from garoa.climate.precipitation import compute_daily_totals
from tests.support import at, make_df, collect_sorted_tuples

PRECIPITATION_COLUMNS = dict.fromkeys(
    ("rain_1h", "rain_3h", "snow_1h", "snow_3h"), "double"
)
EVE, DAY = date(2018, 11, 24), date(2018, 11, 25)

# Input: (time, *PRECIPITATION_COLUMNS). Expected: (date, hours, wet hours, rain, snow, peak).
CASES = {
    "three hours alone": ([("12:00", None, 6.0)], [(DAY, 3, 3, 6.0, 0.0, 2.0)]),
    "both amounts": ([("12:00", 4.0, 6.0)], [(DAY, 3, 3, 6.0, 0.0, 4.0)]),
    "overlap with one hour": (
        [("11:00", 5.0), ("12:00", None, 6.0)],
        [(DAY, 3, 3, 6.0, 0.0, 5.0)],
    ),
    "overlap with a dry hour": (
        [("11:00",), ("12:00", None, 6.0)],
        [(DAY, 3, 2, 6.0, 0.0, 3.0)],
    ),
    "one hour wins": ([("12:00", 4.0, 1.0)], [(DAY, 3, 1, 4.0, 0.0, 4.0)]),
    "two long ones": (
        [("12:00", None, 3.0), ("13:00", None, 9.0)],
        [(DAY, 4, 4, 8.0, 0.0, 3.0)],
    ),
    "repeats": (
        [("11:58", 2.0), ("12:03", 2.0), ("12:03", 2.0)],
        [(DAY, 1, 1, 2.0, 0.0, 2.0)],
    ),
    "midnight": (
        [("01:00", 1.0, None, None, 6.0)],
        [(EVE, 2, 2, 0.0, 4.0, 2.0), (DAY, 1, 1, 1.0, 2.0, 3.0)],
    ),
    "the hour before midnight": ([("00:10", 1.5)], [(EVE, 1, 1, 1.5, 0.0, 1.5)]),
}


def test_daily_totals_count_each_hour_once(spark):
    rows = [
        {
            "city_id": name,
            "coletado_em": at(f"{DAY} {time}"),
            **dict(zip(PRECIPITATION_COLUMNS, amounts)),
        }
        for name, (readings, _) in CASES.items()
        for time, *amounts in readings
    ]
    readings_df = make_df(
        spark,
        {"city_id": "string", "coletado_em": "timestamp", **PRECIPITATION_COLUMNS},
        rows,
    )
    expected = [
        (name, *totals)
        for name, (_, daily_totals) in CASES.items()
        for totals in daily_totals
    ]
    assert collect_sorted_tuples(compute_daily_totals(readings_df)) == sorted(expected)
