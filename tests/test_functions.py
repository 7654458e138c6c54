import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, parse_json
from pyspark.sql.types import DoubleType, IntegerType

from garoa.functions import clock, geo, json_values, labels, numeric
from tests.support import at, make_df, collect_dicts


def evaluate(spark, dtype, values, expression):
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = make_df(spark, {"x": dtype}, [{"x": value} for value in values])
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def assert_expression_results(spark, dtype, expression, expected):
    assert dict(zip(expected, evaluate(spark, dtype, expected, expression))) == expected


def test_cloud_class_upper_bounds_are_inclusive(spark):
    expected = {
        **dict.fromkeys([-1, 101, None]),
        **dict.fromkeys([0, 10], "céu limpo"),
        **dict.fromkeys([11, 25], "poucas nuvens"),
        **dict.fromkeys([26, 50], "nuvens dispersas"),
        **dict.fromkeys([51, 84], "nublado"),
        **dict.fromkeys([85, 100], "totalmente nublado"),
    }
    assert_expression_results(spark, "int", labels.cloud_class("x"), expected)


def test_unmapped_status_codes_default_to_unknown(spark):
    expected = {200: "sucesso", 502: "erro interno da API"}
    expected |= dict.fromkeys([418, None], "desconhecido")
    assert_expression_results(spark, "int", labels.status_label("x"), expected)


def test_pressure_change_within_two_hpa_is_stable(spark):
    expected = {
        -3: labels.FALLING,
        3: labels.RISING,
        **dict.fromkeys([-2, 2, None], labels.STABLE),
    }
    assert_expression_results(spark, "int", labels.trend_label("x"), expected)


def test_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        20.125: 20.13,
        20.124999999999996: 20.13,
        20.12499999: 20.12,
        -20.125: -20.13,
        1.005: 1.01,
        1e300: 1e300,
        None: None,
    }
    assert_expression_results(spark, "double", numeric.round_half_up("x"), expected)


def test_nearest_rank_avoids_float_error(spark):
    assert_expression_results(
        spark, "int", numeric.nearest_rank("x", 7), {100: 7, 101: 8, 1: 1}
    )


def test_extracts_date_and_hour_from_pre_epoch_timestamps(spark):
    timestamps = [at("1969-12-31 23:59:59.5")]
    assert evaluate(spark, "timestamp", timestamps, clock.date_of("x")) == [
        date(1969, 12, 31)
    ]
    assert evaluate(spark, "timestamp", timestamps, clock.hour_of("x")) == [23]


def test_local_timestamp_handles_both_dst_transitions(spark):
    expected = {
        at("2018-11-04 02:59:59"): datetime(2018, 11, 3, 23, 59, 59),
        at("2018-11-04 03:00:00"): datetime(2018, 11, 4, 1),
        at("2019-02-17 01:30:00"): datetime(2019, 2, 16, 23, 30),
        at("2019-02-17 02:30:00"): datetime(2019, 2, 16, 23, 30),
    }
    assert_expression_results(
        spark, "timestamp", clock.to_local_timestamp("x", clock.SAO_PAULO), expected
    )


def test_out_of_range_epoch_seconds_return_null(spark):
    expected = {0: at("1970-01-01"), 2**62: None, -(2**63): None}
    assert_expression_results(spark, "bigint", clock.from_epoch("x"), expected)


def test_is_json_matches_strict_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except (TypeError, ValueError):
            return False
        return True

    # Fuzz with randomly concatenated tokens, which mostly produce malformed JSON.
    tokens = [
        *'{}[],:" \n\\',
        '"a"',
        "'a'",
        "1",
        "-0.5",
        "01",
        "NaN",
        "null",
        '{"a":1}',
        "[1]",
    ]
    rng = random.Random(0)
    texts = [None, '{"a":1,"a":2}', '1,"x"', '{"a":1}],[2', '"\t"', '"\\x"', "/**/1"]
    texts += ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)]
    assert_expression_results(
        spark,
        "string",
        json_values.is_json("x"),
        {text: is_valid(text) for text in texts},
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {'"200"': 200, "1013.0": 1013, '"-07.00"': -7, "1e3": 1000},
            ["1013.5", "3000000000", "1e30", "1e-30", "true"]
            + ['"1e3"', '" 1"', '"1\\n"', '"+1"', '"1."'],
        ),
        (
            DoubleType(),
            {'"-3.5"': -3.5, "2": 2.0, "1e-3": 0.001, "0.00000001": 1e-8},
            ['"NaN"', '"1e3"', '".5"', '"1d"', "[1]", "null", "false"],
        ),
    ],
)
def test_try_cast_variant_coerces_numbers_or_returns_null(
    spark, kind, readable, unreadable
):
    cast_expr = json_values.try_cast_variant(parse_json("x"), kind)
    assert_expression_results(
        spark, "string", cast_expr, {**readable, **dict.fromkeys(unreadable)}
    )


def test_distance_and_bearing_across_antimeridian(spark):
    origin = geo.geo_point(lit(0.0), lit(179.5))
    target = geo.geo_point(lit(0.0), "x")
    assert evaluate(
        spark, "double", [-179.5, 179.5], geo.distance_km(origin, target)
    ) == [
        pytest.approx(111.195, abs=1e-3),
        0.0,
    ]
    assert evaluate(spark, "double", [-179.5, 170.0], geo.bearing(origin, target)) == [
        90.0,
        270.0,
    ]
