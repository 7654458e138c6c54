"""DuckDB SQL queries that reproduce the rows and observed columns of each model's output."""

from garoa.functions.sql import (
    HAS_CITY_AND_TIMESTAMP,
    HAS_VALID_TEMPERATURE,
    WET_CONDITIONS_SQL,
    hour_start,
)

_HOLDOUT_START = "TIMESTAMPTZ '2018-11-12 00:00:00+00'"
_VALID_RANGE_FILTER = """temperatura BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
    AND vento_velocidade BETWEEN 0 AND 120"""
_HOUR_WINDOW = "PARTITION BY city_id ORDER BY epoch(hour_start) / 3600 RANGE BETWEEN"

HELD_OUT_READINGS = f"""
SELECT id, temperatura, feels_like FROM observations
WHERE {_VALID_RANGE_FILTER} AND coletado_em >= {_HOLDOUT_START}"""

HELD_OUT_HOURLY_MEANS = f"""
SELECT *, max(temp_now) OVER ({_HOUR_WINDOW} 6 FOLLOWING AND 6 FOLLOWING) AS actual
FROM (
    SELECT city_id, {hour_start()} AS hour_start, avg(temperatura) AS temp_now
    FROM observations WHERE {HAS_VALID_TEMPERATURE} GROUP BY ALL
)
WHERE hour_start >= {_HOLDOUT_START}"""

HELD_OUT_DRY_HOURS = f"""
SELECT city_id, hour_start, bool_or(wet) OVER ({_HOUR_WINDOW} 1 FOLLOWING AND 3 FOLLOWING) AS turned_wet
FROM (
    SELECT city_id, {hour_start()} AS hour_start, bool_or(weather_main IN {WET_CONDITIONS_SQL}) AS wet
    FROM observations WHERE {HAS_CITY_AND_TIMESTAMP} AND weather_main IS NOT NULL GROUP BY ALL
)
QUALIFY hour_start >= {_HOLDOUT_START} AND NOT wet"""

CITY_MEANS = f"""
SELECT city_id, avg(temperatura) AS temp_mean, avg(humidity) AS humidity_mean,
    avg(vento_velocidade) AS wind_mean
FROM observations WHERE city_id IS NOT NULL AND {_VALID_RANGE_FILTER} GROUP BY ALL"""

STATION_READINGS = f"""
SELECT city_id, sys_id, count(*) AS readings FROM observations WHERE {HAS_CITY_AND_TIMESTAMP} GROUP BY ALL"""
