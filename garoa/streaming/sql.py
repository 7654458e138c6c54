"""DuckDB SQL equivalents of each streaming job's output after all input is processed."""

from garoa.functions.sql import HAS_CITY_AND_TIMESTAMP, hour_start
from garoa.plans.sql import CHECKED_RESPONSES, GOLD_REFRESH_ALL, SILVER_OBSERVATIONS

_READINGS = f"(FROM ({SILVER_OBSERVATIONS}) WHERE {HAS_CITY_AND_TIMESTAMP})"

STREAM_REFRESH_GOLD = f"""
SELECT * EXCLUDE (coletado_em, pressure, variacao, tendencia)
FROM ({GOLD_REFRESH_ALL}) WHERE tabela <> 'gold_pressao_tendencia'"""

STREAM_ROUTE_RESPONSES = f"""
SELECT {hour_start("received_at")} AS hour_start, verdict, count(*) AS responses,
    min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM {CHECKED_RESPONSES} GROUP BY ALL"""

STREAM_DEDUPLICATE_READINGS = f"""
SELECT DISTINCT city_id, sys_id, coletado_em, temperatura, pressure FROM {_READINGS}"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT city_id, c.city_nome, c.pais, c.altitude, coletado_em, temperatura, weather_main,
    count(*) OVER (PARTITION BY city_id) AS payloads
FROM {_READINGS} LEFT JOIN cities c USING (city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY coletado_em DESC, payload_id DESC) = 1"""

STREAM_SLIDING_WEATHER = f"""
SELECT city_id, window_start, count(*) AS readings, avg(plausible) AS temp_mean,
    max(plausible) AS temp_max, min(plausible) AS temp_min, max(vento_rajada) AS gust_max
FROM (
    SELECT *, CASE WHEN temperatura BETWEEN -90 AND 60 THEN temperatura END AS plausible,
        to_timestamp((floor(epoch(coletado_em) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM {_READINGS}
)
GROUP BY ALL"""

STREAM_PRESSURE_ALERTS = f"""
SELECT city_id, coletado_em, pressure, lag(coletado_em) OVER city AS previous_at,
    pressure - lag(pressure) OVER city AS variacao
FROM (
    SELECT city_id, coletado_em, arg_min(pressure, payload_id) AS pressure
    FROM {_READINGS} r WHERE r.pressure IS NOT NULL GROUP BY ALL
)
WINDOW city AS (PARTITION BY city_id ORDER BY coletado_em) QUALIFY variacao < -2"""

STREAM_RAIN_SESSIONS = f"""
WITH wet AS (
    SELECT *, epoch(coletado_em)
        - epoch(lag(coletado_em) OVER (PARTITION BY city_id ORDER BY coletado_em)) AS pause
    FROM {_READINGS} WHERE weather_main IN ('Drizzle', 'Rain', 'Thunderstorm')
)
SELECT city_id, min(coletado_em) AS episode_start, max(coletado_em) AS episode_end,
    count(*) AS readings, bool_or(weather_main = 'Thunderstorm') AS thunder
FROM (
    SELECT *,
        count(*) FILTER (pause > 7200) OVER (PARTITION BY city_id ORDER BY coletado_em) AS episode
    FROM wet
)
GROUP BY city_id, episode"""

STREAM_REQUEST_DEADLINES = """
SELECT q.request_id, scheduled_at, response_id IS NOT NULL AS on_time, response_id, attempt
FROM api_requests q LEFT JOIN api_responses r ON r.request_id = q.request_id AND status_code = 200
    AND epoch_us(received_at) - epoch_us(scheduled_at) BETWEEN 0 AND 900000000
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY received_at, response_id) = 1"""
