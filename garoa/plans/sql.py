"""DuckDB SQL queries that reproduce the output of the warehouse jobs."""

from garoa.functions.sql import (
    HAS_CITY_AND_TIMESTAMP,
    cloud_class,
    date_of,
    hour_of,
    percent,
    round_half_up,
    status_label,
    trend_label,
)
from garoa.schemas import LABELLED_READING_SCHEMA, READING_SCHEMA

READING_COLUMNS = ", ".join(READING_SCHEMA)
HIGHEST_ID = "(SELECT coalesce(max(id), 0) FROM observations)"

_FIRST_LOAD = "carregado_em < TIMESTAMPTZ '2018-11-12 00:00:00+00'"
FIRST_LOAD_ROWS = f"(FROM observations WHERE {_FIRST_LOAD})"
_ZONE = "America/Sao_Paulo"

_PAYLOAD_SHAPE = """{
    "coord": {"lon": "DOUBLE", "lat": "DOUBLE"},
    "weather": [{"id": "INT", "main": "TEXT", "description": "TEXT", "icon": "TEXT"}],
    "base": "TEXT",
    "main": {"temp": "DOUBLE", "feels_like": "DOUBLE", "temp_min": "DOUBLE", "temp_max": "DOUBLE",
             "pressure": "INT", "humidity": "INT", "sea_level": "INT", "grnd_level": "INT"},
    "visibility": "INT",
    "wind": {"speed": "DOUBLE", "deg": "INT", "gust": "DOUBLE"},
    "clouds": {"all": "INT"},
    "dt": "BIGINT",
    "sys": {"type": "INT", "id": "BIGINT", "country": "TEXT",
            "sunrise": "BIGINT", "sunset": "BIGINT"},
    "timezone": "INT", "id": "BIGINT", "name": "TEXT", "cod": "INT"
}"""


def _has_type_mismatch(
    paths: str, type_check: str, wildcard_path: str = "$.none[*]"
) -> str:
    """Build a predicate: any non-null ``v`` at the paths in JSON ``doc`` fails ``type_check``."""
    json_paths = [f"$.{path}" for path in paths.split()]
    values = f"list_concat(json_extract(doc, {json_paths}), json_extract(doc, '{wildcard_path}'))"
    return f"len([v FOR v IN {values} IF json_type(v) <> 'NULL' AND NOT ({type_check})]) > 0"


_WHOLE = "json_type(v) IN ('BIGINT', 'UBIGINT')"
_MISTYPED = " OR ".join(
    [
        _has_type_mismatch(
            "coord main wind clouds sys", "json_type(v) = 'OBJECT'", "$.weather[*]"
        ),
        _has_type_mismatch("weather", "json_type(v) = 'ARRAY'"),
        _has_type_mismatch(
            "coord.lon coord.lat main.temp main.feels_like main.temp_min main.temp_max "
            "wind.speed wind.gust",
            f"{_WHOLE} OR json_type(v) = 'DOUBLE'",
        ),
        _has_type_mismatch(
            "main.pressure main.humidity main.sea_level main.grnd_level visibility wind.deg "
            "clouds.all sys.type timezone cod",
            f"{_WHOLE} AND try_cast(v::TEXT AS INT) IS NOT NULL",
            "$.weather[*].id",
        ),
        _has_type_mismatch(
            "dt sys.id sys.sunrise sys.sunset id",
            f"{_WHOLE} AND try_cast(v::TEXT AS BIGINT) IS NOT NULL",
        ),
    ]
)

CHECKED_RESPONSES = f"""(
    SELECT *, json_transform(doc, '{_PAYLOAD_SHAPE}') AS payload, CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_status'
        WHEN doc IS NULL THEN 'malformed'
        WHEN doc::TEXT IN ('{{}}', '[]', 'null', '0', '0.0', 'false', '""') THEN 'empty'
        WHEN json_type(doc) <> 'OBJECT' OR {_MISTYPED} THEN 'malformed'
        WHEN (doc ->> 'dt') IS NULL THEN 'missing_dt'
        ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT *, if(json_valid(body), json(body), NULL) AS doc FROM api_responses)
)"""


def select_readings(payloads: str, kept: str) -> str:
    """Build a query that flattens payloads into labelled readings, with ``kept`` columns first."""
    return f"""
    SELECT {kept}, weather[1].id AS weather_id, weather[1].main AS weather_main,
        weather[1].description AS weather_description, to_timestamp(dt) AS coletado_em,
        p.id AS city_id, name AS city_nome, p.main.temp AS temperatura,
        p.main.feels_like AS feels_like, p.main.temp_min AS temp_min, p.main.temp_max AS temp_max,
        p.main.pressure AS pressure, p.main.humidity AS humidity,
        p.main.sea_level AS pressao_nivel_mar, p.main.grnd_level AS pressao_solo,
        visibility AS visibilidade, wind.speed AS vento_velocidade, wind.deg AS vento_direcao,
        wind.gust AS vento_rajada, clouds['all'] AS nuvens_cobertura,
        {cloud_class("clouds['all']")} AS condicao_nuvens,
        cod AS http_status, {status_label("cod")} AS status_descricao,
        to_timestamp(sys.sunrise) AS nascer_sol, to_timestamp(sys.sunset) AS por_sol,
        sys.type AS sys_type, sys.id AS sys_id, sys.country AS pais, timezone AS fuso_horario,
        coord.lon AS longitude, coord.lat AS latitude, base AS estacao_base
    FROM {payloads} p"""


def _daily_temperature(readings: str) -> str:
    return f"""
    SELECT city_nome, {date_of()} AS data, {round_half_up("avg(temperatura)")} AS temp_media,
        max(temperatura) AS temp_max, min(temperatura) AS temp_min
    FROM {readings} WHERE coletado_em IS NOT NULL GROUP BY ALL"""


def _extreme_hour(direction: str, zone: str = "UTC") -> str:
    return f"first({hour_of(zone=zone)} ORDER BY temperatura {direction} NULLS LAST, coletado_em)"


def _thermal_amplitude(readings: str) -> str:
    return f"""
    SELECT city_nome, {date_of()} AS data, max(temperatura) - min(temperatura) AS amplitude,
        {_extreme_hour("DESC")} AS hora_mais_quente, max(temperatura) AS temp_mais_quente,
        {_extreme_hour("ASC")} AS hora_mais_fria, min(temperatura) AS temp_mais_fria
    FROM {readings} WHERE coletado_em IS NOT NULL GROUP BY ALL"""


def _pressure_trend(readings: str) -> str:
    return f"""
    SELECT city_nome, coletado_em, pressure,
        pressure - lag(pressure) OVER (PARTITION BY city_nome ORDER BY coletado_em, id) AS variacao,
        {trend_label("variacao")} AS tendencia, weather_description
    FROM {readings} WHERE coletado_em IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_nome, coletado_em ORDER BY id) = 1"""


def _hourly_pattern(readings: str) -> str:
    return f"""
    SELECT city_nome, hora, weather_main,
        first(description ORDER BY n DESC, description NULLS LAST) AS weather_description,
        sum(n)::BIGINT AS ocorrencias,
        {percent("sum(n)", "sum(sum(n)) OVER (PARTITION BY city_nome, hora)")} AS percentual
    FROM (
        SELECT city_nome, {hour_of()} AS hora, weather_main, weather_description AS description,
            count(*) AS n
        FROM {readings} WHERE coletado_em IS NOT NULL GROUP BY ALL
    )
    GROUP BY city_nome, hora, weather_main QUALIFY weather_main IS NOT NULL"""


def _feels_like_divergence(readings: str) -> str:
    order_by_gap = "ORDER BY gap DESC NULLS LAST, coletado_em, id"
    return f"""
    SELECT city_nome, {date_of()} AS data,
        {round_half_up("avg(gap)")} AS diff_media, {round_half_up("max(gap)")} AS diff_max,
        first({hour_of()} {order_by_gap}) AS hora_maior_divergencia,
        first(weather_description {order_by_gap}) AS condicao_maior_divergencia
    FROM (SELECT *, abs(temperatura - feels_like) AS gap FROM {readings})
    WHERE coletado_em IS NOT NULL GROUP BY ALL"""


GOLD_TABLES = {
    "gold_temperatura_diaria": _daily_temperature,
    "gold_amplitude_termica": _thermal_amplitude,
    "gold_pressao_tendencia": _pressure_trend,
    "gold_padrao_climatico": _hourly_pattern,
    "gold_sensacao_termica": _feels_like_divergence,
}


def union_all_gold(readings: str) -> str:
    """Build a query that unions the five gold tables computed from the ``readings`` query."""
    union = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS tabela, * FROM ({build_query('silver')})"
        for name, build_query in GOLD_TABLES.items()
    )
    keys = "tabela, city_nome, data, coletado_em, hora, weather_main"
    return (
        f"WITH silver AS ({readings}) SELECT {keys}, * EXCLUDE ({keys}) FROM ({union})"
    )


GOLD_DAILY_TEMPERATURE = _daily_temperature("observations")
GOLD_THERMAL_AMPLITUDE = _thermal_amplitude("observations")
GOLD_PRESSURE_TREND = _pressure_trend("observations")
GOLD_HOURLY_PATTERN = _hourly_pattern("observations")
GOLD_FEELS_LIKE_DIVERGENCE = _feels_like_divergence("observations")
GOLD_REFRESH_ALL = union_all_gold("FROM observations")

_LAST_ATTEMPTS = """(
    SELECT request_id, q, attempt, response_id, status_code, body,
        coalesce(status_code IS NOT NULL AND json_valid(body), false) AS answered
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM api_requests)
    LEFT JOIN (
        FROM api_responses
        QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1
    ) USING (request_id, attempt)
    WHERE answered OR attempt = 3
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
)"""

EXTRACT_FETCH_REQUESTS = f"""
SELECT request_id, q, attempt AS attempts, answered, status_code, body FROM {_LAST_ATTEMPTS}"""

EXTRACT_VALIDATE_AND_LAND = f"""
SELECT response_id, verdict, landed.id AS city_id, landed.name AS city_nome, landed.dt AS dt
FROM (SELECT *, if(verdict = 'accepted', payload, NULL) AS landed FROM {CHECKED_RESPONSES})"""

EXTRACT_LATEST_DOCUMENTS = """
SELECT id AS city_id, name AS city_nome, to_timestamp(dt) AS coletado_em,
    p.main.temp AS temperatura,
    coalesce(len(weather), 0)::INT AS conditions, weather[1].description AS weather_description
FROM raw_payloads p WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, payload_id DESC) = 1"""

SILVER_OBSERVATIONS = select_readings("raw_payloads", "payload_id")

TRANSFORM_JSON_TO_STAGE = select_readings(
    f"(SELECT response_id, payload.* FROM {CHECKED_RESPONSES} WHERE verdict = 'accepted')",
    "response_id",
)

_METRIC_VALUES = (
    [
        f"""CASE units WHEN 'metric' THEN {name} WHEN 'imperial' THEN {round_half_up(f"({name} - 32) / 1.8")}
        ELSE {round_half_up(f"{name} - 273.15")} END AS {name}"""
        for name in ("temperatura", "feels_like", "temp_min", "temp_max")
    ]
    + [
        f"if(units = 'imperial', {round_half_up(f'{name} * 1609.344 / 3600')}, {name}) AS {name}"
        for name in ("vento_velocidade", "vento_rajada")
    ]
)

SILVER_METRIC_UNITS = f"""
SELECT response_id, units, r.* EXCLUDE (response_id) REPLACE ({", ".join(_METRIC_VALUES)})
FROM ({TRANSFORM_JSON_TO_STAGE}) r
JOIN (SELECT DISTINCT response_id, request_id FROM api_responses) USING (response_id)
JOIN api_requests USING (request_id)"""

HOURLY_RUN_END_TO_END = union_all_gold(f"""
    SELECT id, {READING_COLUMNS} FROM observations
    UNION ALL
    SELECT {HIGHEST_ID} + row_number() OVER (ORDER BY request_id), {READING_COLUMNS}
    FROM {_LAST_ATTEMPTS} JOIN ({TRANSFORM_JSON_TO_STAGE}) USING (response_id)""")

HOURLY_RUN_RESUME = f"""
SELECT city_nome, {date_of()} AS data, count(*) AS readings,
    {round_half_up("avg(temperatura)")} AS temp_media,
    max(temperatura) AS temp_max, min(temperatura) AS temp_min
FROM ({SILVER_OBSERVATIONS}) WHERE coletado_em IS NOT NULL GROUP BY ALL"""

LOAD_STAGE_TO_SILVER = f"""
SELECT id, {", ".join(LABELLED_READING_SCHEMA)} FROM (
    SELECT *, NULL::TEXT AS condicao_nuvens, NULL::TEXT AS status_descricao FROM observations
    UNION ALL BY NAME
    SELECT *, {HIGHEST_ID} + row_number() OVER (ORDER BY stage_id) AS id
    FROM staged_observations
)"""

# Excludes id and previous_id, whose values are non-deterministic.
GOLD_DAILY_INCREMENTAL_FIGURES = f"""
SELECT city_nome, {date_of()} AS data, {round_half_up("avg(temperatura)")} AS temp_media,
    max(temperatura) AS temp_max, min(temperatura) AS temp_min,
    CASE WHEN bool_and({_FIRST_LOAD}) THEN 'untouched' WHEN bool_or({_FIRST_LOAD}) THEN 'updated'
        ELSE 'inserted' END AS action,
    {round_half_up(f"avg(temperatura) FILTER ({_FIRST_LOAD})")} AS previous_media
FROM observations WHERE coletado_em IS NOT NULL GROUP BY ALL"""

GOLD_PRESSURE_TREND_APPEND = f"""
FROM (
    SELECT *, 1 AS load_no FROM ({_pressure_trend(FIRST_LOAD_ROWS)})
    UNION ALL SELECT *, 2 FROM ({GOLD_PRESSURE_TREND})
)
QUALIFY row_number() OVER (PARTITION BY city_nome, coletado_em ORDER BY load_no) = 1"""

GOLD_PRESSURE_TREND_REPAIR = f"""
SELECT s.city_nome, s.coletado_em, s.variacao AS stored_variacao, s.tendencia AS stored_tendencia,
    c.variacao, c.tendencia
FROM ({_pressure_trend(FIRST_LOAD_ROWS)}) s JOIN ({GOLD_PRESSURE_TREND}) c
    ON s.city_nome IS NOT DISTINCT FROM c.city_nome AND s.coletado_em = c.coletado_em
WHERE s.variacao IS DISTINCT FROM c.variacao"""

_BOTH_LOADS = "(FROM observations UNION ALL BY NAME FROM staged_observations)"

GOLD_HOURLY_PATTERN_INCREMENTAL = f"""
SELECT p.*, (
    SELECT count(*) FROM staged_observations s
    WHERE s.city_nome IS NOT DISTINCT FROM p.city_nome AND {hour_of("s.coletado_em")} = p.hora
        AND s.weather_main = p.weather_main
) AS added
FROM ({_hourly_pattern(_BOTH_LOADS)}) p"""

GOLD_DAILY_LOCAL_TIME = f"""
SELECT city_nome, {date_of(zone=_ZONE)} AS data, count(*) AS readings,
    {round_half_up("avg(temperatura)")} AS temp_media,
    max(temperatura) AS temp_max, min(temperatura) AS temp_min,
    {_extreme_hour("DESC", _ZONE)} AS hora_mais_quente,
    {_extreme_hour("ASC", _ZONE)} AS hora_mais_fria
FROM observations WHERE coletado_em IS NOT NULL GROUP BY ALL"""

CONVERT_TIME_ZONE = f"""
SELECT id, coletado_em, timezone('{_ZONE}', coletado_em) AS coletado_local,
    timezone('{_ZONE}', nascer_sol) AS nascer_sol_local,
    timezone('{_ZONE}', por_sol) AS por_sol_local,
    coletado_local::DATE AS data_local, hour(coletado_local)::INT AS hora_local,
    (epoch(coletado_local) - epoch(coletado_em))::INT AS offset_seconds
FROM observations"""

SILVER_DATABASE_ROUND_TRIP = (
    f"SELECT stage_id, {READING_COLUMNS} FROM staged_observations"
)

_IN_SECOND_RUN = "landed_at >= TIMESTAMPTZ '2018-11-23 00:00:00+00'"
_LOADED_PAYLOADS = select_readings(
    "raw_payloads",
    f"landed_at, row_number() OVER (ORDER BY {_IN_SECOND_RUN}, payload_id) AS id",
)
_GOLD_KEYS = "tabela, city_nome, data, coletado_em, hora, weather_main"

PUBLISH_TO_DATABASE = f"""
WITH loaded AS ({_LOADED_PAYLOADS}), both_runs AS (
    SELECT *, 2 AS run FROM ({union_all_gold("FROM loaded")})
    UNION ALL BY NAME
    SELECT 'gold_pressao_tendencia' AS tabela, *, 1 AS run
    FROM ({_pressure_trend(f"(FROM loaded WHERE NOT {_IN_SECOND_RUN})")})
)
SELECT tabela, NULL::BIGINT AS silver_id, * EXCLUDE (tabela, run) FROM both_runs
QUALIFY row_number() OVER (PARTITION BY {_GOLD_KEYS} ORDER BY run) = 1
UNION ALL BY NAME
SELECT 'silver' AS tabela, id AS silver_id, city_nome, coletado_em, weather_main, temp_max,
    temp_min, pressure, weather_description
FROM loaded"""

_SOUND_READINGS = """
FROM observations
WHERE coletado_em <= carregado_em AND city_id IS NOT NULL AND regexp_matches(city_nome, '[^ ]')
    AND (temperatura BETWEEN -90 AND 60 AND pressure BETWEEN 870 AND 1085
        AND humidity BETWEEN 0 AND 100 AND nuvens_cobertura BETWEEN 0 AND 100
        AND vento_velocidade BETWEEN 0 AND 120 AND vento_direcao BETWEEN 0 AND 360) IS NOT FALSE"""

RETRACT_READINGS = f"""
WITH earlier AS ({GOLD_REFRESH_ALL}), later AS ({union_all_gold(_SOUND_READINGS)})
FROM (
    SELECT *, 'untouched' AS action FROM (FROM later INTERSECT FROM earlier)
    UNION ALL SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'deleted' FROM earlier
)
QUALIFY row_number() OVER (PARTITION BY {_GOLD_KEYS} ORDER BY action = 'deleted') = 1"""

SILVER_INSERT_IF_ABSENT = f"""
SELECT city_nome, coletado_em, if(id IS NULL, 'staged_observations', 'observations') AS source,
    coalesce(id, stage_id) AS source_id, temperatura, pressure, weather_description
FROM {_BOTH_LOADS} WHERE coletado_em IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY city_nome, coletado_em ORDER BY id NULLS LAST, stage_id) = 1"""

CURRENT_CONDITIONS_UPSERT = f"""
SELECT city_id,
    CASE WHEN count(id) OVER city = 0 THEN 'inserted'
        WHEN count(stage_id) OVER city = 0 THEN 'untouched'
        WHEN stage_id IS NULL THEN 'stale' ELSE 'updated' END AS action,
    city_nome, coletado_em, temperatura, pressure, vento_rajada, weather_description
FROM {_BOTH_LOADS} WHERE {HAS_CITY_AND_TIMESTAMP}
WINDOW city AS (PARTITION BY city_id)
QUALIFY row_number() OVER (city ORDER BY coletado_em DESC, stage_id DESC NULLS LAST, id DESC) = 1"""

SILVER_COMPACT_REPEATS = f"""
SELECT id, city_id, coletado_em, temperatura, carregado_em, count(*) OVER equal_rows AS copies
FROM observations WINDOW equal_rows AS (PARTITION BY {READING_COLUMNS})
QUALIFY id = min(id) OVER equal_rows"""


def _is_number(path: str) -> str:
    return f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def precipitation_amount(kind: str, span: str = "1h") -> str:
    """Build an expression for the mm of rain or snow in JSON ``doc``, or null if not numeric."""
    return f"CASE WHEN {_is_number(f'{kind}.{span}')} THEN (doc ->> '$.{kind}.{span}')::DOUBLE END"


SILVER_EVOLVE_PRECIPITATION = f"""
SELECT 'observations' AS source, id AS source_id, city_nome, coletado_em, weather_main,
    NULL::DOUBLE AS rain_1h, NULL::DOUBLE AS snow_1h
FROM observations
UNION ALL
SELECT 'api_responses', response_id,
    payload.name, to_timestamp(payload.dt), payload.weather[1].main,
    {precipitation_amount("rain")}, {precipitation_amount("snow")}
FROM {CHECKED_RESPONSES} WHERE verdict = 'accepted'"""


def _lenient_cast(path: str, kind: str) -> str:
    text = f"(doc ->> '$.{path}')"
    is_castable = (
        rf"({_is_number(path)} OR regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?'))"
    )
    if kind != "DOUBLE":
        is_castable += f" AND try_cast({text} AS DOUBLE) % 1 = 0"
    return f"CASE WHEN {is_castable} THEN try_cast({text} AS {kind}) END"


QUARANTINE_REPLAY = f"""
SELECT response_id, instant IS NOT NULL AS recovered, {_lenient_cast("id", "BIGINT")} AS city_id,
    instant AS coletado_em, {_lenient_cast("main.temp", "DOUBLE")} AS temperatura,
    {_lenient_cast("main.pressure", "INT")} AS pressure, {_lenient_cast("cod", "INT")} AS http_status
FROM (SELECT *, try(to_timestamp({_lenient_cast("dt", "BIGINT")})) AS instant FROM {CHECKED_RESPONSES})
WHERE verdict = 'malformed' AND json_type(doc) = 'OBJECT'"""
