"""DuckDB SQL equivalents of the individual pipeline steps."""

from garoa.functions.sql import (
    cloud_class,
    date_of,
    hour_of,
    percent,
    round_half_up,
    status_label,
)
from garoa.plans.sql import (
    CHECKED_RESPONSES,
    GOLD_DAILY_TEMPERATURE,
    GOLD_PRESSURE_TREND,
    HIGHEST_ID,
    READING_COLUMNS,
    SILVER_OBSERVATIONS,
)
from garoa.quality.sql import FLAT_FIELDS
from garoa.schemas import LABELLED_READING_SCHEMA, READING_SCHEMA

_LABELLED_COLUMNS = ", ".join(LABELLED_READING_SCHEMA)
_LABELS = f"""{cloud_class("nuvens_cobertura")} AS condicao_nuvens,
    {status_label("http_status")} AS status_descricao"""
_LEADING_CONDITION = """weather[1].id AS weather_id, weather[1].main AS weather_main,
    weather[1].description AS weather_description"""

FILTER_HTTP_STATUS = """
SELECT DISTINCT response_id, request_id, status_code, error FROM api_responses
WHERE status_code IS DISTINCT FROM 200"""

FILTER_EMPTY_PAYLOAD = f"""
SELECT response_id, request_id, body FROM {CHECKED_RESPONSES} WHERE verdict = 'empty'"""

JSON_PARSE_PAYLOAD = f"""
SELECT response_id, {FLAT_FIELDS}
FROM (SELECT response_id, payload.* FROM {CHECKED_RESPONSES} WHERE verdict = 'accepted') p"""

FLATTEN_NESTED = f"SELECT payload_id, landed_at, {FLAT_FIELDS} FROM raw_payloads p"

SINK_JSON_LANDING = FLATTEN_NESTED

SCAN_JSON_DOCUMENTS = f"""
SELECT {FLAT_FIELDS} FROM raw_payloads p WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, payload_id DESC) = 1"""

EXPAND_FIRST_ELEMENT = f"""
SELECT payload_id, {_LEADING_CONDITION}, weather[1].icon AS weather_icon FROM raw_payloads"""

DROP_COLUMNS = (
    f"SELECT * EXCLUDE (weather), {_LEADING_CONDITION} FROM ({FLATTEN_NESTED})"
)

RENAME_COLUMNS = f"""
SELECT payload_id, longitude, latitude, estacao_base, temperatura, feels_like, temp_min, temp_max,
    pressure, humidity, pressao_nivel_mar, pressao_solo, visibilidade, vento_velocidade,
    vento_direcao, vento_rajada, nuvens_cobertura, epoch(coletado_em)::BIGINT AS coletado_em,
    sys_type, sys_id, pais, epoch(nascer_sol)::BIGINT AS nascer_sol,
    epoch(por_sol)::BIGINT AS por_sol, fuso_horario, city_id, city_nome, http_status
FROM ({SILVER_OBSERVATIONS})"""

EPOCH_TO_TIMESTAMP = f"""
SELECT payload_id, coletado_em, nascer_sol, por_sol FROM ({SILVER_OBSERVATIONS})"""

MAP_STATUS_LABEL = f"""
SELECT id, http_status, {status_label("http_status")} AS status_descricao FROM observations"""

BIN_CLOUD_COVER = f"""
SELECT id, nuvens_cobertura, {cloud_class("nuvens_cobertura")} AS condicao_nuvens
FROM observations"""

INSERT_COLUMN_AFTER = f"""
SELECT stage_id, {_LABELLED_COLUMNS} FROM (SELECT *, {_LABELS} FROM staged_observations)"""

SINK_PARQUET_STAGE = SILVER_OBSERVATIONS

SCAN_PARQUET_STAGE = f"SELECT stage_id, {READING_COLUMNS} FROM staged_observations"

TABLE_CREATE_IF_ABSENT = """
SELECT 'silver' AS tabela, count(*) AS total_rows FROM observations
UNION ALL
SELECT unnest(['gold_temperatura_diaria', 'gold_amplitude_termica', 'gold_pressao_tendencia',
    'gold_padrao_climatico', 'gold_sensacao_termica']), 0"""

ASSIGN_SURROGATE_KEY = f"""
SELECT stage_id, {HIGHEST_ID} + row_number() OVER (ORDER BY stage_id) AS id
FROM staged_observations"""

SINK_APPEND_BY_NAME = f"""
SELECT row_number() OVER (ORDER BY stage_id) AS id, {_LABELLED_COLUMNS}
FROM ({INSERT_COLUMN_AFTER})"""

SCAN_TABLE = (
    f"SELECT id, {_LABELLED_COLUMNS} FROM (SELECT *, {_LABELS} FROM observations)"
)

SINK_UPSERT = f"""
SELECT city_nome, {date_of()} AS data, {round_half_up("avg(temperatura)")} AS temp_media,
    max(temperatura) AS temp_max, min(temperatura) AS temp_min
FROM (FROM observations UNION ALL BY NAME FROM staged_observations)
WHERE coletado_em IS NOT NULL GROUP BY ALL"""

SINK_INSERT_IF_ABSENT = """
SELECT city_id, city_nome, pais FROM (FROM cities UNION ALL BY NAME FROM observations)
WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY id NULLS FIRST) = 1"""

AGG_ROW_COUNT = "SELECT count(*) AS total_rows FROM observations"

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, '{data_type}' AS data_type, count({name}) AS non_null,
        count(*) AS total_rows FROM observations"""
    for name, data_type in {
        "id": "bigint",
        **READING_SCHEMA,
        "carregado_em": "timestamp",
    }.items()
)

LIMIT_PREVIEW = (
    f"SELECT id, {READING_COLUMNS}, carregado_em FROM observations ORDER BY id LIMIT 5"
)

EXTRACT_DATE = f"SELECT id, {date_of()} AS data FROM observations"

EXTRACT_HOUR = f"SELECT id, {hour_of()} AS hora FROM observations"

ABS_DIFFERENCE = "SELECT id, abs(temperatura - feels_like) AS gap FROM observations"

PROJECT_COMPUTED = f"""
SELECT id, city_nome, {date_of()} AS data, {hour_of()} AS hora,
    abs(temperatura - feels_like) AS gap, weather_description
FROM observations"""


def _build_daily_agg_sql(*agg_exprs: str) -> str:
    return f"""
    SELECT city_nome, {date_of()} AS data, {", ".join(agg_exprs)}
    FROM observations WHERE coletado_em IS NOT NULL GROUP BY ALL"""


_RANGE = "max(temperatura) - min(temperatura) AS amplitude"
_HOTTEST = (
    "first(id ORDER BY temperatura DESC NULLS LAST, coletado_em, id) AS hottest_id"
)
_COLDEST = "first(id ORDER BY temperatura NULLS LAST, coletado_em, id) AS coldest_id"

AGG_AVG_MIN_MAX = _build_daily_agg_sql(
    "avg(temperatura) AS mean",
    "min(temperatura) AS lowest",
    "max(temperatura) AS highest",
)
ROUNDED_DAILY_MEAN = (
    f"SELECT city_nome, data, temp_media FROM ({GOLD_DAILY_TEMPERATURE})"
)
AGG_RANGE = _build_daily_agg_sql(_RANGE)
TOP1_MAX_PER_GROUP = _build_daily_agg_sql(_HOTTEST)
TOP1_MIN_PER_GROUP = _build_daily_agg_sql(_COLDEST)
JOIN_DAILY_EXTREMES = _build_daily_agg_sql(_RANGE, _HOTTEST, _COLDEST)

WINDOW_LAG_DELTA = (
    f"SELECT city_nome, coletado_em, pressure, variacao FROM ({GOLD_PRESSURE_TREND})"
)

CLASSIFY_TREND = f"""
SELECT variacao, tendencia, count(*) AS instants FROM ({GOLD_PRESSURE_TREND}) GROUP BY ALL"""

AGG_GROUP_COUNT = f"""
SELECT city_nome, {hour_of()} AS hora, weather_main, weather_description, count(*) AS readings
FROM observations WHERE coletado_em IS NOT NULL GROUP BY ALL"""


def _build_condition_agg_sql(*agg_exprs: str) -> str:
    return f"""
    SELECT city_nome, hora, weather_main, {", ".join(agg_exprs)}
    FROM ({AGG_GROUP_COUNT}) c GROUP BY 1, 2, 3"""


_OCCURRENCES = "sum(readings)::BIGINT AS ocorrencias"
_DESCRIPTION = """first(c.weather_description
    ORDER BY readings DESC, c.weather_description NULLS LAST) AS weather_description"""
_HOUR_TOTAL = "sum(sum(readings)) OVER (PARTITION BY city_nome, hora)"

AGG_RESUM_COUNTS = _build_condition_agg_sql(_OCCURRENCES)
MODE_PER_GROUP = _build_condition_agg_sql(_DESCRIPTION)
JOIN_COMPOSITE_KEY = _build_condition_agg_sql(_OCCURRENCES, _DESCRIPTION)
WINDOW_PARTITION_TOTAL = _build_condition_agg_sql(
    _OCCURRENCES, f"{_HOUR_TOTAL}::BIGINT AS hour_total"
)
PERCENT_OF_TOTAL = _build_condition_agg_sql(
    f"{percent('sum(readings)', _HOUR_TOTAL)} AS percentual"
)
