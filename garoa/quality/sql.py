"""DuckDB SQL reference queries for the data quality checks."""

from garoa.functions.sql import (
    HAS_CITY_AND_TIMESTAMP,
    date_of,
    hour_of,
    hour_start,
    latest_per_timestamp,
    percent,
    status_label,
)
from garoa.plans.sql import (
    CHECKED_RESPONSES,
    GOLD_REFRESH_ALL,
    GOLD_TABLES,
    LOAD_STAGE_TO_SILVER,
    union_all_gold,
)

# The flattened payload fields and their types.
PAYLOAD_FIELDS = {
    "coord.lon": "double",
    "coord.lat": "double",
    "weather": "array",
    "base": "string",
    "main.temp": "double",
    "main.feels_like": "double",
    "main.temp_min": "double",
    "main.temp_max": "double",
    "main.pressure": "int",
    "main.humidity": "int",
    "main.sea_level": "int",
    "main.grnd_level": "int",
    "visibility": "int",
    "wind.speed": "double",
    "wind.deg": "int",
    "wind.gust": "double",
    "clouds.all": "int",
    "dt": "bigint",
    "sys.type": "int",
    "sys.id": "bigint",
    "sys.country": "string",
    "sys.sunrise": "bigint",
    "sys.sunset": "bigint",
    "timezone": "int",
    "id": "bigint",
    "name": "string",
    "cod": "int",
}


def _payload_field_expr(field: str) -> str:
    return "p." + ".".join(f'"{part}"' for part in field.split("."))


FLAT_FIELDS = ", ".join(
    f"{_payload_field_expr(name)} AS {name.replace('.', '_')}"
    for name in PAYLOAD_FIELDS
)

PAYLOAD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, '{data_type}' AS data_type, count({_payload_field_expr(field)}) AS non_null,
        count(*) AS total_rows FROM raw_payloads p"""
    for field, data_type in PAYLOAD_FIELDS.items()
)

PAYLOAD_PREVIEW = f"""
SELECT payload_id, {FLAT_FIELDS} FROM raw_payloads p ORDER BY payload_id LIMIT 5"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE members AS (
    SELECT response_id, received_at, NULL::TEXT AS field, doc AS member FROM {CHECKED_RESPONSES}
    WHERE status_code = 200 AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT response_id, received_at, concat_ws('.', field, child.key), child.value
    FROM members, json_each(member) child WHERE json_type(member) = 'OBJECT'
)
SELECT field,
    CASE coalesce(json_type(member), 'NULL') WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT response_id) AS responses,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    field IN {tuple(PAYLOAD_FIELDS)} AS known
FROM members WHERE json_type(member) IS DISTINCT FROM 'OBJECT' GROUP BY ALL"""

SECONDARY_CONDITIONS = f"""
WITH led AS (
    SELECT payload_id, weather, sys.country AS pais, weather[1].main AS leading_condition,
        count(*) OVER (PARTITION BY pais, leading_condition) AS total
    FROM raw_payloads WHERE leading_condition IS NOT NULL
)
SELECT pais, leading_condition, later.main AS secondary_condition,
    count(DISTINCT payload_id) AS payloads, max(total) AS leading_payloads,
    {percent("payloads", "leading_payloads")} AS percentual
FROM (SELECT *, unnest(weather[2:]) AS later FROM led)
WHERE later.main <> leading_condition GROUP BY 1, 2, 3"""

API_HEALTH_HOURLY = f"""
SELECT *, {percent("responses", "sum(responses) OVER (PARTITION BY hour_start)")} AS percentual
FROM (
    SELECT {hour_start("received_at")} AS hour_start, status_code,
        {status_label("status_code")} AS status_descricao,
        count(DISTINCT response_id) AS responses, count(DISTINCT request_id) AS requests,
        count(DISTINCT response_id) FILTER (attempt > 1) AS retries
    FROM api_responses GROUP BY ALL
)"""

POLL_RECONCILIATION = f"""
SELECT request_id, q, scheduled_at, count(response_id) AS responses,
    CASE WHEN scheduled_at IS NULL THEN 'orphan' WHEN responses = 0 THEN 'unlogged'
        WHEN bool_or(verdict = 'accepted') THEN 'collected' ELSE 'rejected' END AS outcome,
    (epoch_us(min(received_at) FILTER (verdict = 'accepted')) - epoch_us(scheduled_at)) / 1e6
        AS wait_seconds
FROM api_requests FULL JOIN {CHECKED_RESPONSES} USING (request_id) GROUP BY 1, 2, 3"""

REQUEST_CITY_RESOLUTION = f"""
SELECT q, count(*) AS requests, count(city_id) AS resolved, count(DISTINCT city_id) AS cities,
    first(city_id ORDER BY uses DESC, city_id) AS usual_city_id
FROM (
    SELECT q, payload.id AS city_id, count(city_id) OVER (PARTITION BY q, city_id) AS uses
    FROM api_requests LEFT JOIN (
        FROM {CHECKED_RESPONSES} WHERE verdict = 'accepted'
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id) = 1
    ) USING (request_id)
)
GROUP BY q"""

COLLECTION_GAPS = f"""
SELECT city_id, coletado_em AS gap_start,
    lead(coletado_em) OVER (PARTITION BY city_id ORDER BY coletado_em) AS gap_end,
    (epoch(coalesce(gap_end, max(coletado_em) OVER ())) - epoch(coletado_em))::BIGINT AS gap_seconds
FROM (SELECT DISTINCT city_id, coletado_em FROM observations WHERE {HAS_CITY_AND_TIMESTAMP})
QUALIFY gap_seconds > 4 * 3600"""

DAILY_COMPLETENESS = f"""
WITH dated AS (SELECT *, {date_of()} AS data FROM observations WHERE {HAS_CITY_AND_TIMESTAMP}),
calendar AS (
    SELECT city_id, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
    FROM dated GROUP BY city_id
)
SELECT city_id, data, count(id) AS readings, count(DISTINCT coletado_em) AS instants,
    count(DISTINCT {hour_of()}) FILTER (temperatura IS NOT NULL)::INT AS hours_covered,
    {percent("hours_covered", "24")} AS coverage_pct
FROM calendar LEFT JOIN dated USING (city_id, data) GROUP BY 1, 2"""

LOAD_LATENESS_REPORT = f"""
SELECT {date_of("carregado_em")} AS load_date, pais, count(*) AS readings,
    count(*) FILTER (delay > 3600) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
    list(delay ORDER BY delay)[(readings + 1) // 2] AS delay_p50,
    list(delay ORDER BY delay)[(readings * 99 + 99) // 100] AS delay_p99, max(delay) AS delay_max
FROM (
    SELECT *, floor((epoch_us(carregado_em) - epoch_us(coletado_em)) / 1e6)::BIGINT AS delay
    FROM observations WHERE coletado_em IS NOT NULL
)
GROUP BY 1, 2"""

READING_RANGE_CHECK = """
SELECT id, rule, bad_value FROM observations, LATERAL (VALUES
    ('missing_time', coletado_em IS NULL, NULL::DOUBLE),
    ('future_time', coletado_em > carregado_em, NULL),
    ('missing_city', city_id IS NULL OR regexp_full_match(coalesce(city_nome, ''), ' *'), NULL),
    ('temperature', temperatura NOT BETWEEN -90 AND 60, temperatura),
    ('pressure', pressure NOT BETWEEN 870 AND 1085, pressure),
    ('humidity', humidity NOT BETWEEN 0 AND 100, humidity),
    ('clouds', nuvens_cobertura NOT BETWEEN 0 AND 100, nuvens_cobertura),
    ('wind_speed', vento_velocidade NOT BETWEEN 0 AND 120, vento_velocidade),
    ('wind_direction', vento_direcao NOT BETWEEN 0 AND 360, vento_direcao)
) rules(rule, is_broken, bad_value)
WHERE is_broken"""

_THERMOMETER_SERIES = latest_per_timestamp(
    f"{HAS_CITY_AND_TIMESTAMP} AND temperatura IS NOT NULL", series="city_id, sys_id"
)

TEMPERATURE_SPIKES = f"""
SELECT id, city_id, sys_id, coletado_em, temperatura,
    lag(temperatura) OVER series AS previous_temp, lead(temperatura) OVER series AS next_temp
FROM ({_THERMOMETER_SERIES})
WINDOW series AS (PARTITION BY city_id, sys_id ORDER BY coletado_em)
QUALIFY epoch(coletado_em) - epoch(lag(coletado_em) OVER series) <= 4 * 3600
    AND epoch(lead(coletado_em) OVER series) - epoch(coletado_em) <= 4 * 3600
    AND (temperatura - previous_temp > 8 AND temperatura - next_temp > 8
        OR previous_temp - temperatura > 8 AND next_temp - temperatura > 8)"""

STUCK_SENSOR_RUNS = f"""
SELECT city_id, sys_id, min(coletado_em) AS run_start, max(coletado_em) AS run_end,
    count(*) AS readings, temperatura
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, sys_id ORDER BY coletado_em)
        - row_number() OVER (PARTITION BY city_id, sys_id, temperatura ORDER BY coletado_em) AS run
    FROM ({_THERMOMETER_SERIES})
)
GROUP BY city_id, sys_id, temperatura, run HAVING count(*) >= 6"""

CITY_NAME_HISTORY = f"""
WITH daily AS (
    SELECT city_id, {date_of()} AS data, city_nome FROM observations
    WHERE {HAS_CITY_AND_TIMESTAMP} AND city_nome IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY city_id, data ORDER BY count(*) DESC, city_nome) = 1
), marked AS (
    SELECT *, city_nome IS DISTINCT FROM lag(city_nome) OVER (PARTITION BY city_id ORDER BY data)
        AS renamed
    FROM daily
)
SELECT city_id, version, city_nome, min(data) AS valid_from,
    lead(min(data)) OVER (PARTITION BY city_id ORDER BY version) AS valid_to, count(*) AS days_seen
FROM (
    SELECT *, sum(renamed::INT) OVER (PARTITION BY city_id ORDER BY data)::INT AS version
    FROM marked
)
GROUP BY 1, 2, 3"""

CITY_NAME_CONFLICTS = """
SELECT lower(trim(nfc_normalize(city_nome), ' ')) AS name_key,
    count(DISTINCT city_nome) AS spellings, count(DISTINCT city_id) AS city_ids,
    count(*) AS readings, first(city_nome ORDER BY uses DESC, city_nome) AS main_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY city_nome) AS uses FROM observations)
WHERE name_key <> '' GROUP BY 1 HAVING spellings > 1 OR city_ids > 1"""

_GOLD_KEY = "(tabela, city_nome, data, coletado_em, hora, weather_main) AS row_key"

GOLD_AUDIT = f"""
SELECT tabela, count(*) FILTER (stored = correct) AS current_rows,
    count(*) FILTER (stored <> correct) AS stale_rows,
    count(correct) FILTER (stored IS NULL) AS missing_rows,
    count(stored) FILTER (correct IS NULL) AS orphan_rows
FROM (SELECT tabela, {_GOLD_KEY}, g AS stored FROM ({GOLD_REFRESH_ALL}) g)
FULL JOIN (SELECT tabela, {_GOLD_KEY}, g AS correct FROM ({union_all_gold(LOAD_STAGE_TO_SILVER)}) g)
    USING (tabela, row_key)
RIGHT JOIN (SELECT unnest({list(GOLD_TABLES)}) AS tabela) USING (tabela)
GROUP BY tabela"""
