"""DuckDB reference queries for the climate reports."""

from garoa.functions.sql import (
    HAS_CITY_AND_TIMESTAMP,
    HAS_VALID_TEMPERATURE,
    WET_CONDITIONS_SQL,
    cloud_class,
    date_of,
    hour_of,
    latest_per_timestamp,
    percent,
    round_half_up,
    trend_label,
)
from garoa.plans.sql import CHECKED_RESPONSES, GOLD_PRESSURE_TREND, precipitation_amount

DAILY_FIGURES = f"""(
    SELECT city_id, {date_of()} AS data, avg(temperatura) AS temp_mean,
        max(temperatura) AS highest, min(temperatura) AS lowest
    FROM observations WHERE {HAS_VALID_TEMPERATURE} GROUP BY ALL
)"""

_ON_OWN_CLOCK = "to_timestamp(epoch(coletado_em) + fuso_horario)"
_USUAL_CONDITION = "first(weather_main ORDER BY uses DESC, weather_main NULLS LAST)"
_PRESSURE_SERIES = latest_per_timestamp(
    f"{HAS_CITY_AND_TIMESTAMP} AND pressure BETWEEN 870 AND 1085"
)

CITY_DAILY_DASHBOARD = f"""
WITH days AS (
    SELECT city_nome, data, {round_half_up("avg(temperatura)")} AS temp_media,
        max(temperatura) - min(temperatura) AS amplitude,
        {round_half_up("avg(abs(temperatura - feels_like))")} AS diff_media,
        {_USUAL_CONDITION} AS main_condition
    FROM (
        SELECT *, {date_of()} AS data,
            count(weather_main) OVER (PARTITION BY city_nome, data, weather_main) AS uses
        FROM observations WHERE coletado_em IS NOT NULL
    )
    GROUP BY ALL
)
SELECT d.* EXCLUDE (main_condition), count(*) FILTER (variacao < -2) AS falling_alerts,
    count(*) FILTER (variacao > 2) AS rising_alerts, main_condition
FROM days d JOIN ({GOLD_PRESSURE_TREND}) t
    ON d.city_nome IS NOT DISTINCT FROM t.city_nome AND d.data = {date_of()}
GROUP BY ALL"""

CLIMATE_ROLLUP = f"""
SELECT CASE grouping(month_start, pais, city_id)
        WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'all' END AS level,
    month_start, pais, city_id, count(*) AS readings, count(DISTINCT city_id) AS cities,
    avg(temperatura) AS temp_mean, max(temperatura) AS temp_max, min(temperatura) AS temp_min,
    count(*) FILTER (weather_main IN {WET_CONDITIONS_SQL}) AS wet_readings
FROM (SELECT *, date_trunc('month', {date_of()})::DATE AS month_start FROM observations)
WHERE {HAS_VALID_TEMPERATURE} GROUP BY ROLLUP (month_start, pais, city_id) HAVING count(*) > 0"""

DIURNAL_PROFILE_LOCAL = f"""
SELECT city_id, hora_local, count(*) AS readings, avg(temperatura) AS temp_mean,
    list(temperatura ORDER BY temperatura)[(readings + 9) // 10] AS temp_p10,
    list(temperatura ORDER BY temperatura)[(readings + 1) // 2] AS temp_p50,
    list(temperatura ORDER BY temperatura)[(readings * 9 + 9) // 10] AS temp_p90,
    {_USUAL_CONDITION} AS usual_condition
FROM (
    SELECT *, {hour_of(_ON_OWN_CLOCK)} AS hora_local,
        count(weather_main) OVER (PARTITION BY city_id, hora_local, weather_main) AS uses
    FROM observations WHERE {HAS_VALID_TEMPERATURE} AND fuso_horario IS NOT NULL
)
GROUP BY 1, 2"""

WIND_ROSE = f"""
SELECT city_id, sector, count(*) AS readings,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY city_id)")} AS percentual,
    avg(vento_velocidade) AS speed_mean, max(vento_rajada) AS gust_max
FROM (
    SELECT *, CASE WHEN vento_velocidade < 0.5 THEN 'calm' WHEN vento_direcao BETWEEN 0 AND 360
        THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(vento_direcao + 22) // 45 + 1]
        END AS sector
    FROM observations WHERE city_id IS NOT NULL AND vento_velocidade BETWEEN 0 AND 120
)
WHERE sector IS NOT NULL GROUP BY 1, 2"""

DAY_NIGHT_CONTRAST = f"""
SELECT city_id, {date_of(_ON_OWN_CLOCK)} AS data_local,
    count(*) FILTER (is_day) AS day_readings, count(*) FILTER (NOT is_day) AS night_readings,
    avg(temperatura) FILTER (is_day) AS day_mean,
    avg(temperatura) FILTER (NOT is_day) AS night_mean,
    max(epoch(por_sol) - epoch(nascer_sol))::BIGINT AS daylight_seconds
FROM (SELECT *, coletado_em >= nascer_sol AND coletado_em < por_sol AS is_day FROM observations)
WHERE {HAS_VALID_TEMPERATURE}
    AND fuso_horario IS NOT NULL AND nascer_sol IS NOT NULL AND por_sol IS NOT NULL
GROUP BY ALL"""

FEELS_LIKE_DRIVERS = f"""
SELECT (floor(temperatura / 5) * 5)::INT AS temp_band, humidity // 20 * 20 AS humidity_band,
    (floor(vento_velocidade / 2) * 2)::INT AS wind_band, count(*) AS readings,
    count(*) FILTER (feels_like > temperatura) AS feels_warmer,
    count(*) FILTER (feels_like < temperatura) AS feels_colder,
    {round_half_up("avg(feels_like - temperatura)")} AS gap_mean
FROM observations
WHERE temperatura BETWEEN -90 AND 60 AND feels_like BETWEEN -90 AND 60
    AND humidity BETWEEN 0 AND 100 AND vento_velocidade BETWEEN 0 AND 120
GROUP BY ALL"""

AMPLITUDE_BY_CLOUD_COVER = f"""
SELECT pais, {cloud_class("cover")} AS condicao_nuvens, count(*) AS city_days,
    avg(amplitude) AS amplitude_mean, max(amplitude) AS amplitude_max
FROM (
    SELECT pais, avg(nuvens_cobertura) AS cover, max(temperatura) - min(temperatura) AS amplitude
    FROM observations WHERE {HAS_VALID_TEMPERATURE} AND nuvens_cobertura BETWEEN 0 AND 100
    GROUP BY pais, city_id, {date_of()} HAVING count(DISTINCT {hour_of()}) >= 6
)
GROUP BY ALL"""


def _hourly_amounts_sql(kind: str) -> str:
    return f"""
    WITH stated AS (
        SELECT city_id, hour, avg(if(three IS NULL, coalesce(one, 0), one)) AS own,
            avg(three) AS total
        FROM (
            SELECT payload.id AS city_id, floor((payload.dt - 1800) / 3600)::BIGINT AS hour,
                {precipitation_amount(kind)} AS one, {precipitation_amount(kind, "3h")} AS three
            FROM accepted WHERE city_id IS NOT NULL
        )
        GROUP BY ALL
    ), shares AS (
        SELECT s.city_id, s.hour, greatest(s.total - coalesce(sum(k.own), 0), 0)
            / nullif(3 - count(k.own), 0) AS part
        FROM stated s JOIN stated k ON k.city_id = s.city_id AND s.hour - k.hour BETWEEN 0 AND 2
        WHERE s.total IS NOT NULL GROUP BY s.city_id, s.hour, s.total
    )
    SELECT city_id, hour, coalesce(max(own), avg(part)) AS {kind} FROM (
        SELECT city_id, hour, own FROM stated
        UNION ALL BY NAME SELECT city_id, hour - unnest([0, 1, 2]) AS hour, part FROM shares
    )
    GROUP BY ALL"""


DAILY_PRECIPITATION = f"""
WITH accepted AS (FROM {CHECKED_RESPONSES} WHERE verdict = 'accepted')
SELECT city_id, data, count(*) AS hours, count(*) FILTER (rain + snow > 1e-9) AS wet_hours,
    {round_half_up("sum(rain)")} AS rain_mm, {round_half_up("sum(snow)")} AS snow_mm,
    {round_half_up("max(rain + snow)")} AS peak_hour_mm
FROM (
    SELECT city_id, {date_of("to_timestamp(hour * 3600)")} AS data,
        coalesce(rain, 0) AS rain, coalesce(snow, 0) AS snow
    FROM ({_hourly_amounts_sql("rain")}) FULL JOIN ({_hourly_amounts_sql("snow")}) USING (city_id, hour)
)
GROUP BY ALL"""


def _daily_extremes_sql(high_label: str, low_label: str) -> str:
    """Unpivot daily temperature extremes into labelled rows, with sign 1 for max and -1 for min."""
    return f"""(
    SELECT city_id, data, '{high_label}' AS kind, highest AS temperatura, 1 AS sign FROM {DAILY_FIGURES}
    UNION ALL SELECT city_id, data, '{low_label}', lowest, -1 FROM {DAILY_FIGURES})"""


DAILY_CITY_RANKING = f"""
SELECT pais, data, kind AS ranking,
    row_number() OVER (PARTITION BY pais, data, kind ORDER BY sign * temperatura DESC, city_id)::INT
        AS place,
    city_id, city_nome, temperatura
FROM {_daily_extremes_sql("hottest", "coldest")} JOIN cities USING (city_id)
WHERE pais IS NOT NULL QUALIFY place <= 5"""

ROLLING_TEMPERATURE_ANOMALY = f"""
SELECT d.city_id, d.data, d.temp_mean, count(e.data)::INT AS baseline_days,
    CASE WHEN baseline_days >= 3 THEN avg(e.temp_mean) END AS baseline,
    {round_half_up("d.temp_mean - baseline")} AS anomaly
FROM {DAILY_FIGURES} d LEFT JOIN {DAILY_FIGURES} e
    ON e.city_id = d.city_id AND e.data BETWEEN d.data - 7 AND d.data - 1
GROUP BY 1, 2, 3"""

TEMPERATURE_RECORDS = f"""
WITH days AS {_daily_extremes_sql("high", "low")}
SELECT city_id, d.data, kind, d.temperatura,
    first(e.temperatura ORDER BY sign * e.temperatura DESC, e.data) AS previous_record,
    first(e.data ORDER BY sign * e.temperatura DESC, e.data) AS previous_date
FROM days d JOIN days e USING (city_id, kind, sign) WHERE e.data < d.data
GROUP BY ALL HAVING bool_and(sign * d.temperatura > sign * e.temperatura)"""

HEAT_AND_COLD_WAVES = f"""
WITH days AS {_daily_extremes_sql("heat", "cold")},
thresholds AS (
    SELECT city_id, kind,
        list(temperatura ORDER BY sign * temperatura)[(count(*) * 3 + 3) // 4] AS threshold
    FROM days GROUP BY ALL
)
SELECT city_id, kind, min(data) AS start_date, max(data) AS end_date, count(*)::INT AS days,
    threshold, first(temperatura ORDER BY sign * temperatura DESC) AS peak_temp,
    first(data ORDER BY sign * temperatura DESC, data) AS peak_date
FROM (
    SELECT *, data - row_number() OVER (PARTITION BY city_id, kind ORDER BY data)::INT AS wave
    FROM days JOIN thresholds USING (city_id, kind) WHERE sign * temperatura >= sign * threshold
)
GROUP BY city_id, kind, threshold, wave HAVING count(*) >= 3"""

HOURLY_RESAMPLE = f"""
WITH series AS (
    SELECT city_id, epoch(coletado_em)::BIGINT AS t, temperatura AS v
    FROM ({latest_per_timestamp(HAS_VALID_TEMPERATURE)})
), grid AS (
    SELECT city_id,
        unnest(range(ceil(min(t) / 3600)::BIGINT, floor(max(t) / 3600)::BIGINT + 1)) * 3600 AS t
    FROM series GROUP BY city_id
)
SELECT g.city_id, to_timestamp(g.t) AS hour_start,
    CASE WHEN b.t = g.t THEN b.v
        WHEN a.t - b.t <= 6 * 3600 THEN b.v + (a.v - b.v) * (g.t - b.t) / (a.t - b.t)
        END AS temperatura,
    CASE WHEN b.t = g.t THEN 'observed' WHEN a.t - b.t <= 6 * 3600 THEN 'interpolated'
        ELSE 'missing' END AS method
FROM grid g
ASOF JOIN series b ON g.city_id = b.city_id AND g.t >= b.t
ASOF JOIN series a ON g.city_id = a.city_id AND g.t <= a.t"""

TIME_WEIGHTED_DAILY_TEMPERATURE = f"""
WITH holds AS (
    SELECT city_id, temperatura, {date_of()} AS data, epoch(coletado_em) AS since,
        least(lead(since) OVER (PARTITION BY city_id ORDER BY since), since + 3 * 3600) AS until,
        epoch(data + 1) AS midnight
    FROM ({latest_per_timestamp(HAS_VALID_TEMPERATURE)})
)
SELECT city_id, data, sum(held)::BIGINT AS covered_seconds,
    sum(held * temperatura) / sum(held) AS temp_weighted
FROM (
    SELECT city_id, temperatura, data, least(until, midnight) - since AS held FROM holds
    UNION ALL
    SELECT city_id, temperatura, data + 1, until - midnight FROM holds WHERE until > midnight
)
GROUP BY ALL"""

PRESSURE_TENDENCY_3H = f"""
WITH series AS (SELECT *, epoch(coletado_em) AS t FROM ({_PRESSURE_SERIES}))
SELECT s.city_id, s.coletado_em, s.pressure, b.coletado_em AS base_at,
    s.pressure - b.pressure AS variacao,
    CASE WHEN base_at IS NOT NULL THEN {trend_label("variacao")} END AS tendencia
FROM series s LEFT JOIN series b ON b.city_id = s.city_id AND b.t BETWEEN s.t - 12600 AND s.t - 9000
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY abs(s.t - 10800 - b.t), b.t) = 1"""

PRESSURE_ALERT_SKILL = f"""
SELECT {date_of()} AS data, tendencia, count(*) AS cases, count(is_wet) AS verifiable,
    count(*) FILTER (is_wet) AS followed_by_wet,
    {percent("followed_by_wet", "verifiable")} AS hit_pct
FROM (
    SELECT c.city_nome, c.coletado_em, c.tendencia, bool_or(o.weather_main IN {WET_CONDITIONS_SQL}) AS is_wet
    FROM ({GOLD_PRESSURE_TREND}) c LEFT JOIN observations o
        ON o.city_nome IS NOT DISTINCT FROM c.city_nome AND o.coletado_em > c.coletado_em
        AND epoch(o.coletado_em) <= epoch(c.coletado_em) + 6 * 3600
    GROUP BY ALL
)
GROUP BY 1, 2"""

SMOOTHED_PRESSURE = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT city_id, coletado_em, pressure, row_number() OVER city AS n,
        pow(0.5, (epoch(coletado_em) - epoch(lag(coletado_em) OVER city)) / 10800) AS w
    FROM ({_PRESSURE_SERIES}) WINDOW city AS (PARTITION BY city_id ORDER BY coletado_em)
), walked AS (
    SELECT city_id, coletado_em, pressure, pressure::DOUBLE AS smoothed, n FROM series WHERE n = 1
    UNION ALL
    SELECT s.city_id, s.coletado_em, s.pressure, s.w * p.smoothed + (1 - s.w) * s.pressure, s.n
    FROM walked p JOIN series s ON s.city_id = p.city_id AND s.n = p.n + 1
)
SELECT * EXCLUDE (n) FROM walked"""

CONDITION_SPELLS = f"""
WITH linked AS (
    SELECT *, CASE WHEN epoch(lead(coletado_em) OVER city) - epoch(coletado_em) <= 4 * 3600
        THEN lead(weather_main) OVER city END AS successor
    FROM ({latest_per_timestamp(f"{HAS_CITY_AND_TIMESTAMP} AND weather_main IS NOT NULL")})
    WINDOW city AS (PARTITION BY city_id ORDER BY coletado_em)
)
SELECT city_id, min(coletado_em) AS spell_start, max(coletado_em) AS spell_end, weather_main,
    count(*) AS readings, last(successor ORDER BY coletado_em) AS next_condition
FROM (
    SELECT *, count(*) FILTER (successor IS DISTINCT FROM weather_main)
        OVER (PARTITION BY city_id ORDER BY coletado_em DESC) AS spell
    FROM linked
)
GROUP BY city_id, spell, weather_main"""

_HOURLY_STATES = f"""(
    SELECT city_id, floor(epoch(coletado_em) / 3600) AS h,
        last(weather_main ORDER BY coletado_em, id) AS state
    FROM observations WHERE {HAS_CITY_AND_TIMESTAMP} AND weather_main IS NOT NULL GROUP BY ALL
)"""

CONDITION_TRANSITIONS = f"""
SELECT a.city_id, a.state AS from_condition, b.state AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.city_id, a.state) AS probability
FROM {_HOURLY_STATES} a JOIN {_HOURLY_STATES} b ON a.city_id = b.city_id AND b.h = a.h + 1
GROUP BY 1, 2, 3"""

CONDITION_OUTLOOK = f"""
WITH RECURSIVE moves AS MATERIALIZED ({CONDITION_TRANSITIONS}),
outlook AS (
    SELECT city_id, 0 AS hours_ahead, arg_max(state, h) AS weather_main, 1::DOUBLE AS probability
    FROM {_HOURLY_STATES} GROUP BY city_id
    UNION ALL
    SELECT o.city_id, hours_ahead + 1, coalesce(to_condition, weather_main),
        sum(o.probability * coalesce(m.probability, 1))
    FROM outlook o LEFT JOIN moves m ON m.city_id = o.city_id AND from_condition = weather_main
    WHERE hours_ahead < 12 GROUP BY 1, 2, 3
)
FROM outlook WHERE hours_ahead > 0"""
