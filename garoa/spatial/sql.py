"""Reference DuckDB queries for the spatial jobs, using brute-force all-pairs comparisons."""

from garoa.climate.sql import DAILY_FIGURES
from garoa.functions.sql import distance_km

_LOCATED_CITIES = "(FROM cities WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

_DISTANCES = f"""(
    SELECT a.city_id, b.city_id AS neighbour_id, {distance_km("a", "b")} AS distance_km
    FROM {_LOCATED_CITIES} a JOIN {_LOCATED_CITIES} b ON a.city_id <> b.city_id
)"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
SELECT own.city_id, own.data, own.temp_mean, count(*) AS neighbours,
    median(other.temp_mean) AS neighbour_median,
    abs(own.temp_mean - neighbour_median) > 5 AS suspect
FROM {DAILY_FIGURES} own
JOIN {_DISTANCES} d ON d.city_id = own.city_id AND distance_km <= 50
JOIN {DAILY_FIGURES} other ON other.city_id = neighbour_id AND other.data = own.data
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

NEAREST_REPORTING_CITIES = f"""
SELECT city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY distance_km, neighbour_id)::INT AS place,
    neighbour_id, distance_km
FROM {_DISTANCES}
WHERE distance_km <= 100
    AND neighbour_id IN (SELECT city_id FROM observations WHERE temperatura IS NOT NULL)
QUALIFY place <= 3"""

TEMPERATURE_GRID = f"""
WITH nodes AS (
    SELECT lat_index::INT AS lat_index, lon_index::INT AS lon_index,
        lat_index / 2 AS latitude, lon_index / 2 AS longitude
    FROM (SELECT range AS lat_index, unnest(range(-360, 360)) AS lon_index FROM range(-180, 181))
), reach AS (
    SELECT city_id, lat_index, lon_index, {distance_km("c", "n")} AS km
    FROM {_LOCATED_CITIES} c JOIN nodes n ON n.latitude BETWEEN c.latitude - 1 AND c.latitude + 1
)
SELECT data, lat_index, lon_index, count(*) AS cities,
    sum(temp_mean / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temp_estimate
FROM {DAILY_FIGURES} JOIN reach USING (city_id) WHERE km <= 50 GROUP BY ALL"""
