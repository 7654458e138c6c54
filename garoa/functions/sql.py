"""DuckDB SQL fragments shared by the reference queries in the ``sql`` modules.

The tests compare each Spark query with its reference query. Constants are deliberately duplicated
rather than imported from the Spark code, so that a mistake on either side causes a mismatch.
"""

WET_CONDITIONS_SQL = "('Drizzle', 'Rain', 'Thunderstorm', 'Snow')"
HAS_CITY_AND_TIMESTAMP = "city_id IS NOT NULL AND coletado_em IS NOT NULL"
HAS_VALID_TEMPERATURE = f"{HAS_CITY_AND_TIMESTAMP} AND temperatura BETWEEN -90 AND 60"


def date_of(timestamp: str = "coletado_em", zone: str = "UTC") -> str:
    return f"timezone('{zone}', {timestamp})::DATE"


def hour_of(timestamp: str = "coletado_em", zone: str = "UTC") -> str:
    return f"hour(timezone('{zone}', {timestamp}))::INT"


def hour_start(timestamp: str = "coletado_em") -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def round_half_up(value: str) -> str:
    return f"round(({value})::DOUBLE::DECIMAL(28, 10), 2)::DOUBLE"


def percent(part: str, total: str) -> str:
    return round_half_up(f"100::DOUBLE * {part} / nullif({total}, 0)")


def status_label(code: str) -> str:
    return f"""CASE {code}
        WHEN 200 THEN 'sucesso'
        WHEN 400 THEN 'requisição inválida'
        WHEN 401 THEN 'chave de API inválida'
        WHEN 404 THEN 'cidade não encontrada'
        WHEN 429 THEN 'limite de requisições atingido'
        WHEN 500 THEN 'erro interno da API'
        WHEN 502 THEN 'erro interno da API'
        WHEN 503 THEN 'API indisponível'
        ELSE 'desconhecido' END"""


def cloud_class(cover: str) -> str:
    return f"""CASE WHEN {cover} < 0 THEN NULL
        WHEN {cover} <= 10 THEN 'céu limpo'
        WHEN {cover} <= 25 THEN 'poucas nuvens'
        WHEN {cover} <= 50 THEN 'nuvens dispersas'
        WHEN {cover} <= 84 THEN 'nublado'
        WHEN {cover} <= 100 THEN 'totalmente nublado' END"""


def trend_label(change: str) -> str:
    return f"""CASE WHEN {change} < -2 THEN 'alerta: pressão caindo'
        WHEN {change} > 2 THEN 'melhora: pressão subindo' ELSE 'estável' END"""


def distance_km(left: str, right: str) -> str:
    """Build the haversine distance between two relations with ``latitude`` and ``longitude``."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def latest_per_timestamp(condition: str, series: str = "city_id") -> str:
    """Filter and deduplicate observations, keeping the highest id per series and timestamp."""
    return f"""SELECT * FROM observations WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {series}, coletado_em ORDER BY id DESC) = 1"""
