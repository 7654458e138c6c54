"""Portuguese labels for status codes, cloud cover and pressure trends."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from garoa.functions import ColumnOrName, as_column

# Labels for weather API status codes, and the fallback for unmapped codes.
STATUS_LABELS = {
    200: "sucesso",
    400: "requisição inválida",
    401: "chave de API inválida",
    404: "cidade não encontrada",
    429: "limite de requisições atingido",
    500: "erro interno da API",
    502: "erro interno da API",
    503: "API indisponível",
}
UNKNOWN_STATUS = "desconhecido"

# Cloud classes, keyed by the inclusive upper bound of cloud cover in percent.
CLOUD_CLASSES = {
    10: "céu limpo",
    25: "poucas nuvens",
    50: "nuvens dispersas",
    84: "nublado",
    100: "totalmente nublado",
}

# Pressure trend labels, and the maximum absolute change in hPa that counts as stable.
FALLING = "alerta: pressão caindo"
RISING = "melhora: pressão subindo"
STABLE = "estável"
STABLE_THRESHOLD_HPA = 2

# Values of weather_main that indicate precipitation.
RAIN_CONDITIONS = ("Drizzle", "Rain", "Thunderstorm")
WET_CONDITIONS = (*RAIN_CONDITIONS, "Snow")


def status_label(
    code: ColumnOrName, labels: Mapping[int, str] = STATUS_LABELS
) -> Column:
    """Map a status code to its label, using ``UNKNOWN_STATUS`` for unmapped and null codes."""
    lookup = create_map(*(lit(item) for entry in labels.items() for item in entry))
    return coalesce(try_element_at(lookup, as_column(code)), lit(UNKNOWN_STATUS))


def cloud_class(
    cover: ColumnOrName, classes: Mapping[int, str] = CLOUD_CLASSES
) -> Column:
    """Classify cloud cover, returning null below 0 or above the highest upper bound."""
    cover = as_column(cover)
    label = when(cover < 0, None)
    for upper_bound, name in sorted(classes.items()):
        label = label.when(cover <= upper_bound, name)
    return label


def trend_label(
    change: ColumnOrName, threshold_hpa: int = STABLE_THRESHOLD_HPA
) -> Column:
    """Label a pressure change as falling, rising or stable. A null change counts as stable."""
    change = as_column(change)
    return (
        when(change < -threshold_hpa, FALLING)
        .when(change > threshold_hpa, RISING)
        .otherwise(STABLE)
    )


def is_wet(condition: ColumnOrName = "weather_main") -> Column:
    """Check whether the condition indicates rain or snow. Returns null for null input."""
    return as_column(condition).isin(*WET_CONDITIONS)
