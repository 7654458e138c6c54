"""Null checks and physical range checks for validating readings."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

# Inclusive (min, max) bounds for each measure at the Earth's surface.
PHYSICAL_LIMITS = {
    "temperatura": (-90, 60),
    "feels_like": (-90, 60),
    "pressure": (870, 1085),
    "humidity": (0, 100),
    "nuvens_cobertura": (0, 100),
    "vento_velocidade": (0, 120),
    "vento_direcao": (0, 360),
}


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def is_within_limits(*measures: str) -> Column:
    """Check whether all the measures are within their physical limits."""
    return reduce(
        and_, (col(name).between(*PHYSICAL_LIMITS[name]) for name in measures)
    )


def null_if_out_of_range(measure: str) -> Column:
    """Replace values outside the measure's physical limits with null."""
    return when(is_within_limits(measure), col(measure))


def is_valid_reading(*measures: str) -> Column:
    """Check whether a reading has a city id, a timestamp and in-range values for the measures."""
    return all_not_null("city_id", "coletado_em") & is_within_limits(*measures)
