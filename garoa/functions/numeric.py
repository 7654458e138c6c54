"""Numeric expressions for rounding, percentages and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, floor, try_divide

from garoa.functions import ColumnOrName, as_column


def round_half_up(value: ColumnOrName, scale: int = 2) -> Column:
    """Round half away from zero, ignoring floating-point error below 1e-10.

    Depending on row order, a mean of 20.125 may be computed as 20.124999999999996. Casting to
    decimal first rounds both to 20.13. Doubles that overflow the decimal have no fractional part
    and are returned unchanged.
    """
    value = as_column(value)
    return coalesce(
        F.round(value.try_cast("decimal(28,10)"), scale).cast("double"), value
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return round_half_up(try_divide(as_column(part) * 100.0, total))


def abs_diff(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference, or null if either input is null."""
    return F.abs(as_column(left) - as_column(right))


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round the value down to a multiple of ``width``."""
    return (floor(as_column(value) / width) * width).cast("int")


def nearest_rank(count: ColumnOrName, percentile: int) -> Column:
    """Return the 1-based nearest rank of a percentile among ``count`` values.

    The percentile is an integer so that the product is exact: 0.07 * 100 is slightly above 7 in
    floating point and would be rounded up to 8.
    """
    return ceil(as_column(count).cast("bigint") * percentile / 100)
