"""Date and time expressions that are independent of the session time zone.

Spark's ``to_date``, ``hour`` and ``date_trunc`` use the session time zone. These functions use
epoch seconds instead, so results are the same in every session.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from garoa.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

UTC = "UTC"
SAO_PAULO = "America/Sao_Paulo"

# Slightly below the maximum timestamp, so adding a UTC offset or window duration cannot overflow.
_MAX_EPOCH_SECONDS = 9 * 10**12


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null instead of failing if out of range."""
    seconds = as_column(seconds)
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds))


def midnight(day: str) -> Column:
    """Return the timestamp of midnight UTC on ``day``, given as YYYY-MM-DD."""
    return lit(datetime.fromisoformat(f"{day}T00:00Z"))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 10**6


def _shift_to_timezone(timestamp: ColumnOrName, zone: str | Column) -> Column:
    """Shift ``timestamp`` by the zone's offset so that its UTC value equals the local time."""
    if isinstance(zone, Column):
        return timestamp_micros(unix_micros(timestamp) + zone.cast("bigint") * 10**6)
    return as_column(timestamp) if zone == UTC else from_utc_timestamp(timestamp, zone)


def date_of(timestamp: ColumnOrName, zone: str | Column = UTC) -> Column:
    """Return the date in ``zone``, a time zone name or a column of offsets in seconds east of UTC."""
    return date_from_unix_date(time_bucket(_shift_to_timezone(timestamp, zone), DAY))


def hour_of(timestamp: ColumnOrName, zone: str | Column = UTC) -> Column:
    """Return the hour of day (0 to 23) in ``zone``."""
    return pmod(time_bucket(_shift_to_timezone(timestamp, zone), HOUR), 24).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def count_distinct_hours(timestamp: ColumnOrName) -> Column:
    """Count distinct UTC hours of day per group, using a bitmask to avoid an extra shuffle."""
    hour_bit = call_function("shiftleft", lit(1), hour_of(timestamp))
    return coalesce(bit_count(bit_or(hour_bit)), lit(0))


def to_local_timestamp(timestamp: ColumnOrName, zone: str | Column) -> Column:
    """Return the local time in ``zone`` as a timestamp without time zone."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return timestamp_add(
        "MICROSECOND", unix_micros(_shift_to_timezone(timestamp, zone)), epoch
    )


def utc_offset(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the offset of ``zone`` at ``timestamp``, in seconds east of UTC."""
    return seconds_between(timestamp, _shift_to_timezone(timestamp, zone)).cast("int")
