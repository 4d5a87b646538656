"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86_400


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Reject naive datetimes, which depend on the local time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis.cast("bigint"), F.lit(1000)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def slot_number(timestamp: Column | str, slot_s: int) -> Column:
    """Return the index of the epoch-aligned ``slot_s``-second slot containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / slot_s)


def slot_start(timestamp: Column | str, slot_s: int) -> Column:
    """Return the start of the epoch-aligned ``slot_s``-second slot containing ``timestamp``."""
    return F.timestamp_seconds(slot_number(timestamp, slot_s) * slot_s)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot_number(timestamp, DAY_S).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(slot_number(timestamp, HOUR_S), 24)
