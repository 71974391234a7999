"""Time bucketing in UTC by integer arithmetic, independent of the session time zone."""

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to(ts: Column, micros: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + seconds) holding ts."""
    return floor_to(ts, seconds * MICROS_PER_SECOND)


def window_end(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + seconds * MICROS_PER_SECOND)


def hour(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def day(ts: Column) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def to_millis(ts: Column) -> Column:
    """Truncate to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)
