"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, trunc, unix_date

HOURS_PER_DAY = 24


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_timestamp_ntz(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a `timestamp_ntz` in UTC."""
    return _epoch() + make_dt_interval(secs=epoch_seconds)


def epoch_day(timestamp: Column) -> Column:
    """Convert a date or `timestamp_ntz` to whole days since the Unix epoch."""
    return unix_date(timestamp.cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole hours since the Unix epoch."""
    return epoch_day(timestamp) * HOURS_PER_DAY + hour(timestamp)


def from_epoch_hour(epoch_hours: Column) -> Column:
    """Convert hours since the Unix epoch to a `timestamp_ntz`; the inverse of `epoch_hour`."""
    return _epoch() + make_dt_interval(hours=epoch_hours.cast("int"))


def week_start(timestamp: Column) -> Column:
    """Truncate to the date of the Monday that starts the week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate to the date of the first day of the month."""
    return trunc(timestamp.cast("date"), "month")
