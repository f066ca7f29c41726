"""Calendar features and timestamp arithmetic.

Timestamps are `timestamp_ntz` values in UTC, and nothing here depends on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    make_dt_interval,
    unix_micros,
    weekday,
)

from riskloom.functions.values import ColumnOrName, column, indicator

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_SATURDAY = 5


def format_utc(dt: datetime) -> str:
    """Format a datetime as a UTC string. A naive datetime is assumed to be UTC already."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return dt.isoformat(" ")


def timestamp_lit(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would shift it by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{format_utc(dt)}'")


def to_micros(duration: timedelta) -> int:
    """Return a duration in whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    return call_function(
        "div", column(time) - timestamp_lit(_EPOCH), expr(_MICROSECOND)
    )


def to_utc_ntz(zoned_time: ColumnOrName) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_lit(_EPOCH) + expr(_MICROSECOND) * unix_micros(column(zoned_time))


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date."""
    return column(time).cast("date")


def start_of_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return date_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the hour, from 0 to 23."""
    return hour(time)


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(time)


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null timestamps."""
    return indicator(day_of_week(time) >= _SATURDAY)
