"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR
