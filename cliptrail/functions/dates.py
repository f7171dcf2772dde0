"""Run dates, week labels and strict parsing, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Seoul"

_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"
_PADDED_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"


def local_date(timestamp: datetime, zone: str = DEFAULT_ZONE) -> date:
    """Return the calendar date in `zone` for a timezone-aware datetime."""
    if timestamp.tzinfo is None:
        raise ValueError("the instant needs a UTC offset")
    return timestamp.astimezone(ZoneInfo(zone)).date()


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`; the Python equivalent of `week_start`."""
    return day - timedelta(days=day.weekday())


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal, as stored in the tables. Naive input is treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(ZoneInfo("UTC")).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp_ltz` column to `timestamp_ntz` in UTC."""
    since_epoch = F.lit(timedelta(microseconds=1)) * F.unix_micros(timestamp)
    return utc_timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def is_in_days(column: str, days: Collection[date | None]) -> Column:
    """Check whether a date column is in `days`, which may include None. The result is never null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    predicate = (
        f"`{column}` IS NOT NULL AND `{column}` IN ({date_literals})"
        if date_literals
        else "false"
    )
    return F.expr(f"{predicate} OR `{column}` IS NULL" if None in days else predicate)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def week_label(day: Column) -> Column:
    """Format the week's Monday as yyyy-MM-dd, as used in records and folder names."""
    return week_start(day).cast("string")


def week_table(day: Column) -> Column:
    """Return the weekly table name: the week's Monday formatted as yyyyMMdd."""
    return F.replace(week_label(day), F.lit("-"))


def day_folder(day: Column) -> Column:
    """Return the folder path for a day's files: <Monday>/<day>."""
    return F.concat(week_label(day), F.lit("/"), day.cast("string"))


def window_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains `timestamp`."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    since_midnight = F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight


def parse_date(text: Column) -> Column:
    """Parse a yyyy-M-d date with optional zero padding, returning null if invalid."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_padded_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return F.when(text.rlike(rf"{_PADDED_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp, returning null if invalid.

    Up to nine fractional digits are accepted and truncated to microseconds.
    """
    return F.when(
        text.rlike(rf"{_PADDED_DATE}{_TIME}\z"), text.try_cast("timestamp_ntz")
    )
