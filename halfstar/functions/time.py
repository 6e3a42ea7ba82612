"""Calendar expressions computed in UTC whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ts."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def timestamp_at(year: int, month: int = 1, day: int = 1) -> Column:
    """Literal timestamp of UTC midnight on the given day."""
    seconds = int(datetime(year, month, day, tzinfo=timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))
