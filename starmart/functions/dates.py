"""Calendar arithmetic on instants, fixed to UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant; NULL stays NULL."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0..23, of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week of a date: 1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(d)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(_col(d), "month")


def month_start_ts(d: str | Column) -> Column:
    """First day of the month of a date, as the instant 00:00 UTC of that day."""
    return F.timestamp_micros(F.unix_date(month_start(d)).cast("bigint") * F.lit(_MICROS_PER_DAY))


def date_to_utc_ts(d: str | Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(_MICROS_PER_DAY))


def parse_utc_timestamp(text: str | Column, pattern: str = "yyyy-M-d H:m:s") -> Column:
    """Parse wall-clock text as a UTC instant; text that is not a real time gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))
