"""Calendar helpers that work in UTC whatever the session time zone is.

They use epoch-second arithmetic, so a day or month never depends on the
``spark.sql.session.timeZone`` of the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def tenths_celsius_to_fahrenheit(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, rounded half-up to
    two decimals (computed once, on the final value)."""
    return F.round((tenths * 18 + 3200) / 100, 2)
