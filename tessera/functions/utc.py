"""Calendar arithmetic in UTC, independent of the session time zone.

Spark's ``hour``, ``date_format`` and date-to-timestamp casts follow
``spark.sql.session.timeZone``. These helpers work on epoch seconds instead, so reports give
the same UTC hours and days whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC, as int."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_day_text(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def utc_minute_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 60) * 60)


def midnight_utc(day: Column | str) -> Column:
    """A date as the instant 00:00 UTC of that day."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY)


def as_instant(c: Column, data_type: str) -> Column:
    """A time column as an instant.

    Dates map to 00:00 UTC of the day. Wall-clock timestamps (``timestamp_ntz``) are read in
    the session zone, as Spark's cast does. Instants pass through.
    """
    if data_type == "date":
        return midnight_utc(c)
    if data_type == "timestamp_ntz":
        return c.cast("timestamp")
    return c
