"""Calendar parts of observation instants, independent of the session time zone.

Spark's ``hour``, ``to_date`` and ``date_trunc`` follow the session time zone,
which the caller owns. These helpers compute UTC hours and dates from the
epoch seconds instead, and local wall-clock time through an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwatch.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour of an instant, as a ``timestamp_ntz`` wall clock."""
    hours = F.floor(F.unix_seconds(as_column(ts)) / SECONDS_PER_HOUR).cast("int")
    return _epoch_ntz() + F.make_dt_interval(hours=hours)


def utc_wall_clock(ts) -> Column:
    """The instant as a UTC ``timestamp_ntz`` wall clock, to the second."""
    return _epoch_ntz() + F.make_dt_interval(secs=F.unix_seconds(as_column(ts)).cast("decimal(18,6)"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_seconds(as_column(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def local_wall_clock(ts, tz: str) -> Column:
    """Wall-clock time of an instant in the time zone ``tz`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_hour(ts, tz: str) -> Column:
    """Hour of day (0-23) of an instant in the time zone ``tz``."""
    return F.hour(local_wall_clock(ts, tz))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down; NULL if either is NULL."""
    micros = F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
