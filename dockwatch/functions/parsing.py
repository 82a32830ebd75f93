"""Readers for the text values of the station feed.

The feed is dirty: counts arrive as text (``12``, ``12.0``, ``n/a``, blank),
flags are mostly ``OUI``/``NON`` but may be null or lower case, event times
carry an offset or ``Z`` and may be junk, and coordinates may lack a part.
Every reader here is a native Spark column expression, so it runs inside
whole-stage code generation and never raises under ANSI mode: text that
cannot be read gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwatch.functions.columns import as_column

# Text of a flag that holds; any other value (NON, oui, null) does not hold.
YES = "OUI"
NO = "NON"

# A count: digits, optionally a decimal part that is dropped, spaces around.
COUNT_SHAPE = r"^\s*([0-9]+)(?:\.[0-9]+)?\s*$"

# An event time: second precision followed by Z or a +hh:mm / -hh:mm offset.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# A plain decimal number with an optional exponent, spaces around.
NUMBER_SHAPE = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _only(text: Column, chars: str) -> Column:
    """True when ``text`` consists of ``chars`` only (a cheap character map, no regex)."""
    return F.translate(text, chars, "") == F.lit("")


def count_value(text) -> Column:
    """Read a count as int: ``12`` and ``12.7`` give 12, anything else NULL.

    Values too large for an int also give NULL. Plain digit strings, nearly
    every value of the feed, take a direct cast; only other text goes
    through the full pattern.
    """
    c = as_column(text).cast("string")
    digits = F.regexp_extract(c, COUNT_SHAPE, 1)
    general = F.when(digits != "", digits.try_cast("int"))
    return F.when(_only(c, "0123456789") & (c != ""), c.try_cast("int")).otherwise(general)


def status_flag(text) -> Column:
    """True exactly when the flag text is ``OUI`` (case matters); never NULL."""
    return as_column(text).eqNullSafe(F.lit(YES))


def event_time(text) -> Column:
    """Parse an ISO 8601 observation time with its offset into an instant.

    Fractional seconds, missing offsets, blanks and junk give NULL, and so
    do impossible dates and times. Once the pattern has fixed the shape
    (which always includes an offset), Spark's own ISO 8601 cast reads the
    instant; it agrees with the ``EVENT_TIME_FORMAT`` parser and is cheaper.
    """
    c = as_column(text)
    return F.when(c.rlike(EVENT_TIME_SHAPE), c.try_cast("timestamp"))


def _number(text: Column) -> Column:
    # Text made of digits, signs and points only (after trimming spaces) is
    # a number exactly when a cast accepts it; anything else takes the pattern.
    trimmed = F.trim(text)
    part = F.regexp_extract(text, NUMBER_SHAPE, 1)
    general = F.when(part != "", part.try_cast("double"))
    return F.when(_only(trimmed, "0123456789.+-"), trimmed.try_cast("double")).otherwise(general)


def latitude(text) -> Column:
    """The number before the first comma of ``lat, lon`` (the whole text if no comma)."""
    return _number(F.substring_index(as_column(text), ",", 1))


def longitude(text) -> Column:
    """The number after the first comma of ``lat, lon``; NULL without a comma."""
    c = as_column(text)
    pos = F.instr(c, ",")
    return F.when(pos > 0, _number(F.substr(c, pos + 1)))


def is_unreadable_count(text) -> Column:
    """True when a non-null count text does not read as a number."""
    c = as_column(text)
    return c.isNotNull() & count_value(c).isNull()


def is_unreadable_flag(text) -> Column:
    """True when a non-null flag text is neither ``OUI`` nor ``NON`` exactly."""
    c = as_column(text)
    return c.isNotNull() & ~c.isin(YES, NO)
