"""The text readers against plain-Python definitions, on random made-up strings.

Strings are drawn from characters that stress the fast paths: digits,
points, signs, spaces, tabs, exponents, letters and commas. Every value is
compared exactly, with ANSI mode as the session has it.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from dockwatch.functions import parsing

COUNT = re.compile(r"\s*([0-9]+)(?:\.[0-9]+)?\s*")
NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")
INT_MAX = 2**31 - 1


def expected_count(text):
    if text is None:
        return None
    m = COUNT.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if value <= INT_MAX else None


def expected_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    return float(m.group(1)) if m else None


def expected_coordinates(text):
    if text is None:
        return None, None
    before, comma, after = text.partition(",")
    return expected_number(before), (expected_number(after) if comma else None)


EVENT_FIELDS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:Z|([+-])([0-9]{2}):([0-9]{2}))"
)


def days_from_civil(y: int, m: int, d: int) -> int:
    """Days since 1970-01-01 in the proleptic Gregorian calendar (year 0 included)."""
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - 719468


def month_days(y: int, m: int) -> int:
    if m == 2:
        return 29 if (y % 4 == 0 and y % 100 != 0) or y % 400 == 0 else 28
    return 30 if m in (4, 6, 9, 11) else 31


def expected_event_micros(text):
    if text is None:
        return None
    m = EVENT_FIELDS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    if not (1 <= mo <= 12 and 1 <= d <= month_days(y, mo) and h < 24 and mi < 60 and s < 60):
        return None
    offset = 0
    if m.group(7):
        oh, om = int(m.group(8)), int(m.group(9))
        if om >= 60 or oh * 60 + om > 18 * 60:
            return None
        offset = (oh * 3600 + om * 60) * (1 if m.group(7) == "+" else -1)
    seconds = days_from_civil(y, mo, d) * 86400 + h * 3600 + mi * 60 + s - offset
    return seconds * 1_000_000


def random_texts(seed: int, n: int, alphabet: str, max_len: int = 8):
    rng = random.Random(seed)
    out = [None, "", " ", "12", "12.0", "12.", ".5", "n/a", "007", "99999999999", "4294967296", " 3 ", "\t4\t"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))))
    return out


def random_times(seed: int, n: int):
    rng = random.Random(seed)
    out = ["2025-03-30T02:30:00+01:00", "2025-02-29T10:00:00Z", "2024-02-29T10:00:00Z", "2025-03-12T08:05:00.250+01:00"]
    for _ in range(n):
        out.append(
            f"{rng.choice(['2025', '2024', '0000', '1999'])}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
            f"T{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
            + rng.choice(["Z", "+01:00", "-02:30", "+19:00", "+01:60", "", "+0100", " "])
        )
    return out


@pytest.fixture(scope="module")
def texts():
    return random_texts(3, 3000, "0123456789.. +-eE\ta,")


def test_count_reader(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.count_value(F.col("t"))).collect()]
    assert got == [expected_count(t) for t in texts]


def test_coordinate_readers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(parsing.latitude(F.col("t")), parsing.longitude(F.col("t"))).collect()]
    assert got == [expected_coordinates(t) for t in texts]


def test_event_time_reader(spark):
    times = random_times(5, 3000)
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parsing.event_time(F.col("t")))).collect()]
    assert got == [expected_event_micros(t) for t in times]
