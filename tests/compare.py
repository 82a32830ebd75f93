"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("station_snapshots", "live_snapshots", "feed_files", "events")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _duck_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return (v - EPOCH) // dt.timedelta(microseconds=1)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return v


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_duck_value(v) for v in row) for row in cur.fetchall()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], ordered: bool = False):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=_key)
        e_rows = sorted(e_rows, key=_key)
    for i, (ra, re) in enumerate(zip(a_rows, e_rows)):
        for c, va, ve in zip(a_cols, ra, re):
            assert same_value(va, ve), f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re}"
