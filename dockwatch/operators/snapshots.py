"""Row-level operators on station snapshots: typing, enrichment, validation.

One snapshot row is one observation of one station. No key is enforced:
rows repeat, arrive late and come from export files delivered twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import free_dock_rate, occupancy_rate
from dockwatch.functions.parsing import (
    count_value,
    event_time,
    is_unreadable_count,
    is_unreadable_flag,
    latitude,
    longitude,
    status_flag,
)
from dockwatch.functions.timeparts import seconds_between


def _count_expr(schema, name: str) -> Column:
    if isinstance(schema[name].dataType, StringType):
        return count_value(F.col(name))
    return F.col(name).cast("int")


def _typed_count(schema, name: str) -> Column:
    return _count_expr(schema, name).alias(name)


def typed_counts(df: DataFrame) -> DataFrame:
    """Read the five counts as int (``12.0`` gives 12; blank or ``n/a`` give NULL).

    Columns keep their names and order; counts that are already integers pass through.
    """
    schema = df.schema
    return df.select(*[_typed_count(schema, c) if c in C.COUNT_COLUMNS else F.col(c) for c in df.columns])


def _arrival(arrival) -> Column:
    if arrival is None:
        return F.current_timestamp()
    if isinstance(arrival, dt.datetime):
        return F.lit(arrival).cast("timestamp")
    return F.col(arrival)


def enrich(df: DataFrame, arrival: str | dt.datetime | None = C.LANDED_AT, keep: Iterable[str] = ()) -> DataFrame:
    """Type the counts and add the nine derived columns, in one projection.

    Output: the ``keep`` columns, the 14 feed columns (counts as int), then
    ``timestamp`` (arrival time: the ``arrival`` column, a fixed time, or
    processing time when it is None), ``taux_occupation``, ``taux_disponibilite``,
    ``latitude``, ``longitude``, the three ``*_bool`` flags and
    ``duedate_parsed``. Unused derived columns cost nothing: Catalyst prunes them.
    """
    keep = list(keep)
    schema = df.schema
    counts = {c: _count_expr(schema, c) for c in C.COUNT_COLUMNS}
    feed = [counts[c].alias(c) if c in counts else F.col(c) for c in C.FEED_COLUMNS]
    bikes, docks, cap = counts[C.BIKES], counts[C.DOCKS], counts[C.CAPACITY]
    arrival_col = _arrival(arrival)
    derived = [
        arrival_col.alias(C.ARRIVAL),
        occupancy_rate(bikes, cap).alias(C.OCCUPANCY),
        free_dock_rate(docks, cap).alias(C.FREE_DOCK_RATE),
        latitude(C.COORDINATES).alias(C.LATITUDE),
        longitude(C.COORDINATES).alias(C.LONGITUDE),
        status_flag(C.INSTALLED).alias(C.INSTALLED_BOOL),
        status_flag(C.RENTING).alias(C.RENTING_BOOL),
        status_flag(C.RETURNING).alias(C.RETURNING_BOOL),
        event_time(C.DUEDATE).alias(C.EVENT_TIME),
    ]
    return df.select(*[F.col(k) for k in keep], *feed, *derived)


def unreadable_values() -> Column:
    """Names of the counts, and of ``duedate``, that are missing or cannot be read, in feed order; none gives an empty array."""
    read = {**{c: count_value(c) for c in C.COUNT_COLUMNS}, C.DUEDATE: event_time(C.DUEDATE)}
    return F.array_compact(F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in read.items()]))


def installed_only(df: DataFrame) -> DataFrame:
    """Keep observations whose ``is_installed`` text is exactly ``OUI``.

    Filtering on the raw text lets the predicate reach the Parquet scan.
    """
    return df.filter(F.col(C.INSTALLED) == F.lit("OUI"))


def record_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, every input row counted before any filter."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def dedup_snapshots(df: DataFrame) -> DataFrame:
    """The export without repeated rows, including files delivered twice.

    Rows equal in the 14 feed columns and ``source_file`` (NULL equal to NULL)
    are one row, keeping the earliest ``landed_at``. Grouping aggregates
    map-side first, so a block of copies collapses before the shuffle.
    """
    keys = [*C.FEED_COLUMNS, C.SOURCE_FILE]
    return df.groupBy(*keys).agg(F.min(C.LANDED_AT).alias(C.LANDED_AT))


def late_snapshots(df: DataFrame, max_delay_seconds: int = 3 * 3600) -> DataFrame:
    """Observations that reached the export more than ``max_delay_seconds`` after their event time."""
    parsed = df.select(
        C.STATIONCODE,
        event_time(C.DUEDATE).alias(C.EVENT_TIME),
        C.SOURCE_FILE,
        C.LANDED_AT,
    )
    delayed = parsed.withColumn("delay_seconds", seconds_between(F.col(C.LANDED_AT), F.col(C.EVENT_TIME)))
    return delayed.filter(F.col("delay_seconds") > F.lit(max_delay_seconds))


def _invalid(name: str) -> Column:
    col = F.col(name)
    if name in C.COUNT_COLUMNS:
        return is_unreadable_count(col)
    if name in C.FLAG_COLUMNS:
        return is_unreadable_flag(col)
    if name == C.DUEDATE:
        return col.isNotNull() & event_time(col).isNull()
    if name == C.COORDINATES:
        return col.isNotNull() & (latitude(col).isNull() | longitude(col).isNull())
    return F.lit(False)


def quality_report(df: DataFrame) -> DataFrame:
    """Per feed column: ``n_null`` missing values and ``n_invalid`` unreadable ones.

    Unreadable means: a count that does not read as a number, a flag other
    than ``OUI``/``NON``, an event time that does not parse, coordinates with
    a missing latitude or longitude. One scan computes all 28 counters as a
    single global aggregate; the result is then unpivoted to 14 rows.
    """
    aggs = []
    for name in C.FEED_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(_invalid(name)).alias(f"{name}__invalid"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__null`, `{n}__invalid`" for n in C.FEED_COLUMNS)
    return wide.selectExpr(f"stack({len(C.FEED_COLUMNS)}, {pairs}) AS (column_name, n_null, n_invalid)").select(
        "column_name", F.col("n_null").cast("long"), F.col("n_invalid").cast("long")
    )


def export_file_health(df: DataFrame, max_delay_seconds: int = 3 * 3600) -> DataFrame:
    """Per export file: rows, late rows, rows without event time, and deliveries.

    ``n_deliveries`` counts the distinct landing times of the file, so a file
    delivered twice shows 2 (its rows then count twice in ``n_rows``).
    ``first_landed_at`` is its first landing.
    """
    ev = event_time(F.col(C.DUEDATE))
    delay = seconds_between(F.col(C.LANDED_AT), ev)
    return df.groupBy(C.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(max_delay_seconds)).alias("n_late"),
        F.count_if(ev.isNull()).alias("n_without_event_time"),
        F.count_distinct(C.LANDED_AT).alias("n_deliveries"),
        F.min(C.LANDED_AT).alias("first_landed_at"),
    )
