"""Monitoring operators: alert filters, top observations and per-file summaries.

The alert selections are stateless, so the same definitions run on a table
and on a stream; only the ordering differs (a table is sorted whole, a
stream is sorted within each trigger). They take enriched rows
(``dockwatch.operators.snapshots.enrich``), where ``timestamp`` is the
arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.parsing import event_time
from dockwatch.functions.timeparts import seconds_between
from dockwatch.operators.ordering import asc, desc, ranking, top
from dockwatch.operators.snapshots import installed_only

ALERT_COLUMNS = {
    "empty": (C.STATIONCODE, C.NAME, C.BIKES, C.ZONE, C.ARRIVAL),
    "full": (C.STATIONCODE, C.NAME, C.DOCKS, C.ZONE, C.ARRIVAL),
    "ebike": (C.STATIONCODE, C.NAME, C.EBIKE, C.MECHANICAL, C.BIKES, C.ZONE, C.ARRIVAL),
    "out_of_service": (C.STATIONCODE, C.NAME, C.INSTALLED, C.RENTING, C.RETURNING, C.ZONE, C.ARRIVAL),
}

# Order of each alert list: newest arrival first, or most e-bikes first.
ALERT_ORDER = {
    "empty": C.ARRIVAL,
    "full": C.ARRIVAL,
    "ebike": C.EBIKE,
    "out_of_service": C.ARRIVAL,
}

ALERT_KINDS = tuple(ALERT_COLUMNS)


def alert_rows(obs: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Unordered alert rows of one kind: ``empty``, ``full``, ``ebike`` or ``out_of_service``, after the ``keep`` columns.

    empty: installed with zero bikes; full: installed with zero free docks;
    ebike: installed with at least one electric bike; out_of_service: not
    installed, not renting or not returning (a flag holds only as ``OUI``).
    NULL counts never match.
    """
    if kind == "empty":
        kept = installed_only(obs).filter(F.col(C.BIKES) == 0)
    elif kind == "full":
        kept = installed_only(obs).filter(F.col(C.DOCKS) == 0)
    elif kind == "ebike":
        kept = installed_only(obs).filter(F.col(C.EBIKE) > 0)
    elif kind == "out_of_service":
        holds = F.col(C.INSTALLED_BOOL) & F.col(C.RENTING_BOOL) & F.col(C.RETURNING_BOOL)
        kept = obs.filter(~holds)
    else:
        raise ValueError(f"unknown alert kind {kind!r}; expected one of {ALERT_KINDS}")
    return kept.select(*keep, *ALERT_COLUMNS[kind])


def order_alerts(rows: DataFrame, kind: str) -> DataFrame:
    """Sort alert rows: newest first, or most e-bikes first."""
    return rows.orderBy(desc(ALERT_ORDER[kind]))


def empty_stations(obs: DataFrame) -> DataFrame:
    """Installed observations with no bike, newest arrival first."""
    return order_alerts(alert_rows(obs, "empty"), "empty")


def full_stations(obs: DataFrame) -> DataFrame:
    """Installed observations with no free dock, newest arrival first."""
    return order_alerts(alert_rows(obs, "full"), "full")


def ebike_stations(obs: DataFrame) -> DataFrame:
    """Installed observations with at least one electric bike, most e-bikes first."""
    return order_alerts(alert_rows(obs, "ebike"), "ebike")


def out_of_service_stations(obs: DataFrame) -> DataFrame:
    """Observations not installed, not renting or not returning, with the raw flag texts."""
    return order_alerts(alert_rows(obs, "out_of_service"), "out_of_service")


TOP_OBSERVATION_COLUMNS = (C.STATIONCODE, C.NAME, C.BIKES, C.MECHANICAL, C.EBIKE, C.ZONE, C.OCCUPANCY, C.ARRIVAL)
# Tie-breakers of the observation leaderboard, after bikes descending.
TOP_OBSERVATION_TIES = (C.STATIONCODE, C.DUEDATE, C.NAME, C.MECHANICAL, C.EBIKE, C.ZONE, C.OCCUPANCY, C.ARRIVAL)


def top_observation_rows(obs: DataFrame) -> DataFrame:
    """Installed rows with the leaderboard's columns plus ``duedate`` for tie-breaking."""
    return installed_only(obs).select(*TOP_OBSERVATION_COLUMNS, C.DUEDATE)


def top_observations(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` installed observations with most bikes; a station may repeat."""
    best = top(top_observation_rows(obs), [C.BIKES], list(TOP_OBSERVATION_TIES), k)
    return best.select(*TOP_OBSERVATION_COLUMNS)


def _file_rank_order():
    rest = [c for c in C.ENRICHED_COLUMNS if c not in (C.BIKES, C.STATIONCODE, C.DUEDATE)]
    return ranking([C.BIKES], [C.STATIONCODE, C.DUEDATE, *rest])


def file_top_observations(live: DataFrame, k: int = 10) -> DataFrame:
    """Per landed file, its ``k`` rows with most bikes (installed or not), all enriched columns.

    ``position`` is the 1-based rank in the file. The rank filter lets Spark
    keep a partial top ``k`` per file on every task before the shuffle, so a
    very large file never reaches one task whole.
    """
    w = Window.partitionBy(C.FILE_NAME).orderBy(*_file_rank_order())
    ranked = live.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select(C.FILE_NAME, F.col("position").cast("int"), *C.ENRICHED_COLUMNS)


def batch_top_observations(batch: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of one micro-batch with most bikes, all enriched columns, no filter."""
    return batch.orderBy(*_file_rank_order()).limit(k)


def file_zone_stats(live: DataFrame) -> DataFrame:
    """Per landed file and zone, over all rows: row count, mean bikes, mean occupancy."""
    return live.groupBy(C.FILE_NAME, C.ZONE).agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.avg(C.BIKES).alias("avg_bikes"),
        F.avg(C.OCCUPANCY).alias("avg_occupation"),
    )


def batch_zone_stats(batch: DataFrame) -> DataFrame:
    """Per zone over all rows of one micro-batch: row count, mean bikes, mean occupancy."""
    return batch.groupBy(C.ZONE).agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.avg(C.BIKES).alias("avg_bikes"),
        F.avg(C.OCCUPANCY).alias("avg_occupation"),
    )


def feed_file_lag(files: DataFrame, live: DataFrame) -> DataFrame:
    """Feed freshness per landed file: rows carried, newest event time, landing lag.

    Rows are summarised per file first (a partial aggregate), then joined to
    the file listing, so a header-only file shows 0 rows.
    """
    per_file = live.groupBy(C.FILE_NAME).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(event_time(F.col(C.DUEDATE))).alias("newest_event"),
    )
    joined = files.select(C.FILE_NAME, C.LANDED_AT, "size_bytes").join(per_file, C.FILE_NAME, "left")
    return joined.select(
        C.FILE_NAME,
        C.LANDED_AT,
        "size_bytes",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "newest_event",
        seconds_between(F.col(C.LANDED_AT), F.col("newest_event")).alias("lag_seconds"),
    ).orderBy(asc(C.LANDED_AT), asc(C.FILE_NAME))


#: A landed file is late when its newest event is older than this.
LATE_AFTER_SECONDS = 3 * 3600


def late_files(live: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Landed files whose newest event time is more than ``threshold_seconds`` behind their landing time.

    All rows count, installed or not. A file without a valid event time is not reported.
    """
    files = live.groupBy(C.FILE_NAME).agg(F.max(C.LANDED_AT).alias(C.LANDED_AT), F.max(C.EVENT_TIME).alias("newest_event"))
    lag = seconds_between(F.col(C.LANDED_AT), F.col("newest_event")).alias("lag_seconds")
    return files.select("*", lag).where(F.col("lag_seconds") > threshold_seconds)
