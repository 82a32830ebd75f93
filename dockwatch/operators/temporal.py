"""Time series of the network: hourly totals, daily profiles and heat maps.

Hours and dates are UTC, computed from the epoch so that the session time
zone never shifts a bucket; station-local hours go through an explicit zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import occupancy_rate
from dockwatch.functions.timeparts import local_hour, utc_hour_start
from dockwatch.operators.snapshots import installed_only

# Tie-breakers for the one observation kept per station and hour, after the
# greatest event time; NULLs are lowest.
KEPT_ROW_ORDER = (C.EVENT_TIME, C.BIKES, C.DOCKS, C.CAPACITY, C.INSTALLED, C.RENTING, C.ZONE)

SERIES_COLUMNS = ("total_velos", "total_stations_actives", "taux_occupation_moyen", "stations_pleines")


def latest_per_station_hour(obs: DataFrame) -> DataFrame:
    """One observation per (station, UTC hour): the latest by event time.

    Ties go to the greatest bikes, docks, capacity, installed and renting
    flags. ``max`` over a struct is a partial aggregate, so a station that
    reports very often contributes one partial row per task and hour.
    """
    # Rows without an event time form one group per station (hour NULL) and
    # are dropped after the aggregate; filtering them first would make
    # Spark parse every event time twice (in the filter and the projection).
    kept = obs.groupBy(C.STATIONCODE, utc_hour_start(F.col(C.EVENT_TIME)).alias("datetime")).agg(
        F.max(F.struct(*KEPT_ROW_ORDER)).alias("kept")
    )
    return kept.filter(F.col(f"kept.{C.EVENT_TIME}").isNotNull()).select(C.STATIONCODE, "datetime", "kept.*")


def series_aggregates():
    return [
        F.sum(C.BIKES).alias("total_velos"),
        F.count_if(F.col(C.RENTING) == F.lit("OUI")).alias("total_stations_actives"),
        F.avg(occupancy_rate(F.col(C.BIKES), F.col(C.CAPACITY))).alias("taux_occupation_moyen"),
        F.count_if(F.col(C.DOCKS) == 0).alias("stations_pleines"),
    ]


def hourly_series(obs: DataFrame, by_zone: bool = False) -> DataFrame:
    """Per UTC hour: total bikes, renting stations, mean occupancy and full stations.

    Built from each station's latest observation in the hour, keeping
    installed ones. Hours without observations are absent; nothing is
    carried forward. ``by_zone`` adds the zone of the kept row as
    ``arrondissement``.
    """
    kept = installed_only(latest_per_station_hour(obs))
    if by_zone:
        keys = ["datetime", F.col(C.ZONE).alias("arrondissement")]
        return kept.groupBy(*keys).agg(*series_aggregates()).orderBy("datetime", F.col("arrondissement").asc_nulls_first())
    return kept.groupBy("datetime").agg(*series_aggregates()).orderBy("datetime")


def filter_dates(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose hour falls on a date from ``start`` to ``end``, both inclusive.

    Written as a plain range on the hour, so it prunes partitions and
    Parquet row groups when the series is stored.
    """
    kept = series
    if start is not None:
        kept = kept.filter(F.col("datetime") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        kept = kept.filter(F.col("datetime") < F.date_add(F.lit(end), 1).cast("timestamp_ntz"))
    return kept


def reported_between(obs: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose event-time text may fall on a UTC date from ``start`` to ``end``.

    Readable event times sort by their local date, which is at most a day from
    the UTC date. This plain range on the raw text reaches the Parquet scan;
    ``filter_dates`` then makes the exact cut.
    """
    day, text = dt.timedelta(days=1), F.col(C.DUEDATE)
    kept = obs
    if start is not None:
        kept = kept.filter(text >= (start - day).isoformat())
    if end is not None:
        kept = kept.filter(text < (end + 2 * day).isoformat())
    return kept


def date_bounds(series: DataFrame) -> DataFrame:
    """First and last calendar date of the series (NULL when it is empty)."""
    return series.agg(
        F.to_date(F.min("datetime")).alias("first_date"),
        F.to_date(F.max("datetime")).alias("last_date"),
    )


def hour_of_day_profile(series: DataFrame) -> DataFrame:
    """Typical day: per hour of day, mean network bikes and mean full stations."""
    return series.groupBy(F.hour("datetime").alias("heure")).agg(
        F.avg("total_velos").alias("moy_velos"),
        F.avg("stations_pleines").alias("moy_stations_pleines"),
    ).orderBy("heure")


def hourly_heatmap(profile: DataFrame) -> DataFrame:
    """Heat-map cells: mean bikes by hour of day and rounded full-station count.

    The long form of a pivot with hours as rows and rounded counts as
    columns; empty cells are 0. The profile has at most 24 rows (one per
    hour of day), so it folds into a single row of arrays in one pass; the
    grid is expanded from those arrays and each cell averages its matching
    profile rows, with no join and no second pass over the series.
    """
    rounded = profile.select(
        "heure",
        F.round("moy_stations_pleines", 0).cast("int").alias("stations_pleines"),
        "moy_velos",
    )
    folded = rounded.agg(
        F.array_sort(F.collect_set("heure")).alias("hours"),
        F.array_sort(F.collect_set("stations_pleines")).alias("levels"),
        F.collect_list(F.struct("heure", "stations_pleines", "moy_velos")).alias("cells"),
    )
    grid = folded.select(F.explode("hours").alias("heure"), "levels", "cells").select(
        "heure", F.explode("levels").alias("stations_pleines"), "cells"
    )
    matching = F.filter(
        "cells",
        lambda c: (c["heure"] == F.col("heure")) & (c["stations_pleines"] == F.col("stations_pleines")),
    )
    total = F.aggregate(matching, F.lit(0.0), lambda acc, c: acc + c["moy_velos"])
    mean = F.when(F.size(matching) > 0, total / F.size(matching)).otherwise(F.lit(0.0))
    return grid.select("heure", "stations_pleines", mean.alias("moy_velos")).orderBy("heure", "stations_pleines")


def station_hour_profile(obs: DataFrame, tz: str = "Europe/Paris") -> DataFrame:
    """Per station and local hour of day: observations, mean bikes and percent empty.

    For rebalancing: where and when stations tend to run dry. Uses installed
    observations with an event time and a readable bike count.
    """
    rows = installed_only(obs)
    # Counting readable bike values, and dropping groups without event time
    # or without any readable count after the aggregate, parses each event
    # time once.
    profile = rows.groupBy(C.STATIONCODE, local_hour(F.col(C.EVENT_TIME), tz).alias("heure")).agg(
        F.count(C.BIKES).alias("n_obs"),
        F.avg(C.BIKES).alias("moy_velos"),
        F.count_if(F.col(C.BIKES) == 0).alias("_empty"),
        F.max(C.EVENT_TIME).alias("_t"),
    )
    profile = profile.filter(F.col("_t").isNotNull() & (F.col("n_obs") > 0))
    return profile.select(
        C.STATIONCODE,
        "heure",
        "n_obs",
        "moy_velos",
        (F.lit(100.0) * F.col("_empty") / F.col("n_obs")).alias("pct_empty"),
    )
