"""Daily rhythm of stations: a forecast by hour of day, and groups of stations that fill and empty alike.

Both learn from observations before a cut only. One pass over them leaves a
station's number of observations and sum of bikes for each local hour, at most 24
rows however often the station reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.timeparts import local_hour
from dockwatch.operators.history import bike_observations

TIME_ZONE = "Europe/Paris"

#: Observations of the plain station mean that are added to each hour, so that an hour seen once or twice says little.
CAUTION = 2


def station_rhythm(observations: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Per station its mean bikes and, by hour of day, ``seen`` (observations) and ``above`` (their bikes above that mean, summed)."""
    hours = observations.groupBy(C.STATIONCODE, local_hour(F.col(C.EVENT_TIME), tz).alias("heure")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(C.BIKES).alias("bikes")
    )
    stations = hours.groupBy(C.STATIONCODE).agg(
        (F.sum("bikes") / F.sum("n")).alias("mean"), F.map_from_entries(F.collect_list(F.struct("heure", F.struct("n", "bikes")))).alias("by_hour")
    )
    day = F.sequence(F.lit(0), F.lit(23))
    known = lambda value: F.transform(day, lambda h: F.coalesce(value(F.try_element_at("by_hour", h)), F.lit(0)))
    return stations.select(
        C.STATIONCODE, "mean", known(lambda v: v["n"]).alias("seen"), known(lambda v: v["bikes"] - v["n"] * F.col("mean")).alias("above")
    )


def forecast(obs: DataFrame, cut: dt.datetime, tz: str = TIME_ZONE) -> DataFrame:
    """Each observation from ``cut`` on beside the bikes forecast for its station and hour from those before.

    The forecast is the station's mean plus its mean deviation in that hour of
    day, drawn towards zero where few observations back it. It is NULL for a
    station without any before the cut.
    """
    observations = bike_observations(obs)
    model = station_rhythm(observations.where(F.col(C.EVENT_TIME) < cut), tz)
    hour = local_hour(F.col(C.EVENT_TIME), tz)
    expected = F.col("mean") + F.get("above", hour) / (F.get("seen", hour) + CAUTION)
    known = F.when(F.col("mean").isNotNull(), F.greatest(expected, F.lit(0.0)))
    later = observations.where(F.col(C.EVENT_TIME) >= cut).join(model, C.STATIONCODE, "left")
    return later.select(C.STATIONCODE, C.EVENT_TIME, C.BIKES, known.alias("prediction"))


def _distance(profile: Sequence[float]) -> Column:
    """Squared distance of a station's hourly deviations from a group's, each hour counting by its observations."""
    centre = F.lit(list(profile))
    away = F.transform(F.arrays_zip("seen", "above", centre.alias("centre")), lambda h: F.when(h["seen"] > 0, h["seen"] * F.pow(h["above"] / h["seen"] - h["centre"], 2)).otherwise(0.0))
    return F.aggregate(away, F.lit(0.0), lambda total, h: total + h)


def group_profiles(grouped: DataFrame) -> dict[int, list[float]]:
    """Per group its observations' mean deviation in each hour of day, 0 in an hour without any.

    Deviations are summed in whole thousandths, so the order of rows makes no difference.
    """
    hours = grouped.select("group_id", F.posexplode(F.arrays_zip("seen", "above")).alias("heure", "h"))
    thousandths = F.sum(F.round(F.col("h.above") * 1000).cast("long"))
    means = hours.groupBy("group_id", "heure").agg(F.coalesce(F.try_divide(thousandths / 1000, F.sum("h.seen")), F.lit(0.0)).alias("mean"))
    profiles: dict[int, list[float]] = {}
    for row in means.orderBy("group_id", "heure").collect():  # 24 rows a group
        profiles.setdefault(row.group_id, []).append(row["mean"])
    return profiles


def profile_groups(rhythm: DataFrame, groups: int = 6, rounds: int = 10) -> tuple[DataFrame, dict[int, list[float]]]:
    """Stations of ``rhythm`` with their ``group_id``, from 1, and each group's profile.

    Groups start as equal parts of the day by the time around which a station is
    fullest. In each round the groups' profiles are averaged anew and every
    station goes to the nearest; the lower number wins a tie. Only profiles pass
    through the driver. Store ``rhythm`` first: each round reads it.
    """
    turn = F.posexplode(F.arrays_zip("above"))
    at = F.col("heure") * F.lit(3.141592653589793 / 12)
    phase = rhythm.select(C.STATIONCODE, turn.alias("heure", "h")).groupBy(C.STATIONCODE).agg(
        F.atan2(F.sum(F.round(F.sin(at) * F.col("h.above"), 6).cast("decimal(30,6)")), F.sum(F.round(F.cos(at) * F.col("h.above"), 6).cast("decimal(30,6)"))).alias("angle")
    )
    part = F.floor((F.col("angle") / F.lit(2 * 3.141592653589793) + 0.5) * groups).cast("int")
    grouped = rhythm.join(phase.select(C.STATIONCODE, (F.least(part, F.lit(groups - 1)) + 1).alias("group_id")), C.STATIONCODE)
    profiles = group_profiles(grouped)
    for _ in range(rounds if profiles else 0):
        nearest = F.least(*(F.struct(_distance(p).alias("far"), F.lit(g).alias("group_id")) for g, p in profiles.items())) if len(profiles) > 1 else F.struct(F.lit(min(profiles)).alias("group_id"))
        grouped = rhythm.withColumn("group_id", nearest["group_id"])
        profiles = {**profiles, **group_profiles(grouped)}
    return grouped.select(C.STATIONCODE, "group_id"), profiles
