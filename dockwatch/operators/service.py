"""Service measured in time, not in observations.

An observation holds until the station's next one, but no longer than three hours,
and a station's last holds for no time. So stations that report often don't count
more, and a silent station isn't taken for an unchanged one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import percent
from dockwatch.functions.sphere import cell, cells_around, great_circle_km
from dockwatch.functions.timeparts import SECONDS_PER_DAY, SECONDS_PER_HOUR, local_hour
from dockwatch.operators.history import outage_observations, with_neighbours

LONGEST_HOLD = 3 * SECONDS_PER_HOUR


def held_pieces(obs: DataFrame, seconds: int, usable: Column) -> DataFrame:
    """The time that each usable observation holds, cut at multiples of ``seconds`` since the epoch.

    One row for each piece: its ``slot`` (number of the multiple), its length
    ``held``, whether it is the observation's ``own`` first one, and the bikes of
    the next observation within reach. Unusable observations end a hold only.
    """
    linked = with_neighbours(outage_observations(obs), C.STATIONCODE, C.EVENT_TIME, [C.BIKES])
    start, following = F.unix_seconds(C.EVENT_TIME), F.unix_seconds(f"next_{C.EVENT_TIME}")
    held = linked.where(usable & following.isNotNull()).select(
        C.STATIONCODE, C.BIKES, C.DOCKS, start.alias("start"), F.least(following, start + LONGEST_HOLD).alias("end"),
        F.when(following <= start + LONGEST_HOLD, F.col(f"next_{C.BIKES}")).alias("next_bikes"),
    )
    slot = lambda at: F.floor(at / seconds)
    pieces = held.withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("end") - 1))))
    length = F.least("end", (F.col("slot") + 1) * seconds) - F.greatest("start", F.col("slot") * seconds)
    return pieces.withColumns({"held": length, "own": F.col("slot") == slot(F.col("start"))})


def _held_while(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("held")).otherwise(0)).cast("long")


def service_level(obs: DataFrame) -> DataFrame:
    """Per station and UTC day, the share of known time in which it had both a bike and a free dock."""
    usable = (F.col(C.INSTALLED) == "OUI") & F.col(C.BIKES).isNotNull() & F.col(C.DOCKS).isNotNull()
    no_bike, no_dock = F.col(C.BIKES) == 0, F.col(C.DOCKS) == 0
    days = held_pieces(obs, SECONDS_PER_DAY, usable).groupBy(C.STATIONCODE, F.date_from_unix_date(F.col("slot").cast("int")).alias("day")).agg(
        F.sum("held").alias("known_seconds"), _held_while(no_bike).alias("empty_seconds"), _held_while(no_dock).alias("full_seconds"),
        _held_while(~no_bike & ~no_dock).alias("served"),
    )
    return days.withColumn("taux_service", percent("served", "known_seconds")).drop("served")


def unmet_demand(obs: DataFrame, tz: str = "Europe/Paris") -> DataFrame:
    """Per station and local hour of day, about how many rides were lost because no bike was there.

    Bikes leave at some pace while there are any; ``lost_rides`` is that pace
    over the time without.
    """
    usable = (F.col(C.INSTALLED) == "OUI") & F.col(C.BIKES).isNotNull()
    pieces = held_pieces(obs, SECONDS_PER_HOUR, usable)
    hour = local_hour(F.timestamp_seconds(F.col("slot") * SECONDS_PER_HOUR), tz)
    left = F.when(F.col("own") & (F.col("next_bikes") < F.col(C.BIKES)), F.col(C.BIKES) - F.col("next_bikes")).otherwise(0)
    hours = pieces.groupBy(C.STATIONCODE, hour.alias("heure")).agg(
        _held_while(F.col(C.BIKES) != 0).alias("open_seconds"), _held_while(F.col(C.BIKES) == 0).alias("empty_seconds"), F.sum(left).cast("long").alias("departures")
    )
    pace = F.try_divide(F.col("departures").cast("double"), F.col("open_seconds"))
    return hours.withColumn("lost_rides", pace * F.col("empty_seconds"))


def area_shortages(state: DataFrame, directory: DataFrame, walk_km: float = 0.5) -> DataFrame:
    """Hours in which a station and all others within ``walk_km`` had no bike.

    ``state`` is ``planning.hourly_state``. Neighbours meet in the cells of a
    grid as wide as the walk. A neighbour without a state in the hour is ignored.
    """
    placed = directory.where("latitude is not null").select(C.STATIONCODE, "latitude", "longitude")
    others = placed.select(F.col(C.STATIONCODE).alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), cell("latitude", "longitude", walk_km).alias("cell"))
    around = placed.withColumn("cell", F.explode(cells_around(cell("latitude", "longitude", walk_km)))).join(others, "cell")
    near = around.where((F.col(C.STATIONCODE) != F.col("other")) & (great_circle_km("latitude", "longitude", "lat", "lon") <= walk_km))
    known = state.where((F.col(C.INSTALLED) == "OUI") & F.col(C.BIKES).isNotNull()).select(C.STATIONCODE, "datetime", C.BIKES)
    empty = known.where(F.col(C.BIKES) == 0).select(C.STATIONCODE, "datetime").join(placed.select(C.STATIONCODE), C.STATIONCODE)
    beside = known.select(F.col(C.STATIONCODE).alias("other"), "datetime", F.col(C.BIKES).alias("bikes"))
    met = empty.join(near.select(C.STATIONCODE, "other"), C.STATIONCODE, "left").join(beside, ["other", "datetime"], "left")
    counted = met.groupBy(C.STATIONCODE, "datetime").agg(F.count("bikes").alias("nb_neighbours"), F.count_if(F.col("bikes") > 0).alias("with_bikes"))
    return counted.where("with_bikes = 0").drop("with_bikes")
