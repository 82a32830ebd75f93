"""Inputs of daily operations: the station directory, every station's state by hour and the truck plan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.sphere import EARTH_RADIUS_KM, cell, cells_around, great_circle_km
from dockwatch.operators.temporal import latest_per_station_hour
from dockwatch.sources.storage import new_run_dir

#: Stations above this share of their capacity give bikes, in tenths; those below the other get some.
GIVE_ABOVE, FILL_UP_TO = 7, 3

_TEXTS = (C.NAME, C.ZONE, C.MUNICIPALITY)
_VALUE = ("text", "number", "latitude", "longitude")


def station_directory(obs: DataFrame) -> DataFrame:
    """Per station its most frequent name, zone, municipality code, capacity and position.

    Each is chosen by itself over all rows, ties going to the smallest value.
    Texts count in composed Unicode form without outer spaces; null and empty
    text, and positions that are incomplete or off the globe, do not count.
    Values are counted before they are composed, so Python sees each distinct
    text of a station once.
    """
    from dockwatch.functions.unicode_text import composed as compose  # needs pandas, which no other report does

    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("int"), "latitude": F.lit(None).cast("double"), "longitude": F.lit(None).cast("double")}
    entry = lambda kind, **value: F.struct(F.lit(kind).alias("kind"), *({**none, **value}[v].alias(v) for v in _VALUE))
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    position = {v: F.when(on_globe, F.col(v)) for v in ("latitude", "longitude")}
    entries = F.array(*(entry(c, text=F.col(c)) for c in _TEXTS), entry(C.CAPACITY, number=F.col(C.CAPACITY)), entry("position", **position))
    counted = obs.select(C.STATIONCODE, F.inline(entries)).groupBy(C.STATIONCODE, "kind", *_VALUE).agg(F.count(F.lit(1)).alias("n"))
    text = F.nullif(F.btrim(compose("text"), F.lit(" ")), F.lit(""))
    composed = counted.withColumn("text", text).groupBy(C.STATIONCODE, "kind", *_VALUE).agg(F.sum("n").alias("n"))
    usable = F.coalesce(F.col("text").isNotNull() | F.col("number").isNotNull() | F.col("latitude").isNotNull(), F.lit(False))
    best = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct(F.when(usable, -F.col("n")).otherwise(1).alias("rank"), *_VALUE))).alias(f"_{kind}")
    chosen = composed.groupBy(C.STATIONCODE).agg(*(best(kind) for kind in (*_TEXTS, C.CAPACITY, "position")))
    return chosen.select(
        C.STATIONCODE, *(F.col(f"_{c}.text").alias(c) for c in _TEXTS), F.col(f"_{C.CAPACITY}.number").alias(C.CAPACITY),
        "_position.latitude", "_position.longitude",
    )


def hourly_state(obs: DataFrame) -> DataFrame:
    """Every station's last known counts at every hour from its first on.

    The hours are those in which any station reported, numbered. An observation
    holds until the station's next one; ``carried`` marks hours it was carried
    into. The work grows with the rows returned.
    """
    kept = latest_per_station_hour(obs).select(C.STATIONCODE, "datetime", C.EVENT_TIME, C.BIKES, C.DOCKS, C.CAPACITY, C.INSTALLED)
    # One row for each hour of the time span: 8,766 a year, whatever the number of observations.
    hours = kept.select("datetime").distinct().select(
        "datetime", F.row_number().over(Window.orderBy("datetime")).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n_hours")
    )
    following = F.lead("place").over(Window.partitionBy(C.STATIONCODE).orderBy("place"))
    held = kept.join(hours, "datetime").withColumn("until", F.coalesce(following - 1, "n_hours"))
    own = held.withColumnRenamed("datetime", "since").withColumn("place", F.explode(F.sequence("place", "until")))
    return own.drop("n_hours").join(hours, "place").select(
        C.STATIONCODE, "datetime", F.col(C.EVENT_TIME).alias("observed_at"),
        C.BIKES, C.DOCKS, C.CAPACITY, C.INSTALLED, (F.col("datetime") > F.col("since")).alias("carried"),
    )


def rebalancing_plan(status: DataFrame, directory: DataFrame) -> DataFrame:
    """Bikes to move within each zone from overfull to nearly empty stations, the neediest served first.

    Surplus bikes and missing bikes of a zone stand in line, largest station
    first; the first of one line goes to the first place of the other. Each
    station holds a stretch of its line. Between two ends of stretches, on
    either line, the same station gives to the same one, so the work grows with
    the stations and not with their pairs or bikes.
    """
    zone = directory.select(C.STATIONCODE, F.col(C.ZONE).alias("zone"))
    usable = status.where((F.col(C.INSTALLED) == "OUI") & F.col(C.BIKES).isNotNull() & (F.col(C.CAPACITY) > 0))
    stations = usable.select(C.STATIONCODE, C.BIKES, F.col(C.CAPACITY).cast("long").alias("docks")).join(zone, C.STATIONCODE, "left")
    share = lambda tenths: F.ceil(F.col("docks") * tenths / 10)

    def line(bikes, code: str) -> DataFrame:
        before = Window.partitionBy("zone").orderBy(F.desc("n"), C.STATIONCODE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = stations.withColumn("n", bikes).where("n > 0")
        return placed.select("zone", F.sum("n").over(before).alias("end"), F.col(C.STATIONCODE).alias(code))

    give, take = line(F.col(C.BIKES) - share(GIVE_ABOVE), "from_code"), line(share(FILL_UP_TO) - F.col(C.BIKES), "to_code")
    ends = give.unionByName(take, allowMissingColumns=True).groupBy("zone", "end").agg(F.max("from_code").alias("gives"), F.max("to_code").alias("takes"))
    along = Window.partitionBy("zone").orderBy("end")
    holder = lambda code: F.first(code, ignorenulls=True).over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    bikes = F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))
    return ends.select("zone", holder("gives").alias("from_code"), holder("takes").alias("to_code"), bikes.alias("bikes")).dropna(subset=["from_code", "to_code"])


#: Width of the first grid cells, about the way to the next station in a city.
FIRST_CELL_KM = 0.5


def nearest_alternatives(status: DataFrame, directory: DataFrame) -> DataFrame:
    """For each installed station that is empty or full, the nearest one with a bike or a free dock.

    Stations and candidates meet in the cells of a grid. A candidate outside the
    27 cells around a station is farther away than a cell is wide, so any found
    within that width is the nearest. Stations without one go on with cells four
    times as wide, at last as wide as the globe; each step is written out. Ties go to
    the smallest code. Without a position, or without candidates, both result
    columns are NULL.
    """
    spark, folder = status.sparkSession, new_run_dir(status.sparkSession, "nearest_alternatives")
    yes = lambda flag: F.col(flag).eqNullSafe("OUI")
    kinds = F.array(*(
        F.struct(F.lit(kind).alias("kind"), (F.col(count) == 0).alias("needs"), (yes(usable) & (F.col(count) > 0)).alias("has"))
        for kind, count, usable in (("empty", C.BIKES, C.RENTING), ("full", C.DOCKS, C.RETURNING))
    ))
    placed = status.where(yes(C.INSTALLED)).join(directory.select(C.STATIONCODE, "latitude", "longitude"), C.STATIONCODE, "left")
    placed.select(C.STATIONCODE, "latitude", "longitude", F.inline(kinds)).write.parquet(f"{folder}/stations")
    stations = spark.read.parquet(f"{folder}/stations")
    asking, nothing = stations.where("needs").select(C.STATIONCODE, "kind", "latitude", "longitude"), F.lit(None)
    have = stations.where("has and latitude is not null").select(
        "kind", F.col(C.STATIONCODE).alias("code"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    unplaced = asking.where("latitude is null").select(C.STATIONCODE, "kind", nothing.cast("string").alias("alternative_code"), nothing.cast("double").alias("distance_km"))
    settled, asking, width = [unplaced], asking.where("latitude is not null"), FIRST_CELL_KM
    while not asking.isEmpty():
        around = asking.withColumn("cell", F.explode(cells_around(cell("latitude", "longitude", width))))
        found = around.join(have.withColumn("cell", cell("lat", "lon", width)), ["kind", "cell"]).groupBy(C.STATIONCODE, "kind").agg(
            F.min(F.struct(great_circle_km("latitude", "longitude", "lat", "lon").alias("km"), "code")).alias("best")
        )
        whole_globe = width > 2 * EARTH_RADIUS_KM
        near = F.lit(True) if whole_globe else F.coalesce(F.col("best.km") <= width, F.lit(False))
        asking.join(found, [C.STATIONCODE, "kind"], "left").withColumn("near", near).write.parquet(f"{folder}/{width}")
        step = spark.read.parquet(f"{folder}/{width}")
        settled.append(step.where("near").select(C.STATIONCODE, "kind", F.col("best.code").alias("alternative_code"), F.col("best.km").alias("distance_km")))
        asking, width = step.where("not near").select(*asking.columns), width * 4
    return reduce(DataFrame.unionByName, settled)
