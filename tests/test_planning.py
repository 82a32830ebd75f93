"""The station directory, hourly state and truck plan on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.operators import planning

STATUS = f"{C.STATIONCODE} string, {C.INSTALLED} string, {C.BIKES} int, {C.CAPACITY} int"


def test_directory_takes_the_usual_value(spark):
    rows = [("a", "Été ", 10, 48.0, 2.0), ("a", "Été", 10, 48.0, None), ("a", "B", 0, 48.0, 3.0), ("a", "", 0, 99.0, 2.0), ("b", None, None, None, None)]
    obs = spark.createDataFrame(rows, f"{C.STATIONCODE} string, {C.NAME} string, {C.CAPACITY} int, latitude double, longitude double")
    found = planning.station_directory(obs.withColumns({C.ZONE: F.lit(None).cast("string"), C.MUNICIPALITY: F.lit(" x")}))
    assert sorted(map(tuple, found.collect())) == [("a", "Été", None, "x", 0, 48.0, 2.0), ("b", None, None, "x", None, None, None)]


def test_plan_serves_the_neediest_first(spark):
    status = spark.createDataFrame(
        [("a", "OUI", 10, 10), ("b", "OUI", 9, 10), ("c", "OUI", 0, 10), ("d", "OUI", 2, 10), ("e", "OUI", 0, 100), ("f", "NON", 0, 10), ("g", "OUI", None, 10), ("h", "OUI", 20, 20)], STATUS
    )
    zones = [(code, "other" if code == "e" else "z" if code == "h" else None) for code in "abcdefgh"]
    found = planning.rebalancing_plan(status, spark.createDataFrame(zones, f"{C.STATIONCODE} string, {C.ZONE} string"))
    assert sorted(map(tuple, found.collect())) == [(None, "a", "c", 3), (None, "b", "d", 1)]
