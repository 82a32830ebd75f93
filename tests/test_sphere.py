"""Nearest stations on the globe against all pairs, the date line and the poles included. The stations are made up."""

from __future__ import annotations

import math
import random

from dockwatch.functions import columns as C
from dockwatch.operators import planning

STATUS = f"{C.STATIONCODE} string, {C.INSTALLED} string, {C.RENTING} string, {C.RETURNING} string, {C.BIKES} int, {C.DOCKS} int"
DIRECTORY = f"{C.STATIONCODE} string, latitude double, longitude double"


def km(a, b):
    (lat, lon), (lat2, lon2) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def alternatives(spark, status, places):
    found = planning.nearest_alternatives(spark.createDataFrame(status, STATUS), spark.createDataFrame(places, DIRECTORY))
    return {(r.stationcode, r.kind): (r.alternative_code, r.distance_km) for r in found.collect()}


def test_nearest_anywhere_on_the_globe(spark):
    draw = random.Random(3)
    places = {f"p{i}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)}
    places |= {"east": (10.0, 179.999), "west": (10.0, -179.999), "north": (89.9999, 0.0), "pole": (89.9999, 180.0), "a": (48.0, 2.0), "b": (48.0, 2.001), "c": (48.0, 2.001)}
    status = [(code, "OUI", "OUI", "OUI", int(code not in ("east", "north", "a") and draw.random() < 0.5), 1) for code in places]
    status = [(*row[:4], 1, 1) if row[0] in ("west", "pole", "b", "c") else row for row in status]
    bikes = {row[0] for row in status if row[4]}
    found = alternatives(spark, status, [(code, *place) for code, place in places.items()])
    assert {code for code, _ in found} == set(places) - bikes
    for (code, _), (other, distance) in found.items():
        best = min((km(places[code], places[o]), o) for o in bikes)
        assert other == best[1] and math.isclose(distance, best[0], rel_tol=1e-9)
    assert found["east", "empty"][0] == "west" and found["north", "empty"][0] == "pole" and found["a", "empty"][0] == "b"


def test_missing_positions_and_no_candidates(spark):
    status = [("a", "OUI", "OUI", "OUI", 0, 0), ("b", "OUI", "OUI", "NON", 3, 4), ("c", "NON", "OUI", "OUI", 0, 9), ("d", "OUI", None, "OUI", None, 2), ("e", "OUI", "OUI", "OUI", 0, 1)]
    places = [("a", 48.0, 2.0), ("b", None, None), ("c", 48.0, 2.0), ("d", 48.0, 2.1), ("e", None, None)]
    found = alternatives(spark, status, places)
    assert {k: v[0] for k, v in found.items()} == {("a", "empty"): None, ("a", "full"): "d", ("e", "empty"): None}
    assert alternatives(spark, status[1:2], places) == {}
