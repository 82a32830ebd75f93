"""Silence periods and daily occupancy on a few invented observations."""

from __future__ import annotations

import datetime as dt

from dockwatch.operators import zones

COLUMNS = (
    "stationcode string, duedate_parsed timestamp, numbikesavailable int, numdocksavailable int, capacity int, "
    "is_installed string, nom_arrondissement_communes string"
)


def at(day: int, hour: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def test_daily_occupancy_counts_each_station_once(spark):
    rows = [
        ("a", at(1, 1), 9, 1, 10, "OUI", "Z"), ("a", at(1, 5), 2, 8, 10, "OUI", "Z"), ("b", at(1, 2), 3, 7, 10, "OUI", "Z"),
        ("c", at(1, 2), 5, 5, 10, "OUI", None), ("d", at(1, 2), 5, 5, 10, "OUI", "Y"), ("d", at(1, 3), 5, 5, 10, "NON", "Y"),
        ("e", None, 5, 5, 10, "OUI", "Z"),
    ]
    found = {r.nom_arrondissement_communes: (r.nb_stations, r.capacite_totale, r.total_velos_disponibles, r.taux_occupation) for r in zones.daily_occupancy(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {"Z": (2, 20, 5, 25.0), None: (1, 10, 5, 50.0)}
