"""Nine invented snapshot rows that cover the feed's edge cases.

A repeated station, namesakes in two zones, a rate above 100, zero
capacity, an uninstalled station, a lower-case flag, a tie, a missing
longitude and unreadable values. The rows are made up for the test; the
expected results follow from the definitions of each report.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.operators import monitoring, snapshots, stations, temporal, zones
from dockwatch.sources.files import read_snapshots

# Made-up rows in the export's CSV format.
EDGE_CSV = """stationcode;name;is_installed;capacity;numdocksavailable;numbikesavailable;mechanical;ebike;is_renting;is_returning;duedate;coordonnees_geo;nom_arrondissement_communes;code_insee_commune
00001;Quai d'Été;OUI;20;10;10;6;4;OUI;OUI;2025-03-01T08:05:00+01:00;48.85, 2.35;Nord;90001
00001;Quai d'Été;OUI;20;0;20;12;8;OUI;OUI;2025-03-01T08:45:00+01:00;48.85, 2.35;Nord;90001
00002;Mairie;OUI;25;0;28;28;0;OUI;OUI;2025-03-01T08:10:00+01:00;48.86,2.36;Nord;90001
00003;Mairie;OUI;10;8;2;0;2;OUI;NON;2025-03-01T07:20:00Z;48.80,2.30;Sud;90002
00004;Vide;OUI;30;30;0;0;0;OUI;OUI;2025-03-01T09:00:00+01:00;48.81,2.31;Sud;90002
00005;Zéro;OUI;0;0;0;0;0;NON;NON;2025-03-01T09:10:00+01:00;48.82;Sud;90002
00006;Fermée;NON;40;0;35;35;0;NON;NON;2025-03-01T09:15:00+01:00;48.83,2.33;Nord;90001
00007;Casse;oui;10;5;5;5;0;OUI;OUI;2025-03-01T09:20:00+01:00;48.84,2.34;Nord;90001
00008;Sale;OUI;n/a;3;;;;OUI;OUI;hier;;;
"""


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "no_ansi"])
def edge(request, spark, tmp_path_factory):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    path = tmp_path_factory.mktemp("edge") / "snapshots.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    raw = read_snapshots(spark, str(path))
    obs = snapshots.enrich(raw, arrival=None)
    yield raw, obs
    spark.conf.unset("spark.sql.ansi.enabled")


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(values, digits=3):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in values]


def test_reads_every_value_as_text(edge):
    raw, _ = edge
    assert all(t == "string" for _, t in raw.dtypes)
    assert raw.count() == 9
    assert snapshots.installed_only(raw).count() == 7


def test_parsed_values(edge):
    _, obs = edge
    got = {
        r[C.STATIONCODE] + ("b" if r[C.BIKES] == 20 else ""): r
        for r in obs.select(
            C.STATIONCODE, C.CAPACITY, C.BIKES, C.OCCUPANCY, C.LATITUDE, C.LONGITUDE,
            C.INSTALLED_BOOL, F.unix_seconds(C.EVENT_TIME).alias("t"),
        ).collect()
    }
    assert got["00002"][C.OCCUPANCY] == 112.00000000000001
    assert got["00005"][C.OCCUPANCY] is None and got["00005"][C.LONGITUDE] is None
    assert got["00005"][C.LATITUDE] == 48.82
    assert got["00007"][C.INSTALLED_BOOL] is False
    assert got["00008"][C.CAPACITY] is None and got["00008"][C.BIKES] is None
    assert got["00008"]["t"] is None and got["00008"][C.LATITUDE] is None
    assert got["00003"]["t"] == int(dt.datetime(2025, 3, 1, 7, 20, tzinfo=dt.timezone.utc).timestamp())


def test_top_stations(edge):
    _, obs = edge
    assert rows(stations.top_stations(obs)) == [
        ("Mairie", "Nord", 28.0, 28, 25.0),
        ("Quai d'Été", "Nord", 15.0, 20, 20.0),
        ("Mairie", "Sud", 2.0, 2, 10.0),
        ("Vide", "Sud", 0.0, 0, 30.0),
        ("Zéro", "Sud", 0.0, 0, 0.0),
        ("Sale", None, None, None, None),
    ]


def test_zone_report(edge):
    _, obs = edge
    assert approx(rows(zones.zone_report(obs))) == [
        ("Nord", 2, 65, 19.333, 58),
        ("Sud", 3, 40, 0.667, 2),
        (None, 1, None, None, None),
    ]


def test_top_availability(edge):
    _, obs = edge
    assert approx(rows(stations.top_availability(obs))) == [("Quai d'Été", 75.0, 2), ("Mairie", 66.0, 2)]


def codes(df):
    return sorted(r[0] for r in df.collect())


def test_alerts(edge):
    _, obs = edge
    assert codes(monitoring.empty_stations(obs)) == ["00004", "00005"]
    assert codes(monitoring.full_stations(obs)) == ["00001", "00002", "00005"]
    assert [(r[0], r[2]) for r in monitoring.ebike_stations(obs).collect()] == [("00001", 8), ("00001", 4), ("00003", 2)]
    assert codes(monitoring.out_of_service_stations(obs)) == ["00003", "00005", "00006", "00007"]


def test_monitoring_zone_stats(edge):
    _, obs = edge
    assert approx(rows(zones.live_zone_stats(obs))) == [
        ("Nord", 3, 19.333, 3.333, 87.333, 46, 12),
        ("Sud", 3, 0.667, 12.667, 10.0, 0, 2),
        (None, 1, None, 3.0, None, None, None),
    ]


def test_top_observations_and_batch_top(edge):
    _, obs = edge
    assert monitoring.top_observations(obs).first()[C.STATIONCODE] == "00002"
    assert monitoring.batch_top_observations(obs).first()[C.STATIONCODE] == "00006"


def test_hourly_series_in_utc(edge):
    _, obs = edge
    assert approx(rows(temporal.hourly_series(obs))) == [
        (dt.datetime(2025, 3, 1, 7, 0), 50, 3, 77.333, 2),
        (dt.datetime(2025, 3, 1, 8, 0), 0, 1, 0.0, 1),
    ]
