"""Forecast, station groups and daily zone summaries: measured on later days, and on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import duck, duck_rows
from dockwatch.functions import columns as C
from dockwatch.operators import seasonal, zones
from dockwatch.plans import exports
from dockwatch.plans import reference_sql as R


def test_groups_of_stations_seen_in_few_hours(spark):
    at = lambda hour: dt.datetime(2025, 3, 10, hour, tzinfo=dt.timezone.utc)
    rows = [("night", at(1), 9), ("night", at(13), 1), ("day", at(1), 1), ("day", at(13), 9), ("once", at(5), 4)]
    rhythm = seasonal.station_rhythm(spark.createDataFrame(rows, f"{C.STATIONCODE} string, {C.EVENT_TIME} timestamp, {C.BIKES} int"))
    found, _ = seasonal.profile_groups(rhythm, 2)
    group = dict(map(tuple, found.collect()))
    assert set(group) == {"night", "day", "once"} and group["night"] != group["day"]
    assert seasonal.profile_groups(rhythm.limit(0))[0].isEmpty()


def test_zone_estimates_hold_for_any_range(spark, sf001, tmp_path):
    path, con = str(tmp_path / "days"), duck(sf001)
    exports.zone_stations_between(spark, sf001, path=path)
    summaries = spark.read.schema(exports.ZONE_DAY_SCHEMA).parquet(path)
    for start, end in [("2025-03-17", "2025-03-30"), ("2025-03-12", "2025-03-12"), ("2000-01-01", "2100-01-01")]:
        sql = R.ZONE_STATIONS_BETWEEN_SQL.replace("2025-03-17", start).replace("2025-03-30", end)
        exact = {zone: (n, names) for zone, n, names in duck_rows(con, sql)[1]}
        found = zones.stations_between(summaries, dt.date.fromisoformat(start), dt.date.fromisoformat(end)).collect()
        assert {r[0]: r[1] for r in found} == {zone: n for zone, (n, _) in exact.items()}
        assert all(abs(r[2] - exact[r[0]][1]) <= max(2, 0.1 * exact[r[0]][1]) for r in found)


def test_late_rows_rewrite_their_own_days_only(spark, tmp_path):
    at = lambda day, hour=1: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    schema = f"{C.NAME} string, {C.ZONE} string, {C.INSTALLED} string, {C.EVENT_TIME} timestamp, {C.ARRIVAL} timestamp"
    rows = [("a", "Z", "OUI", at(1), at(1, 2)), ("b", None, "OUI", at(2), at(2, 2)), (None, "Z", "OUI", at(2), at(2, 2)), ("a", "Z", "OUI", None, at(2, 2))]
    path, folders = str(tmp_path / "days"), lambda: {f.name: sorted(p.name for p in f.iterdir()) for f in (tmp_path / "days").glob("day=*")}
    exports.write_zone_days(spark.createDataFrame(rows, schema), path)
    before = folders()
    exports.write_zone_days(spark.createDataFrame([*rows, ("c", "Z", "OUI", at(1), at(5))], schema), path, landed_from=at(5))
    after = folders()
    assert before["day=2025-03-02"] == after["day=2025-03-02"] and before["day=2025-03-01"] != after["day=2025-03-01"]
    found = zones.stations_between(spark.read.schema(exports.ZONE_DAY_SCHEMA).parquet(path), dt.date(2025, 3, 1), dt.date(2025, 3, 2))
    assert sorted(map(tuple, found.collect()), key=str) == [("Z", 3, 2), (None, 1, 1)]
