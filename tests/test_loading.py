"""The load job on deliveries made up for the test: repeats, other orders, a stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from dockwatch.functions import columns as C
from dockwatch.plans import loading
from dockwatch.sources import storage

SCHEMA = ", ".join(f"{c} string" for c in (*C.FEED_COLUMNS, C.SOURCE_FILE)) + f", {C.LANDED_AT} timestamp"


def row(code, bikes="5", due="2025-03-12T08:05:00+01:00", file="a.csv", hour=1, capacity="12.0"):
    landed = dt.datetime(2025, 3, 12, hour, tzinfo=dt.timezone.utc)
    return (code, None, "OUI", capacity, "3", bikes, "2", "3", "OUI", "OUI", due, None, "Z", None, file, landed)


@pytest.fixture(scope="module")
def deliveries(spark):
    """``a.csv`` comes twice, the second time with a row more; rows repeat within a file."""
    first = [row("1"), row("1"), row("2", bikes="n/a"), row("3", due="", capacity=None)]
    again = [row("1", hour=4), row("2", bikes="n/a", hour=4), row("3", due="", capacity=None, hour=4), row("4", hour=4)]
    other = [row("1", file="b.csv", hour=2), row("1", file="b.csv", hour=2)]
    return [spark.createDataFrame(rows, SCHEMA) for rows in (first, again, other)]


def found(spark, root):
    rows = loading.loaded_rows(spark, root).collect()
    return sorted((r.stationcode, r.source_file, r.capacity or "", r.landed_at.timestamp(), r.problems) for r in rows)


def loads(spark, root):
    return {table: storage.list_dirs(spark, f"{root}/{table}") for table in (loading.HISTORY, loading.QUARANTINE)}


def test_order_and_repeats_make_no_difference(spark, deliveries, tmp_path):
    results = []
    for i, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 0, 2, 1, 0)]):
        for delivery in order:
            loading.load(deliveries[delivery], str(tmp_path / str(i)))
        results.append(found(spark, str(tmp_path / str(i))))
    assert results[0] == results[1] == results[2]
    at = lambda hour: dt.datetime(2025, 3, 12, hour, tzinfo=dt.timezone.utc).timestamp()
    assert results[0] == [
        ("1", "a.csv", "12.0", at(1), []), ("1", "b.csv", "12.0", at(2), []), ("2", "a.csv", "12.0", at(1), [C.BIKES]),
        ("3", "a.csv", "", at(1), [C.CAPACITY, C.DUEDATE]), ("4", "a.csv", "12.0", at(4), []),
    ]


def test_history_is_typed_and_a_known_load_writes_nothing(spark, deliveries, tmp_path):
    loading.load(deliveries[0], str(tmp_path))
    before = loads(spark, str(tmp_path))
    loading.load(deliveries[0], str(tmp_path))
    assert loads(spark, str(tmp_path)) == before
    history = loading.loaded_table(spark, str(tmp_path), loading.HISTORY)
    assert [(r.capacity, r.is_installed_bool, r.duedate_parsed is None) for r in history.collect()] == [(12, True, False)]


def test_a_stop_between_the_tables_or_within_one_is_made_good(spark, deliveries, tmp_path, monkeypatch):
    add = loading._add

    def stopped(rows, table, shape):
        if table.endswith(loading.QUARANTINE):
            raise OSError("stopped")
        add(rows, table, shape)

    monkeypatch.setattr(loading, "_add", stopped)
    with pytest.raises(OSError):
        loading.load(deliveries[0], str(tmp_path / "a"))
    monkeypatch.undo()
    # A folder without its success marker, as a stop within a write leaves it.
    deliveries[2].write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(tmp_path / "a" / "history" / "load=2"))
    for root in ("a", "b"):
        loading.load(deliveries[0], str(tmp_path / root))
    assert found(spark, str(tmp_path / "a")) == found(spark, str(tmp_path / "b"))


def test_nothing_loaded_yet(spark, tmp_path):
    assert loading.loaded_rows(spark, str(tmp_path / "none")).count() == 0
    loading.load(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert loading.loaded_table(spark, str(tmp_path / "none"), loading.HISTORY) is None


def test_rows_are_sorted_as_delivered_and_wait_on_disk(spark, tmp_path):
    plans = []

    def shape(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return loading._history_rows(rows)

    files = ["b.csv", "a.csv", None, "b.csv", "a.csv"]
    rows = spark.createDataFrame([row(str(i % 4), file=file) for i, file in enumerate(files)] + [(None,) * 16], SCHEMA)
    loading._add(rows.coalesce(1), str(tmp_path / "history"), shape)
    assert plans[0].startswith(f"Sort [{C.SOURCE_FILE}") and "StorageLevel(disk," in plans[0]
    stored = spark.read.parquet(*(str(f) for f in (tmp_path / "history").glob("load=1/*.parquet")))
    assert stored.count() == 6
    for part in (tmp_path / "history").glob("load=1/*.parquet"):
        found = [r[0] or "" for r in spark.read.parquet(str(part)).select(C.SOURCE_FILE).collect()]
        assert found == sorted(found)
