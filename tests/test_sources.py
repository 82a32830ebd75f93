"""Sources and sinks: report files, the stamped export, SQL views and the landing reader."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.operators import snapshots, zones
from dockwatch.plans import exports
from dockwatch.sources import files, storage, views
from dockwatch.sources.landing import LANDING_HEADER, read_landed
from test_edge_rows import EDGE_CSV


def edge_rows(spark, tmp_path):
    path = tmp_path / "snapshots.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    return files.read_snapshots(spark, str(path))


def test_write_report_is_one_file_with_header_and_replaces(spark, tmp_path):
    raw = edge_rows(spark, tmp_path)
    out = str(tmp_path / "report")
    report = zones.zone_report(snapshots.enrich(raw, arrival=None))
    files.write_report(report, out)
    files.write_report(report, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = (tmp_path / "report" / parts[0]).read_text(encoding="utf-8").splitlines()
    assert lines[0] == "nom_arrondissement_communes,nb_stations,capacite_totale,moy_velos_disponibles,total_velos_disponibles"
    assert len(lines) == 4


def test_export_report_name_and_round_trip(spark, tmp_path):
    raw = edge_rows(spark, tmp_path)
    at = dt.datetime(2025, 3, 30, 14, 5, 9)
    path, table = exports.export_zone_table(spark, snapshots.enrich(raw, arrival=None), str(tmp_path / "exports"), at)
    assert path.endswith("/stats_arrondissements_20250330_140509.csv")
    back = spark.read.csv(path, header=True, schema=table.schema)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    # Hidden checksum sidecars come from the local file system, not from the export.
    visible = [f for f in os.listdir(tmp_path / "exports") if not f.startswith(".")]
    assert visible == ["stats_arrondissements_20250330_140509.csv"]


def test_batch_job_writes_three_reports(spark, tmp_path):
    raw = edge_rows(spark, tmp_path)
    result = {r["report"]: (r["n_rows"], r["input_rows"]) for r in exports.run_batch_reports(spark, raw, str(tmp_path / "out")).collect()}
    assert result == {"top_stations": (6, 9), "stats_arrondissement": (3, 9), "taux_disponibilite": (2, 9)}


def test_query_snapshots_through_sql(spark, tmp_path):
    obs = snapshots.enrich(edge_rows(spark, tmp_path), arrival=None)
    got = views.query_snapshots(obs, "SELECT count(*) AS n FROM snapshots WHERE is_installed_bool").first()["n"]
    assert got == 7


def test_landing_reader_keeps_empty_text_apart_from_null(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up row: a quoted empty name, an empty (null) zone and a count with a decimal part.
    row = '00009;"";OUI;12.5;3;4;2;2;OUI;OUI;2025-03-01T08:05:00Z;48.8,2.3;;90001'
    (folder / "poll.csv").write_text(LANDING_HEADER + "\n" + row + "\n", encoding="utf-8")
    got = read_landed(spark, str(folder)).first()
    assert got[C.NAME] == "" and got[C.ZONE] is None
    assert got[C.CAPACITY] is None and got[C.BIKES] == 4
    assert got[C.FILE_NAME] == "poll.csv"


def test_shared_root_comes_from_the_session(spark):
    root = storage.shared_root(spark)
    assert root and storage.new_run_dir(spark, "job").startswith(root)


def test_dedup_snapshots_collapses_copies(spark):
    rows = [("1", "a", "f1", 10), ("1", "a", "f1", 5), ("1", "a", "f2", 7)]
    df = spark.createDataFrame(rows, "stationcode string, name string, source_file string, t long").select(
        C.STATIONCODE, C.NAME,
        *[F.lit(None).cast("string").alias(c) for c in C.FEED_COLUMNS if c not in (C.STATIONCODE, C.NAME)],
        C.SOURCE_FILE, F.timestamp_seconds("t").alias(C.LANDED_AT),
    )
    out = {r[C.SOURCE_FILE]: r[C.LANDED_AT] for r in snapshots.dedup_snapshots(df).collect()}
    assert len(out) == 2
    assert out["f1"] < out["f2"]


def test_written_report_reads_back_exactly(spark, tmp_path):
    """Empty, null, quoted, comma and line-break values survive, in Spark and in a standard CSV reader."""
    import csv

    values = ["", None, 'a "quoted", value', "two\nlines", " spaced ", "plain"]
    path = str(tmp_path / "report")
    files.write_report(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, zone string"), path)
    back = spark.read.options(**files.CSV_READ_OPTIONS).csv(path, schema="id int, zone string")
    assert [r.zone for r in back.orderBy("id").collect()] == values
    (part,) = (tmp_path / "report").glob("*.csv")
    with part.open(newline="") as lines:
        assert [row[1] for row in csv.reader(lines)][1:] == [v or "" for v in values]


def test_data_sets_are_published_together(spark, tmp_path):
    """A run that fails halfway leaves the former version in place."""
    root, one = str(tmp_path / "published"), spark.range(1)
    assert exports.published(spark, root) is None
    exports.publish(spark, {"a": one, "b": one}, root)
    first = exports.published(spark, root)
    with pytest.raises(Exception, match="broken"):
        exports.publish(spark, {"a": spark.range(2), "b": one.select(F.raise_error(F.lit("broken")))}, root)
    assert exports.published(spark, root) == first and spark.read.parquet(f"{first}/a").count() == 1
    exports.publish(spark, {"a": spark.range(3), "b": one}, root)
    assert spark.read.parquet(f"{exports.published(spark, root)}/a").count() == 3
