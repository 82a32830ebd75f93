"""The command line runs the batch job, the zone export and the load job on a table folder."""

from __future__ import annotations

import os

from dockwatch.__main__ import main
from dockwatch.sources import tables


def test_batch_reports_command(spark, sf0001, tmp_path, capsys):
    main(["batch-reports", "--tables", sf0001, "--output", str(tmp_path / "reports")])
    assert sorted(os.listdir(tmp_path / "reports")) == ["stats_arrondissement", "taux_disponibilite", "top_stations"]
    printed = capsys.readouterr().out
    rows = tables.station_snapshots(spark, sf0001).count()
    assert f"Input rows: {rows}" in printed and " |-- stationcode: string" in printed
    assert all(column in printed for column in ("moy_velos", "capacite_totale", "taux_moyen_dispo"))


def test_load_command(spark, sf0001, tmp_path):
    main(["load", "--tables", sf0001, "--root", str(tmp_path)])
    assert sorted(os.listdir(tmp_path)) == ["history", "quarantine"]


def test_zone_export_command(spark, sf0001, tmp_path):
    main(["zone-export", "--tables", sf0001, "--output", str(tmp_path / "exports")])
    names = [f for f in os.listdir(tmp_path / "exports") if not f.startswith(".")]
    assert len(names) == 1 and names[0].startswith("stats_arrondissements_") and names[0].endswith(".csv")
