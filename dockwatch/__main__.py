"""Command line: run the batch job, the zone export, the load job or the live monitor.

    spark-submit --py-files dockwatch.zip dockwatch/__main__.py batch-reports --csv /exports/snapshots.csv --output /reports/today
    python -m dockwatch batch-reports --tables /data/bikeshare --output /reports/today
    python -m dockwatch zone-export --tables /data/bikeshare --output /exports
    python -m dockwatch live-monitor --landing /landing/station_status --root /shared/live
    python -m dockwatch live-console --landing /landing/station_status
    python -m dockwatch load --tables /data/bikeshare --root /shared/history

The session comes from the environment (``spark-submit`` settings or a
local default); nothing here changes its configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from dockwatch.operators import snapshots
from dockwatch.plans import exports, loading
from dockwatch.sources import files, tables
from dockwatch.streaming import monitor


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockwatch", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    batch = commands.add_parser("batch-reports", help="write the three batch reports as single-file CSV folders")
    source = batch.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="snapshot export as ';'-separated CSV with a header")
    source.add_argument("--tables", help="table folder holding station_snapshots.parquet")
    batch.add_argument("--sep", default=";", help="CSV separator (default ';')")
    batch.add_argument("--output", required=True, help="folder receiving the three report folders")

    export = commands.add_parser("zone-export", help="write the zone table as one CSV stamped with the run time")
    export.add_argument("--tables", required=True, help="table folder holding station_snapshots.parquet")
    export.add_argument("--output", required=True, help="folder receiving the CSV file")

    live = commands.add_parser("live-monitor", help="run the live alerts, leaderboard, zone statistics and sink")
    live.add_argument("--landing", required=True, help="landing folder of ';'-separated CSV polls")
    live.add_argument("--root", required=True, help="shared folder for outputs and checkpoints")
    live.add_argument("--available-now", action="store_true", help="process what has landed, then stop")

    console = commands.add_parser("live-console", help="print live alerts and zone statistics until stopped")
    console.add_argument("--landing", required=True, help="landing folder of ';'-separated CSV polls")

    load = commands.add_parser("load", help="add deliveries of the export to the history and quarantine tables")
    load.add_argument("--tables", required=True, help="table folder holding station_snapshots.parquet")
    load.add_argument("--root", required=True, help="shared folder of the two tables")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dockwatch-{args.command}").getOrCreate()
    if args.command == "batch-reports":
        raw = files.read_snapshots(spark, args.csv, args.sep) if args.csv else tables.station_snapshots(spark, args.tables)
        exports.run_batch_reports(spark, raw, args.output, show=True).show(truncate=False)
    elif args.command == "zone-export":
        path, _ = exports.export_zone_table(
            spark,
            snapshots.enrich(tables.station_snapshots(spark, args.tables)),
            args.output,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        )
        print(path)
    elif args.command == "live-monitor":
        monitor.await_all(monitor.start_live_monitor(spark, args.landing, args.root, available_now=args.available_now))
    elif args.command == "live-console":
        monitor.await_all(monitor.start_live_console(spark, args.landing))
    elif args.command == "load":
        loading.load(tables.station_snapshots(spark, args.tables), args.root)


if __name__ == "__main__":
    main()
