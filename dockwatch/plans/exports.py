"""Jobs that write files: the batch reports, the zone export and the cleaned export.

Each job writes under a folder it is given, or, when none is given, under a
fresh folder of this run in the session's shared checkpoint folder
(``dockwatch.sources.storage``). Each returns a small DataFrame describing
what it wrote.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.timeparts import utc_date
from dockwatch.operators import rollups, seasonal, snapshots, stations, temporal, zones
from dockwatch.operators.history import bike_observations
from dockwatch.operators.ordering import asc
from dockwatch.plans.reports import FORECAST_FROM
from dockwatch.sources import files, storage, tables, views

# Folder names of the three batch reports.
TOP_STATIONS_REPORT = "top_stations"
ZONE_REPORT = "stats_arrondissement"
AVAILABILITY_REPORT = "taux_disponibilite"

# File name prefix of the dashboard's zone export.
ZONE_EXPORT_PREFIX = "stats_arrondissements_"


def _reports(totals: DataFrame, runs: Sequence[str] = ()) -> dict[str, DataFrame]:
    return {
        TOP_STATIONS_REPORT: rollups.top_stations(totals, runs),
        ZONE_REPORT: rollups.zone_report(totals, runs),
        AVAILABILITY_REPORT: rollups.top_availability(totals, runs),
    }


def run_batch_reports(spark: SparkSession, raw: DataFrame, output_dir: str, show: bool = False) -> DataFrame:
    """The batch job: count the input rows, then write the three reports.

    ``raw`` holds the export with every value as text. One pass over it leaves
    a small table of totals (``operators.rollups``), from which the count and the
    reports follow. Each report replaces its folder, so a rerun gives the same
    files. ``show`` also prints the input's size and schema and the reports.
    Returns (report, n_rows, input_rows), counted from the written files.
    """
    totals = rollups.report_totals(snapshots.typed_counts(raw)).persist()
    try:
        input_rows = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        reports = _reports(totals)
        for name, df in reports.items():
            files.write_report(df, posixpath.join(output_dir, name))
        if show:
            views.show_run(raw, input_rows, reports)
    finally:
        totals.unpersist()
    # One read of the three written files, counted per report folder.
    folders = [posixpath.join(output_dir, name) for name in reports]
    back = spark.read.options(**files.CSV_READ_OPTIONS).csv(folders).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("report")
    )
    counted = back.groupBy("report").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(name,) for name in reports], "report string")
    written = names.join(counted, "report", "left").select(
        "report", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )
    return written.withColumn("input_rows", F.lit(input_rows).cast("long"))


def batch_reports(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job on the stored export."""
    out = output_dir or storage.new_run_dir(spark, "batch_reports")
    return run_batch_reports(spark, tables.station_snapshots(spark, base_dir), out)


RUN_DATE = "run_date"

#: A document of the results collection: its run and report, then the columns of all three reports.
RESULT_SCHEMA = (
    f"report string, {C.NAME} string, {C.ZONE} string, moy_velos double, max_velos int, capacite_moyenne double, nb_stations long, "
    f"capacite_totale long, moy_velos_disponibles double, total_velos_disponibles long, taux_moyen_dispo double, nb_mesures long, {RUN_DATE} date"
)


def run_batch_results(raw: DataFrame, collection: str, date: dt.date | None = None) -> None:
    """Run the batch job for each day of deliveries and keep its reports as documents of one collection.

    A run takes the rows that landed on its UTC date; ``date`` runs that day only.
    Its documents replace those of an earlier run of the same date and no others,
    so days can run in any order and again. Prints each run's input and reports.
    """
    if date is not None:
        start = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        raw = raw.where((F.col(C.LANDED_AT) >= start) & (F.col(C.LANDED_AT) < start + dt.timedelta(days=1)))
    dated = snapshots.typed_counts(raw).withColumn(RUN_DATE, utc_date(F.col(C.LANDED_AT)))
    totals = rollups.report_totals(dated, [RUN_DATE]).persist()
    try:
        reports = _reports(totals, [RUN_DATE])
        documents = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), (df.withColumn("report", F.lit(name)) for name, df in reports.items())
        )
        # Each report's own measure, so that its documents stand in its order.
        leading = F.coalesce("total_velos_disponibles", "taux_moyen_dispo", "moy_velos").desc_nulls_last()
        ordered = documents.repartition(RUN_DATE).sortWithinPartitions(RUN_DATE, "report", leading, asc(C.NAME), asc(C.ZONE))
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN_DATE).parquet(collection)
        stored = raw.sparkSession.read.schema(RESULT_SCHEMA).parquet(collection)
        for run, input_rows in sorted(map(tuple, totals.groupBy(RUN_DATE).agg(F.sum("n")).collect())):
            mine = stored.where(F.col(RUN_DATE) == run)
            print(f"Run of {run}")
            shown = {name: mine.where(F.col("report") == name).select(*(c for c in df.columns if c != RUN_DATE)) for name, df in reports.items()}
            views.show_run(raw, input_rows, shown)
    finally:
        totals.unpersist()


def batch_results(spark: SparkSession, base_dir: str, collection: str | None = None) -> DataFrame:
    """Run the batch job for every day of deliveries of the stored export and return the whole collection."""
    path = collection or posixpath.join(storage.new_run_dir(spark, "batch_results"), "results")
    run_batch_results(tables.station_snapshots(spark, base_dir), path)
    documents = spark.read.schema(RESULT_SCHEMA).parquet(path)
    return documents.select(RUN_DATE, *(c for c in documents.columns if c != RUN_DATE))


def export_zone_table(spark: SparkSession, obs: DataFrame, folder: str, at: dt.datetime) -> tuple[str, DataFrame]:
    """Write the dashboard's zone table (without the score) as one stamped CSV file.

    Returns the file's path and the zone table.
    """
    table = zones.zone_overview(zones.zone_stats(obs)).drop("score_performance")
    path = files.export_report(spark, table, folder, ZONE_EXPORT_PREFIX, at)
    return path, table


def zone_report_export(spark: SparkSession, base_dir: str, folder: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Export the zone table stamped with the run time and return the rows read back from the file."""
    out = folder or storage.new_run_dir(spark, "zone_report_export")
    stamp = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    obs = snapshots.enrich(tables.station_snapshots(spark, base_dir))
    path, table = export_zone_table(spark, obs, out, stamp)
    return spark.read.options(**files.CSV_READ_OPTIONS).csv(path, schema=table.schema)


def write_dedup_snapshots(raw: DataFrame, path: str) -> None:
    """Write the export without repeated rows as a Parquet table at ``path``."""
    snapshots.dedup_snapshots(raw).write.mode("overwrite").parquet(path)


def dedup_snapshots(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Deduplicate the export into a table and return that table."""
    out = path or posixpath.join(storage.new_run_dir(spark, "dedup_snapshots"), "station_snapshots_dedup")
    write_dedup_snapshots(tables.station_snapshots(spark, base_dir), out)
    return spark.read.parquet(out)


def write_station_groups(obs: DataFrame, folder: str, cut: dt.datetime, groups: int = 6) -> None:
    """Group stations by their daily rhythm before ``cut``; write the stations and each group's mean deviation by hour."""
    spark, before = obs.sparkSession, F.col(C.EVENT_TIME) < cut
    seasonal.station_rhythm(bike_observations(obs).where(before)).write.mode("overwrite").parquet(f"{folder}/rhythm")
    found, profiles = seasonal.profile_groups(spark.read.parquet(f"{folder}/rhythm"), groups)
    found.write.mode("overwrite").parquet(f"{folder}/stations")
    rows = [(group, hour, mean) for group, profile in profiles.items() for hour, mean in enumerate(profile)]
    spark.createDataFrame(rows, "group_id int, heure int, deviation double").coalesce(1).write.mode("overwrite").parquet(f"{folder}/profiles")


def station_profile_groups(spark: SparkSession, base_dir: str, folder: str | None = None, cut: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Write the station groups of the stored export and return each station's group."""
    out = folder or storage.new_run_dir(spark, "station_profile_groups")
    write_station_groups(snapshots.enrich(tables.station_snapshots(spark, base_dir)), out, cut)
    return spark.read.parquet(f"{out}/stations")


def write_zone_days(obs: DataFrame, path: str, landed_from: dt.datetime | None = None) -> None:
    """Write one summary for each day and zone of the enriched ``obs`` under ``path``.

    With ``landed_from``, only the days of rows that landed since then are summed
    up anew, from all their rows; the summaries of other days stay as they are.
    """
    if landed_from is not None:
        news = obs.where(F.col(C.ARRIVAL) >= landed_from).select(utc_date(F.col(C.EVENT_TIME)).alias("day")).distinct()
        days = [row.day for row in news.collect() if row.day]  # dates only
        obs = obs.where(utc_date(F.col(C.EVENT_TIME)).isin(days)) if days else obs.limit(0)
    summaries = zones.zone_day_summaries(obs).repartition("day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


ZONE_DAY_SCHEMA = f"{C.ZONE} string, n_rows long, names binary, day date"


def zone_stations_between(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 3, 17), end: dt.date = dt.date(2025, 3, 30), path: str | None = None
) -> DataFrame:
    """Summarise the stored export by zone and day, then count each zone's stations in a range of days from that."""
    out = path or posixpath.join(storage.new_run_dir(spark, "zone_stations_between"), "zone_days")
    write_zone_days(snapshots.enrich(tables.station_snapshots(spark, base_dir)), out)
    return zones.stations_between(spark.read.schema(ZONE_DAY_SCHEMA).parquet(out), start, end)


#: Written last, so that a version of the dashboard's data sets shows up whole or not at all.
PUBLISHED = "_PUBLISHED"

DASHBOARD_COLUMNS = (
    f"{C.NAME} string, {C.ZONE} string, arrondissement string, datetime timestamp_ntz, heure int, moy_velos double, max_velos int, "
    "capacite_moyenne double, mechanical double, ebike double, nb_stations long, capacite_totale long, moy_velos_disponibles double, "
    "total_velos_disponibles long, taux_occupation double, taux_moyen_dispo double, nb_mesures long, total_velos long, "
    "total_stations_actives long, taux_occupation_moyen double, moy_stations_pleines double"
)


def dashboard_datasets(obs: DataFrame) -> dict[str, DataFrame]:
    """The data sets behind the dashboard's pages, without limits: the pages filter and cut by themselves."""
    return {
        TOP_STATIONS_REPORT: stations.station_stats(obs).drop("ratio_ebike"),
        ZONE_REPORT: zones.zone_overview(zones.zone_stats(obs)).drop("score_performance"),
        AVAILABILITY_REPORT: stations.station_zone_rates(obs).withColumnRenamed(C.ZONE, "arrondissement"),
        "temporal_data": temporal.hourly_series(obs, by_zone=True).drop("stations_pleines"),
        "hourly_performance": temporal.hour_of_day_profile(temporal.hourly_series(obs)),
    }


def publish(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> None:
    """Write ``datasets`` as the next version under ``root`` and publish it once all are written.

    Until then, and after a failed run, readers find the former version. A run
    removes none of the earlier ones, which readers may still have open.
    """
    version = 1 + max((int(d.removeprefix("version=")) for d in storage.list_dirs(spark, root, "version=")), default=0)
    for name, df in datasets.items():
        df.write.parquet(f"{root}/version={version}/{name}")
    storage.mark(spark, f"{root}/version={version}/{PUBLISHED}")


def published(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest version under ``root`` that is complete; None before the first."""
    versions = sorted(storage.list_dirs(spark, root, "version="), key=lambda d: int(d.removeprefix("version=")), reverse=True)
    return next((f"{root}/{v}" for v in versions if storage.exists(spark, f"{root}/{v}/{PUBLISHED}")), None)


def dashboard_data(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the dashboard's data sets from the stored export; return the rows of all, with their ``dataset``."""
    out = root or storage.new_run_dir(spark, "dashboard_data")
    datasets = dashboard_datasets(snapshots.enrich(tables.station_snapshots(spark, base_dir)))
    publish(spark, datasets, out)
    folder = published(spark, out)
    none = spark.createDataFrame([], f"dataset string, {DASHBOARD_COLUMNS}")
    stored = (spark.read.schema(df.schema).parquet(f"{folder}/{name}").withColumn("dataset", F.lit(name)) for name, df in datasets.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored, none)
