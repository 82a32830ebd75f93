"""The load job: deliveries of the export into a typed history table and a quarantine.

Rows equal in the 14 feed columns and ``source_file`` are one row, whenever
they were delivered. A load compares its rows with the stored rows of the same
export files only, which Parquet's statistics find, and adds those that are new
as one folder of the table (``load=N``). A folder counts once it is complete, so a
load can be repeated at any time, also after it stopped between the two tables or
within one. Where nothing is new, nothing is written.

Deliveries can come in any order. A row that arrives again with an earlier landing
time is added once more, marked as a correction; readers then take the earliest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.operators import snapshots
from dockwatch.sources import storage, tables

HISTORY, QUARANTINE = "history", "quarantine"
PROBLEMS = "problems"
CORRECTION = "is_correction"

#: The history's struct with the count texts as they were delivered.
GIVEN = "as_given"

_DELIVERED = (*C.FEED_COLUMNS, C.SOURCE_FILE)


def _history_rows(rows: DataFrame) -> DataFrame:
    given = rows.withColumn(GIVEN, F.struct(*C.COUNT_COLUMNS))
    return snapshots.enrich(given, keep=[C.SOURCE_FILE, C.LANDED_AT, GIVEN, CORRECTION])


def _quarantine_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PROBLEMS, snapshots.unreadable_values())


def _as_delivered(table: DataFrame) -> DataFrame:
    """Stored rows with the values that the export gave."""
    return table.withColumns({c: F.col(f"{GIVEN}.{c}") for c in C.COUNT_COLUMNS}) if GIVEN in table.columns else table


def _complete_loads(spark: SparkSession, table: str) -> list[int]:
    loads = [int(d.removeprefix("load=")) for d in storage.list_dirs(spark, table, "load=")]
    return sorted(n for n in loads if storage.exists(spark, f"{table}/load={n}/_SUCCESS"))


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    loads = _complete_loads(spark, table)
    return spark.read.parquet(*(f"{table}/load={n}" for n in loads)) if loads else None


def _add(rows: DataFrame, table: str, shape: Callable[[DataFrame], DataFrame]) -> None:
    """Store those of ``rows`` that ``table`` lacks, or has with a later landing time only."""
    spark = rows.sparkSession
    stored = _stored(spark, table)
    known = rows.select(*_DELIVERED, C.LANDED_AT, F.lit(None).cast("timestamp").alias("stored_at"))
    if stored is not None:
        names = [r[0] for r in rows.select(C.SOURCE_FILE).distinct().collect()]  # the export files of one load
        same_files = _as_delivered(stored.where(F.col(C.SOURCE_FILE).isin(names)))
        known = known.unionByName(same_files.select(*_DELIVERED, C.LANDED_AT, F.col(C.LANDED_AT).alias("stored_at")))
    merged = known.groupBy(*_DELIVERED).agg(F.min(C.LANDED_AT).alias(C.LANDED_AT), F.min("stored_at").alias("stored_at"))
    news = merged.where(F.col("stored_at").isNull() | (F.col(C.LANDED_AT) < F.col("stored_at")))
    # On disk, these rows leave the tasks' memory to the sort below; it sorts them before ``shape`` widens them.
    news = news.withColumn(CORRECTION, F.col("stored_at").isNotNull()).drop("stored_at").persist(StorageLevel.DISK_ONLY)
    try:
        if not news.isEmpty():
            # Above every folder there is, complete or not.
            number = 1 + max((int(d.removeprefix("load=")) for d in storage.list_dirs(spark, table, "load=")), default=0)
            shape(news.sortWithinPartitions(C.SOURCE_FILE)).write.parquet(f"{table}/load={number}")
    finally:
        news.unpersist()


def load(raw: DataFrame, root: str) -> None:
    """Load export rows into the tables under ``root``; rows already there change nothing.

    A row goes to the history, typed and enriched, if its counts and event time
    can be read. Any other goes to the quarantine, values unchanged, with the
    names of the columns that can't. One load at a time.
    """
    problems = F.size(snapshots.unreadable_values())
    _add(raw.where(problems == 0), f"{root}/{HISTORY}", _history_rows)
    _add(raw.where(problems > 0), f"{root}/{QUARANTINE}", _quarantine_rows)


def loaded_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The ``history`` or ``quarantine`` table under ``root``; None before its first row.

    Only export files with corrections need grouping; there are none while
    deliveries are loaded in order.
    """
    rows = _stored(spark, f"{root}/{table}")
    if rows is None:
        return None
    corrected = [r[0] for r in rows.where(CORRECTION).select(C.SOURCE_FILE).distinct().collect()]
    columns = [c for c in rows.columns if c != CORRECTION]
    if not corrected:
        return rows.select(*columns)
    touched = F.col(C.SOURCE_FILE).isin(corrected)
    values = F.struct(*columns)
    same = _as_delivered(rows.where(touched).withColumn("row", values)).groupBy(*_DELIVERED)
    return rows.where(~touched).select(*columns).unionByName(same.agg(F.min_by("row", C.LANDED_AT).alias("row")).select("row.*"))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both tables as it was delivered, with its earliest landing time and its problems."""
    columns = [*_DELIVERED, C.LANDED_AT, PROBLEMS]
    texts = ", ".join(f"{c} string" for c in _DELIVERED)
    found = spark.createDataFrame([], f"{texts}, {C.LANDED_AT} timestamp, {PROBLEMS} array<string>")
    for name in (HISTORY, QUARANTINE):
        table = loaded_table(spark, root, name)
        if table is not None:
            rows = _as_delivered(table)
            rows = rows if PROBLEMS in rows.columns else rows.withColumn(PROBLEMS, F.array().cast("array<string>"))
            found = found.unionByName(rows.select(*columns))
    return found


def load_snapshots(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored export and return the rows of both tables."""
    out = root or storage.new_run_dir(spark, "load_snapshots")
    load(tables.station_snapshots(spark, base_dir), out)
    return loaded_rows(spark, out)
