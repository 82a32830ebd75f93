"""CSV sources and sinks of the batch jobs.

The historical export is a ``;``-separated CSV with a header whose values
are all read as text; the jobs read counts and flags themselves
(``dockwatch.operators.snapshots``). Reports are written as one
comma-separated file with a header, replacing earlier output.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from dockwatch.sources import storage

# Text of the CSV files: UTF-8, values quoted when needed, spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}

# Reads such a file back as it was: values may hold line breaks, and only a value
# without quotes can be null (a quoted empty one is empty text).
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def read_snapshots(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Scan the snapshot export: header names, every value as text (no inference)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False, encoding="UTF-8")


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` to folder ``path`` as one comma-separated file with a header, replacing it.

    Reports are small (a limit or one row per zone), so one task writes the
    single file; the row order of ``df`` is kept.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def report_stamp(at: dt.datetime) -> str:
    """Run time as it appears in export file names: ``yyyyMMdd_HHmmss``."""
    return at.strftime("%Y%m%d_%H%M%S")


def export_report(spark: SparkSession, df: DataFrame, folder: str, prefix: str, at: dt.datetime) -> str:
    """Write ``df`` as ``<folder>/<prefix><yyyyMMdd_HHmmss>.csv`` with a header; return its path.

    The single part file is written to a staging folder of this run, then
    renamed into place.
    """
    target = posixpath.join(folder, f"{prefix}{report_stamp(at)}.csv")
    staging = posixpath.join(folder, f"_staging-{uuid.uuid4().hex}")
    write_report(df, staging)
    parts = storage.list_files(spark, staging, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    storage.move(spark, posixpath.join(staging, parts[0]), target)
    storage.remove_tree(spark, staging)
    return target
