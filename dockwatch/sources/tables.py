"""Readers of the stored tables.

A table folder holds one Parquet dataset per table (``<name>.parquet``): the
historical export ``station_snapshots``, the live feed rows ``live_snapshots``
and the landing-folder listing ``feed_files``. Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

STATION_SNAPSHOTS = "station_snapshots"
LIVE_SNAPSHOTS = "live_snapshots"
FEED_FILES = "feed_files"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a table folder."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))


def station_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The historical export: 14 feed columns as text, plus source_file and landed_at."""
    return read_table(spark, base_dir, STATION_SNAPSHOTS)


def live_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the live landing folder: typed counts, plus file_name and landed_at."""
    return read_table(spark, base_dir, LIVE_SNAPSHOTS)


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed live file: file_name, landed_at, size_bytes, feed."""
    return read_table(spark, base_dir, FEED_FILES)
