"""Micro-batch outputs that survive restarts and replays.

A streaming query that fails after writing part of a batch replays that
batch from its checkpoint. Every output here is therefore written under
the batch's id (``batch_id=<n>``) with dynamic partition overwrite: a
replay replaces the earlier attempt instead of adding a second copy, and
other batches are never touched. Errors propagate, so a batch that cannot
be written fails the query rather than being dropped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.sources import storage

BATCH_ID = "batch_id"

#: Formats whose collections are folders of files, where a replay can replace an earlier attempt.
FILE_FORMATS = ("parquet", "orc", "json", "csv")

#: Complete results kept of a table that is rewritten per batch: the newest, and older ones for a replay and for readers.
KEPT_RESULTS = 3


class Superseded:
    """Removes the complete results of a streaming job that newer ones have replaced.

    Only folders that this run of the job made itself are removed. A replay
    needs the newest result older than its batch; ``KEPT_RESULTS`` leaves that
    one, and gives a reader two further triggers to finish.
    """

    def __init__(self) -> None:
        self._made: dict[str, list[str]] = {}

    def will_write(self, spark: SparkSession, folder: str) -> None:
        """Note ``<table>/<key>=<id>`` before it is written; a folder that exists already is not this run's."""
        made = self._made.setdefault(posixpath.dirname(folder), [])
        if folder not in made and not storage.exists(spark, folder):
            made.append(folder)

    def remove(self, spark: SparkSession) -> None:
        for made in self._made.values():
            while len(made) > KEPT_RESULTS:
                storage.remove_tree(spark, made.pop(0))


def empty_result(spark: SparkSession, schema, what: str) -> DataFrame:
    """The result of a job that has written nothing yet: no rows of ``schema``."""
    if schema is None:
        raise ValueError(f"no {what} written yet; give a schema to get an empty table")
    return spark.createDataFrame([], schema)


def append_batch(df: DataFrame, batch_id: int, fmt: str, options: dict | None = None) -> None:
    """Append one micro-batch to a store through its connector, for example a document collection.

    The connector gets the batch's id as an option too. ``sources.documents`` uses
    it to count a replayed batch once. With a connector that only appends, such a
    batch arrives twice; its rows carry the same ``batch_id``, by which the store
    or its readers drop the second copy.
    """
    rows = df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    rows.write.mode("append").format(fmt).options(**{BATCH_ID: str(batch_id), **(options or {})}).save()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch's rows to the files at ``path``, replacing any earlier attempt.

    ``fmt`` is one of ``FILE_FORMATS``; other stores take ``append_batch``.
    """
    if fmt not in FILE_FORMATS:
        raise ValueError(f"{fmt} is not a file format; use append_batch")
    writer = (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .format(fmt)
    )
    if options:
        writer = writer.options(**options)
    writer.save(path)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All batches of a collection, with their ``batch_id``."""
    return spark.read.format(fmt).load(path)


def has_batches(spark: SparkSession, path: str) -> bool:
    """True when the collection at ``path`` holds at least one written batch."""
    return bool(batch_ids(spark, path))


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches written to a collection, ascending (a folder listing, no data read)."""
    prefix = f"{BATCH_ID}="
    return sorted(int(d[len(prefix):]) for d in storage.list_dirs(spark, path, prefix))


def latest_batch(spark: SparkSession, path: str, before: int | None = None, fmt: str = "parquet") -> DataFrame | None:
    """Rows of the newest batch of a snapshot collection (optionally older than ``before``).

    Snapshot collections hold a complete small result per batch; the newest
    one is the current result. Only that batch's folder is read, so the cost
    does not grow with the number of batches kept. Returns None when there
    is none yet.
    """
    ids = [b for b in batch_ids(spark, path) if before is None or b < before]
    if not ids:
        return None
    rows = spark.read.format(fmt).load(f"{path}/{BATCH_ID}={ids[-1]}")
    return rows.withColumn(BATCH_ID, F.lit(ids[-1]).cast("long"))
