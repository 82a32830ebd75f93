"""The live landing folder as a stream.

Each poll of the feed lands as one ``;``-separated CSV file with a header.
The stream binds columns by position to the fixed 14-column schema (counts
as int; text that is not a whole number reads as NULL) and never infers.
Every row also carries the name of the file it came in (``file_name``) and
that file's landing time (``landed_at``, its modification time), taken
from the file source's metadata. Files are picked up oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.sources.schema import feed_schema

# Header line of a landing file, in feed order.
LANDING_HEADER = ";".join(C.FEED_COLUMNS)

# CSV reading keeps the usual meaning of empty fields: an unquoted empty
# field is NULL and a quoted one ("") is an empty string. Spark maps both to
# NULL when its null marker is the empty string, so the marker is set to a
# character that never occurs in the feed.
_NULL_MARKER = "\u0000"


def read_landing(
    spark: SparkSession,
    folder: str,
    sep: str = ";",
    max_files_per_trigger: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stream the landing folder: 14 feed columns, then ``file_name`` and ``landed_at``.

    By default each trigger takes every file landed since the previous one.
    ``max_files_per_trigger=1`` makes each landed file its own micro-batch,
    in landing order, for jobs whose output is per file or depends on which
    copy of a row arrives first. ``strict=True`` checks each file's header
    against the schema instead of binding by position.
    """
    reader = (
        spark.readStream.schema(feed_schema())
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("nullValue", _NULL_MARKER)
        .option("enforceSchema", "false" if strict else "true")
        # Spark skips files this much older than the newest one seen; a backfill may bring files of any age.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(folder)
    return rows.select(
        *C.FEED_COLUMNS,
        F.col("_metadata.file_name").alias(C.FILE_NAME),
        F.col("_metadata.file_modification_time").alias(C.LANDED_AT),
    )


def read_landed(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """The same rows as ``read_landing``, read once as a table (for backfills and checks)."""
    rows = (
        spark.read.schema(feed_schema())
        .option("header", "true")
        .option("sep", sep)
        .option("nullValue", _NULL_MARKER)
        .csv(folder)
    )
    return rows.select(
        *C.FEED_COLUMNS,
        F.col("_metadata.file_name").alias(C.FILE_NAME),
        F.col("_metadata.file_modification_time").alias(C.LANDED_AT),
    )
