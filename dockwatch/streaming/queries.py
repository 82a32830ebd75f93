"""Streaming jobs over the live landing folder.

Every job takes the enriched live stream (``live_stream``), writes its
output through ``foreachBatch`` with batch-keyed, replay-safe writes
(``dockwatch.streaming.sinks``) and keeps its progress in its own
checkpoint folder, so a stopped job resumes where it left off without
repeating or losing a file. Triggers default to the feed's cadence (30 s
for alerts and the fan-out, 60 s for the leaderboard and zone statistics);
``available_now=True`` processes what has landed and stops, for backfills.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions import columns as C
from dockwatch.operators import monitoring, snapshots, zones
from dockwatch.operators.ordering import asc, desc, top
from dockwatch.sources.landing import read_landing
from dockwatch.streaming import sinks

ALERT_EVERY = "30 seconds"
RANKING_EVERY = "60 seconds"


def live_stream(
    spark: SparkSession, landing: str, sep: str = ";", strict: bool = False, per_file: bool = False
) -> DataFrame:
    """The landing folder as a stream of enriched rows: ``file_name``, ``landed_at``, then the 23
    enriched columns. The arrival time (``timestamp``) is the landing time of the row's file.

    ``per_file=True`` makes every landed file its own micro-batch, in landing
    order (needed by the fan-out and the deduplication); otherwise a trigger
    takes all files landed since the previous one.
    """
    rows = read_landing(spark, landing, sep=sep, strict=strict, max_files_per_trigger=1 if per_file else None)
    return snapshots.enrich(rows, keep=[C.FILE_NAME, C.LANDED_AT])


def start_batch_job(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    every: str = ALERT_EVERY,
    available_now: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``.

    The extension point for custom outputs: the handler should write with
    ``dockwatch.streaming.sinks.write_batch`` (or another replay-safe write)
    and let errors propagate, so a failed batch is retried, never dropped.
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_alerts(
    stream: DataFrame,
    kind: str,
    output: str,
    checkpoint: str,
    every: str = ALERT_EVERY,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append each new alert row of ``kind`` (empty, full, ebike, out_of_service) as its file lands.

    Stateless: a row is emitted once, in the trigger after its file arrives,
    sorted within the trigger (newest first, or most e-bikes first). The stored
    rows also name their file, where the stream does.
    """
    rows = monitoring.alert_rows(stream, kind, keep=[c for c in stream.columns if c == C.FILE_NAME])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Sorting across tasks reads its input twice; kept alerts spare a second reading of the files.
        batch.persist()
        try:
            sinks.write_batch(monitoring.order_alerts(batch, kind), output, batch_id)
        finally:
            batch.unpersist()

    return start_batch_job(rows, handle, checkpoint, name, every, available_now)


def alerts_table(spark: SparkSession, output: str, kind: str, schema=None) -> DataFrame:
    """Every alert written so far, in trigger order and sorted within each trigger.

    Before the first alert the result is empty, with ``schema`` (the alert
    stream's schema).
    """
    if not sinks.has_batches(spark, output):
        return sinks.empty_result(spark, schema, "alerts")
    rows = sinks.read_collection(spark, output)
    return rows.orderBy(F.col(sinks.BATCH_ID), desc(monitoring.ALERT_ORDER[kind])).select(
        *monitoring.ALERT_COLUMNS[kind]
    )


def start_late_file_alerts(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    threshold_seconds: int = monitoring.LATE_AFTER_SECONDS,
    every: str = ALERT_EVERY,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append one alert for each landed file whose newest event is older than the threshold.

    A file arrives whole within one batch, so no state is needed and later files change no alert.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(monitoring.late_files(batch, threshold_seconds), output, batch_id)

    return start_batch_job(stream.select(C.FILE_NAME, C.LANDED_AT, C.EVENT_TIME), handle, checkpoint, name, every, available_now)


def late_file_alerts_table(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Every late-file alert written so far; none gives an empty table of ``schema``."""
    if not sinks.has_batches(spark, output):
        return sinks.empty_result(spark, schema, "late-file alerts")
    return sinks.read_collection(spark, output).drop(sinks.BATCH_ID)


def start_top_observations(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    k: int = 20,
    every: str = RANKING_EVERY,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the ``k`` installed observations with most bikes among everything seen so far.

    The top k of a union is the top k of the parts' top k, so the only state
    is the previous trigger's ``k`` rows, read back from the output; each
    trigger writes the whole new top ``k`` under its batch id.
    """
    rows = monitoring.top_observation_rows(stream)
    ties, superseded = list(monitoring.TOP_OBSERVATION_TIES), sinks.Superseded()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = top(batch, [C.BIKES], ties, k)
        previous = sinks.latest_batch(spark, output, before=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.drop(sinks.BATCH_ID))
        elif batch.isEmpty():
            return
        superseded.will_write(spark, f"{output}/{sinks.BATCH_ID}={batch_id}")
        sinks.write_batch(top(candidates, [C.BIKES], ties, k), output, batch_id)
        superseded.remove(spark)

    return start_batch_job(rows, handle, checkpoint, name, every, available_now)


def top_observations_table(spark: SparkSession, output: str, k: int = 20, schema=None) -> DataFrame:
    """The current leaderboard: the newest trigger's top ``k``; none gives an empty table of ``schema``."""
    latest = sinks.latest_batch(spark, output)
    if latest is None:
        return sinks.empty_result(spark, schema, "leaderboard")
    ranked = top(latest, [C.BIKES], list(monitoring.TOP_OBSERVATION_TIES), k)
    return ranked.select(*monitoring.TOP_OBSERVATION_COLUMNS)


def start_zone_stats(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    every: str = RANKING_EVERY,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Running per-zone statistics over all installed observations seen so far.

    A streaming aggregation keeps one state row per zone in the state
    store; each trigger writes the complete table, highest mean occupancy
    first, under its batch id.
    """
    stats, superseded = zones.zone_monitor_stats(stream), sinks.Superseded()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.orderBy(desc("avg_occupation_rate"), asc(C.ZONE))
        superseded.will_write(batch.sparkSession, f"{output}/{sinks.BATCH_ID}={batch_id}")
        sinks.write_batch(ordered.coalesce(1), output, batch_id)
        superseded.remove(batch.sparkSession)

    return start_batch_job(stats, handle, checkpoint, name, every, available_now, output_mode="complete")


def zone_stats_table(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """The newest complete zone table.

    Before any installed observation has arrived the table is empty, with
    ``schema`` (the statistics' schema, ``zone_monitor_stats(stream).schema``).
    """
    latest = sinks.latest_batch(spark, output)
    if latest is None:
        return sinks.empty_result(spark, schema, "zone statistics")
    return latest.drop(sinks.BATCH_ID).orderBy(desc("avg_occupation_rate"), asc(C.ZONE))


# Collection names of the three-way sink.
ENRICHED_COLLECTION = "snapshots"
TOP_COLLECTION = "top_stations"
ZONE_COLLECTION = "stats_arrondissement"


def fanout_batch(batch: DataFrame, batch_id: int, root: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch three ways: the enriched rows, and when it is not empty, each
    file's top ten rows and per-zone statistics. The batch is cached for the three writes.

    A store that is not a file format gets appends, with the collection's name as option ``collection``."""

    def write(rows: DataFrame, collection: str) -> None:
        if fmt in sinks.FILE_FORMATS:
            sinks.write_batch(rows, f"{root}/{collection}", batch_id, fmt, options)
        else:
            sinks.append_batch(rows, batch_id, fmt, {**(options or {}), "collection": collection})

    batch.persist()
    try:
        write(batch, ENRICHED_COLLECTION)
        if not batch.isEmpty():
            write(monitoring.file_top_observations(batch, 10), TOP_COLLECTION)
            write(monitoring.file_zone_stats(batch), ZONE_COLLECTION)
    finally:
        batch.unpersist()


def start_fanout(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    every: str = ALERT_EVERY,
    available_now: bool = False,
    name: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> StreamingQuery:
    """The three-way sink: enriched rows, per-file top ten and per-file zone statistics.

    Give it a ``live_stream(..., per_file=True)`` so that each micro-batch is one landed file.
    """
    rows = stream.select(C.FILE_NAME, *C.ENRICHED_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fanout_batch(batch, batch_id, root, fmt, options)

    return start_batch_job(rows, handle, checkpoint, name, every, available_now)


def fanout_collection(spark: SparkSession, root: str, collection: str = ENRICHED_COLLECTION, schema=None) -> DataFrame:
    """One collection of the three-way sink, without its batch id; none gives an empty table of ``schema``."""
    if not sinks.has_batches(spark, f"{root}/{collection}"):
        return sinks.empty_result(spark, schema, collection)
    return sinks.read_collection(spark, f"{root}/{collection}").drop(sinks.BATCH_ID)
