"""Streaming jobs on small landing folders built by the tests.

The nine made-up edge rows are split into three landing files of three rows,
plus a header-only file, with increasing modification times. Each job runs
with ``available_now`` and its final output is compared with the batch
operator over the same rows. Further tests cover a restart from the
checkpoint, a replayed batch, a failing sink, a late file and a file
delivered twice.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.operators import monitoring, snapshots, zones
from dockwatch.sources import documents
from dockwatch.sources.landing import LANDING_HEADER, read_landed, read_landing
from dockwatch.streaming import queries, sinks
from test_edge_rows import EDGE_CSV

EDGE_LINES = EDGE_CSV.strip().splitlines()[1:]
FIRST_LANDING = 1_741_000_000


def land(folder, name: str, lines: list[str], landed: int) -> None:
    """Write one landing file with a header and set its landing time (seconds)."""
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(LANDING_HEADER + "\n" + "".join(line + "\n" for line in lines))
    os.utime(path, (landed, landed))


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for i in range(3):
        land(folder, f"poll_{i}.csv", EDGE_LINES[3 * i: 3 * i + 3], FIRST_LANDING + 600 * i)
    land(folder, "poll_3.csv", [], FIRST_LANDING + 1800)
    return str(folder)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landed_rows(spark, folder):
    return snapshots.enrich(read_landed(spark, folder), keep=[C.FILE_NAME, C.LANDED_AT])


@pytest.mark.parametrize("kind", monitoring.ALERT_KINDS)
def test_alerts_equal_batch(spark, landing, tmp_path, kind):
    stream = queries.live_stream(spark, landing)
    q = queries.start_alerts(stream, kind, str(tmp_path / "out"), str(tmp_path / "cp"), available_now=True)
    q.awaitTermination()
    got = queries.alerts_table(spark, str(tmp_path / "out"), kind, monitoring.alert_rows(stream, kind).schema)
    want = monitoring.alert_rows(landed_rows(spark, landing), kind)
    assert same_rows(got, want)


def test_alerts_read_each_landed_row_once(spark, landing, tmp_path):
    """Sorting across tasks must not read the files a second time."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    # Marked as not deterministic, the count stays before the choice of alerts.
    stream = queries.live_stream(spark, landing).where(counted.asNondeterministic()(C.FILE_NAME))
    queries.start_alerts(stream, "out_of_service", str(tmp_path / "out"), str(tmp_path / "cp"), available_now=True).awaitTermination()
    assert sinks.has_batches(spark, str(tmp_path / "out")) and read.value == landed_rows(spark, landing).count()


def test_restart_resumes_without_repeating(spark, landing, tmp_path):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    q = queries.start_alerts(queries.live_stream(spark, landing), "out_of_service", out, cp, available_now=True)
    q.awaitTermination()
    first = sinks.read_collection(spark, out).count()
    land(landing, "poll_4.csv", EDGE_LINES[3:6], FIRST_LANDING + 2400)
    q = queries.start_alerts(queries.live_stream(spark, landing), "out_of_service", out, cp, available_now=True)
    q.awaitTermination()
    got = queries.alerts_table(spark, out, "out_of_service")
    want = monitoring.alert_rows(landed_rows(spark, landing), "out_of_service")
    assert got.count() > first
    assert same_rows(got, want)


def test_replayed_batch_is_written_once(spark, tmp_path):
    out = str(tmp_path / "collection")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sinks.write_batch(rows, out, 0)
    sinks.write_batch(rows, out, 1)
    sinks.write_batch(rows, out, 1)
    assert sinks.read_collection(spark, out).count() == 4


def test_failing_sink_fails_the_query(spark, landing, tmp_path):
    def broken(batch, batch_id):
        raise RuntimeError("sink unavailable")

    q = queries.start_batch_job(
        queries.live_stream(spark, landing), broken, str(tmp_path / "cp"), None, "30 seconds", True
    )
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()


def test_leaderboard_equals_batch_top(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    q = queries.start_top_observations(
        queries.live_stream(spark, landing, per_file=True), out, str(tmp_path / "cp"), k=4, available_now=True
    )
    q.awaitTermination()
    got = [tuple(r) for r in queries.top_observations_table(spark, out, k=4).collect()]
    want = [tuple(r) for r in monitoring.top_observations(landed_rows(spark, landing), k=4).collect()]
    assert got == want
    per_batch = sinks.read_collection(spark, out).groupBy(sinks.BATCH_ID).count().collect()
    assert all(r["count"] <= 4 for r in per_batch)


def test_zone_stats_equal_batch(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    q = queries.start_zone_stats(queries.live_stream(spark, landing, per_file=True), out, str(tmp_path / "cp"), available_now=True)
    q.awaitTermination()
    assert same_rows(queries.zone_stats_table(spark, out), zones.live_zone_stats(landed_rows(spark, landing)))


def test_fanout_skips_side_outputs_for_empty_files(spark, landing, tmp_path):
    root = str(tmp_path / "out")
    q = queries.start_fanout(queries.live_stream(spark, landing, per_file=True), root, str(tmp_path / "cp"), available_now=True)
    q.awaitTermination()
    enriched = sinks.read_collection(spark, f"{root}/{queries.ENRICHED_COLLECTION}")
    tops = sinks.read_collection(spark, f"{root}/{queries.TOP_COLLECTION}")
    assert enriched.count() == 9
    assert enriched.select(sinks.BATCH_ID).distinct().count() == 3
    assert tops.select(sinks.BATCH_ID).distinct().count() == 3
    assert tops.count() == 9
    expected = landed_rows(spark, landing).drop(C.LANDED_AT)
    assert same_rows(queries.fanout_collection(spark, root), expected)


def forget_commit(checkpoint, batch_id):
    """Make the next start run the batch again, as after a stop just before its end."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        os.remove(checkpoint / "commits" / name)


def feed_rows(rows):
    return {(r[C.DUEDATE], r[C.FILE_NAME]) for r in rows.collect()}


def test_late_files_are_reported_once(spark, tmp_path):
    folder, out = tmp_path / "feed", str(tmp_path / "out")
    folder.mkdir()
    event = 1_741_763_100  # 2025-03-12T08:05:00+01:00
    for name, lag in (("late.csv", 10_801), ("limit.csv", 10_800), ("ahead.csv", -60)):
        land(folder, name, [observation("NON", "2025-03-12T08:05:00+01:00"), observation("OUI", "2025-03-12T07:05:00+01:00")], event + lag)
    land(folder, "junk.csv", [observation("OUI", "no time")], event + 99_999)
    land(folder, "empty.csv", [], event + 99_999)
    stream = queries.live_stream(spark, str(folder), per_file=True)
    for _ in range(2):
        queries.start_late_file_alerts(stream, out, str(tmp_path / "cp"), available_now=True).awaitTermination()
        assert [(r[C.FILE_NAME], r.lag_seconds) for r in queries.late_file_alerts_table(spark, out).collect()] == [("late.csv", 10_801)]


def test_stores_get_appends_and_files_get_replacements(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    for _ in range(2):
        sinks.append_batch(rows, 7, "parquet", {"path": str(tmp_path / "store")})
    assert [r[sinks.BATCH_ID] for r in spark.read.parquet(str(tmp_path / "store")).collect()] == [7, 7]
    with pytest.raises(ValueError, match="append_batch"):
        sinks.write_batch(rows, str(tmp_path / "files"), 7, "noop")


def observation(installed: str, time: str, bikes: int = 5) -> str:
    """One invented landing row of a single station."""
    return f"111111;Test;{installed};10;5;{bikes};3;2;OUI;OUI;{time};48.8, 2.3;Zone;75056"


def test_file_of_any_age_is_read_after_a_restart(spark, tmp_path):
    folder, out, checkpoint = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "cp")
    folder.mkdir()
    for name, landed in (("new.csv", FIRST_LANDING), ("old.csv", FIRST_LANDING - 30 * 86_400)):
        land(folder, name, [observation("OUI", "2025-03-12T08:05:00+01:00")], landed)
        stream = read_landing(spark, str(folder)).writeStream.option("checkpointLocation", checkpoint)
        stream.trigger(availableNow=True).start(out, format="parquet").awaitTermination()
    assert {r.file_name for r in spark.read.parquet(out).collect()} == {"new.csv", "old.csv"}


def poll(*rows) -> list[str]:
    """Feed lines of (station, event hour, bikes), made up for the test."""
    return [f"{code};n;OUI;10;5;{bikes};0;0;OUI;OUI;2025-03-12T{hour:02d}:00:00+00:00;;Z;1" for code, hour, bikes in rows]


def test_fanout_into_documents_counts_a_replay_once(spark, landing, tmp_path):
    spark.dataSource.register(documents.DocumentFolder)
    batch = landed_rows(spark, landing).select(C.FILE_NAME, *C.ENRICHED_COLUMNS)
    for _ in range(2):
        queries.fanout_batch(batch, 3, str(tmp_path), documents.FORMAT, {"path": str(tmp_path / "docs")})
    stored = documents.read_documents(spark, str(tmp_path / "docs" / queries.ENRICHED_COLLECTION), batch.schema)
    assert same_rows(stored, batch)
