"""The document folder: lost tasks, repeated tasks and replayed batches leave each document once."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from dockwatch.sources.documents import FORMAT, DocumentFolder, read_documents
from dockwatch.streaming import sinks

SCHEMA = "id long, at timestamp, day date, name string, batch_id long"


@pytest.fixture(scope="module")
def documents(spark):
    spark.dataSource.register(DocumentFolder)
    at = dt.datetime(2025, 3, 12, 7, 5, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at, at.date(), "Été\n\"x\"" if i else None) for i in range(5)], "id long, at timestamp, day date, name string").repartition(3)


def test_values_come_back_as_they_were(spark, documents, tmp_path):
    sinks.append_batch(documents, 7, FORMAT, {"path": str(tmp_path)})
    found = read_documents(spark, str(tmp_path), SCHEMA)
    assert found.drop("batch_id").exceptAll(documents).isEmpty() and found.count() == 5
    assert found.select("batch_id").distinct().collect() == [(7,)]


def test_a_replayed_batch_counts_once(spark, documents, tmp_path):
    for batch_id in (0, 1, 1, 0):
        sinks.append_batch(documents.where("id < 3"), batch_id, FORMAT, {"path": str(tmp_path), "collection": "c"})
    assert read_documents(spark, str(tmp_path / "c"), SCHEMA).count() == 6


def test_a_lost_task_leaves_nothing_behind(spark, tmp_path):
    """One attempt writes and is lost, the next one's message reaches the commit."""
    rows = [pa.RecordBatch.from_pydict({"id": [1, 2]})]
    writer = DocumentFolder({"path": str(tmp_path)}).streamWriter(None, False)
    writer.write(iter(rows))
    assert read_documents(spark, str(tmp_path), SCHEMA).isEmpty()
    writer.commit([writer.write(iter(rows)), writer.write(iter([]))], 0)
    assert read_documents(spark, str(tmp_path), SCHEMA).count() == 2


def test_a_stream_resumes_without_repeats(spark, documents, tmp_path):
    source = str(tmp_path / "source")
    for _ in range(2):
        documents.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(documents.schema).parquet(source)
        started = stream.writeStream.format(FORMAT).option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint"))
        started.trigger(availableNow=True).start().awaitTermination()
    assert read_documents(spark, str(tmp_path / "out"), SCHEMA).count() == 10


def test_overwriting_is_refused(spark, documents, tmp_path):
    with pytest.raises(Exception, match="only appended"):
        documents.write.format(FORMAT).mode("overwrite").option("path", str(tmp_path)).save()
