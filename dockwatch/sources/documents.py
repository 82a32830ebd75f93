"""A folder of JSON documents in which every committed batch counts once.

Tasks write files under names of their own. Only the commit, which lists a batch's
files under the batch's id, makes them part of the collection: a lost or repeated
task leaves a file that nobody lists, and a replayed batch replaces its own list.
Readers see a batch whole or not at all.

    spark.dataSource.register(DocumentFolder)
    stream.writeStream.format("document_folder").option("path", folder).option("checkpointLocation", ...).start()
    df.write.format("document_folder").mode("append").option("path", folder).option("batch_id", "2025-04-06").save()
    read_documents(spark, folder, schema)

Needs pyarrow, whose file systems reach local folders, HDFS and object stores.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "document_folder"
COMMITS = "_commits"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What one task wrote; no name if it had no rows."""

    name: str | None


def _as_text(value) -> str:
    """Dates and times in ISO 8601, anything else that JSON lacks as its text."""
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


class _Writer:
    def __init__(self, path: str, batch_id: str | None = None):
        self.path, self.batch_id = path, batch_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = fs.FileSystem.from_uri(self.path)
        name, out = f"{uuid.uuid4().hex}.json", None
        for batch in iterator:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(posixpath.join(root, name))
            for row in batch.to_pylist():
                out.write(json.dumps(row, default=_as_text, ensure_ascii=False).encode() + b"\n")
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def _commit(self, messages: list[WrittenFile | None], batch_id: str) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        listed = [m.name for m in messages if m is not None and m.name]
        folder = posixpath.join(root, COMMITS)
        store.create_dir(folder, recursive=True)
        staged = posixpath.join(folder, f"_{uuid.uuid4().hex}")
        with store.open_output_stream(staged) as out:
            out.write(json.dumps(listed).encode())
        store.move(staged, posixpath.join(folder, f"{quote(batch_id, safe='')}.json"))


class _BatchWriter(_Writer, DataSourceArrowWriter):
    def commit(self, messages: list[WrittenFile | None]) -> None:
        self._commit(messages, self.batch_id or uuid.uuid4().hex)


class _StreamWriter(_Writer, DataSourceStreamArrowWriter):
    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        self._commit(messages, str(batchId))


class DocumentFolder(DataSource):
    """Options: ``path``, and for batch writes ``batch_id``; without it every write is a batch of its own.

    An option ``collection`` names a sub-folder, so that one path holds several collections.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _path(self) -> str:
        return posixpath.join(self.options["path"], self.options.get("collection", "")).rstrip("/")

    def writer(self, schema: StructType, overwrite: bool) -> _BatchWriter:
        if overwrite:
            raise ValueError("documents are only appended; a batch replaces an earlier one with its batch_id")
        return _BatchWriter(self._path(), self.options.get("batch_id"))

    def streamWriter(self, schema: StructType, overwrite: bool) -> _StreamWriter:
        return _StreamWriter(self._path())


def read_documents(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All documents of the committed batches; none gives an empty table."""
    store, root = fs.FileSystem.from_uri(folder)
    commits = store.get_file_info(fs.FileSelector(posixpath.join(root, COMMITS), allow_not_found=True))
    files = []
    for commit in commits:
        if not commit.base_name.startswith("_"):
            with store.open_input_stream(commit.path) as listed:
                files += [posixpath.join(folder, name) for name in json.loads(listed.read())]
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)
