"""Token ids of documents in compressed binary files with access to single documents.

A folder holds a ``manifest.json``, one shared zstandard dictionary and any number
of ``.ids`` files, which follow one another in ascending ``doc_id`` order. A file is

    magic, dictionary's sha256 (32 bytes), one zstandard frame for each document,
    index (Arrow stream: doc_id, end, n_tokens), index length (8 bytes), magic

``end`` is where a document's frame stops, so a reader goes straight to any
document. Ids are little-endian; the manifest gives their width in bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import re
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.words import slices, text_or_empty
from dockwatch.sources.storage import new_run_dir

MAGIC, MANIFEST = b"IDS1", "manifest.json"
#: The dictionary is trained on so many texts, drawn by hash, and no more than so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 16_384
DICTIONARY_BYTES = 65_536
#: Distinct words that a Python worker remembers from task to task; the memory starts anew beyond them.
REMEMBERED = 1_000_000
WORDS_AT_ONCE = 500
#: Bytes of ids handed to Spark at once.
BATCH_BYTES = 4_000_000

_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
_WORD = re.compile("[^ \t\n\x0b\x0c\r]+")


class IdEncoder:
    """Serialised ids of whole texts under a tokenizer that drops white space and never joins across it.

    Each distinct word is encoded once and remembered as bytes.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), {}
        self.width = 2 if max(self.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 65_536 else 4
        self.end = end_id.to_bytes(self.width, "little")

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` as one text, which costs less, and cut its ids where a word begins."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, starts = encoded.ids, [start for start, _ in encoded.offsets] + [sys.maxsize]
        packed = struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)
        begin = place = 0
        for word in words:
            place += len(word) + 1
            end = begin
            while starts[end] < place:
                end += 1
            self.known[word], begin = packed[begin * self.width:end * self.width], end

    def encode(self, texts: list[str]) -> list[bytes]:
        # str.split also cuts at four control characters that the tokenizer keeps.
        words = [_WORD.findall(t) if _SEPARATOR_CONTROLS.search(t) else t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for first in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[first:first + WORDS_AT_ONCE])
        return [b"".join(map(self.known.__getitem__, text)) + self.end for text in words]


@cache
def id_encoder(tokenizer_file: str, end_id: int) -> IdEncoder:
    return IdEncoder(tokenizer_file, end_id)


def _compression_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A zstandard dictionary for the serialised ids of ``docs``, or nothing where there is too little text for one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_file, end_id)
        samples = [ids for batch in batches for ids in encoder.encode(batch.column("text").to_pylist())]
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
        except zstandard.ZstdError:
            data = b""
        yield pa.RecordBatch.from_pydict({"data": pa.array([data], pa.binary())})

    texts = docs.select(F.left(text_or_empty(), F.lit(SAMPLE_CHARS)).alias("text"), F.xxhash64("text").alias("drawn"))
    sample = texts.orderBy("drawn", "text").limit(SAMPLE_TEXTS).coalesce(1)
    return bytes(sample.select("text").mapInArrow(run, "data binary").collect()[0].data)


def _compressed(docs: DataFrame, tokenizer_file: str, end_id: int, dictionary: bytes) -> DataFrame:
    """doc_id, n_tokens, frame and, to order documents that share an id, a checksum of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_file, end_id)
        compressor = zstandard.ZstdCompressor(dict_data=_compression_dictionary(dictionary))
        for batch in slices(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) // encoder.width for i in ids], pa.int64()),
                "frame": pa.array(map(compressor.compress, ids), pa.binary()),
                "checksum": pa.array(map(zlib.crc32, ids), pa.int64()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, f"doc_id {kind}, n_tokens long, frame binary, checksum long")


def _write_files(frames: DataFrame, folder: str, dictionary: bytes) -> list[dict]:
    """Write each partition of ``frames`` as one file; what was written, in order.

    A file gets a name of its own, so that one left by a lost or repeated task
    is in nobody's way: only files that the successful task reports are listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, index, end = f"{uuid.uuid4().hex}.ids", [], len(MAGIC) + 32
        with store.open_output_stream(posixpath.join(root, name)) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for batch in batches:
                ends = []
                for frame in batch.column("frame"):
                    out.write(frame.as_buffer())
                    ends.append(end := end + len(frame.as_buffer()))
                index.append(pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "end": pa.array(ends, pa.int64()), "n_tokens": batch.column("n_tokens")}))
            table = pa.Table.from_batches(index) if index else None
            sink = pa.BufferOutputStream()
            if table:
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_table(table)
            written = sink.getvalue()
            out.write(written)
            out.write(len(written).to_bytes(8, "little") + MAGIC)
        if table:
            listed = {"file": name, "n_documents": len(table), "n_tokens": sum(table["n_tokens"].to_pylist()), "first": table["doc_id"][0].as_py(), "last": table["doc_id"][-1].as_py()}
            yield pa.RecordBatch.from_pydict({"place": pa.array([TaskContext.get().partitionId()], pa.int64()), "listed": [json.dumps(listed, default=str)]})

    return [json.loads(row.listed) for row in sorted(frames.mapInArrow(run, "place long, listed string").collect())]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``folder``, each document closed by ``end_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can open;
    it must drop white space. ``folder`` must be new, and reachable for all
    executors by a path or address that Arrow can write to. Null text counts as
    empty: only ``end_id``. Documents without an id come first, and those that
    share one stand side by side. Without rows the folder has no ``.ids`` file.
    """
    spark, staged = docs.sparkSession, posixpath.join(new_run_dir(docs.sparkSession, "token-files"), "frames")
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    # Sorting by range reads its input twice, so the texts are encoded before that.
    _compressed(docs, tokenizer_file, end_id, dictionary).write.option("compression", "none").parquet(staged)
    order = [F.col("doc_id").asc_nulls_first(), F.col("checksum")]
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    files = _write_files(spark.read.parquet(staged).repartitionByRange(*order).sortWithinPartitions(*order).drop("checksum"), folder, dictionary)
    start = 0
    for file in files:
        file["start"], start = start, start + file["n_tokens"]
    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = {"dictionary": digest, "id_bytes": id_encoder(tokenizer_file, end_id).width, "files": files}
    for name, content in ((f"{digest}.dictionary", dictionary), (MANIFEST, json.dumps(manifest).encode())):
        with store.open_output_stream(posixpath.join(root, name)) as out:
            out.write(content)


class TokenFolder:
    """A folder of token files: its manifest and dictionary, and its files by number."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.manifest = json.loads(self._read(MANIFEST))
        dictionary = self._read(f"{self.manifest['dictionary']}.dictionary")
        self.width, self.decompressor = self.manifest["id_bytes"], zstandard.ZstdDecompressor(dict_data=_compression_dictionary(dictionary))

    def _read(self, name: str) -> bytes:
        with self.store.open_input_stream(posixpath.join(self.root, name)) as file:
            return file.read()

    def open(self, number: int) -> tuple[pa.NativeFile, pa.Table]:
        """An open file and its index; the file must have been written with the folder's dictionary."""
        file = self.store.open_input_file(posixpath.join(self.root, self.manifest["files"][number]["file"]))
        size = file.size()
        if file.read_at(len(MAGIC) + 32, 0) != MAGIC + bytes.fromhex(self.manifest["dictionary"]):
            raise ValueError("not a token file of this folder's dictionary")
        length = int.from_bytes(file.read_at(8, size - 8 - len(MAGIC)), "little")
        return file, pa.ipc.open_stream(file.read_at(length, size - 8 - len(MAGIC) - length)).read_all()

    def ids(self, file: pa.NativeFile, index: pa.Table, place: int) -> np.ndarray:
        """The ids of the document at ``place`` of an open file."""
        begin = index["end"][place - 1].as_py() if place else len(MAGIC) + 32
        frame = file.read_at(index["end"][place].as_py() - begin, begin)
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.width}").astype("<u4")

    def document(self, doc_id) -> list[np.ndarray]:
        """The ids of every document with this id; only files whose range holds it are opened."""
        found = []
        for number, listed in enumerate(self.manifest["files"]):
            if listed["last"] is not None and (listed["first"] is None or listed["first"] <= doc_id) and doc_id <= listed["last"]:
                file, index = self.open(number)
                with file:
                    found += [self.ids(file, index, place) for place, found_id in enumerate(index["doc_id"].to_pylist()) if found_id == doc_id]
        return found


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Every document of a token folder: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Each task reads one file.
    """
    files = TokenFolder(folder).manifest["files"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = TokenFolder(folder)
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            file, index = opened.open(number)
            start, first, held, size = files[number]["start"], 0, [], 0
            starts = start + np.cumsum(index["n_tokens"].to_numpy()) - index["n_tokens"].to_numpy()
            with file:
                for place in range(len(index)):
                    held.append(opened.ids(file, index, place).tobytes())
                    size += len(held[-1])
                    if size > BATCH_BYTES or place == len(index) - 1:
                        rows = index.slice(first, len(held)).combine_chunks()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": rows["doc_id"].combine_chunks(), "start": pa.array(starts[first:place + 1]),
                            "n_tokens": rows["n_tokens"].combine_chunks(), "ids": pa.array(held, pa.binary()),
                        })
                        first, held, size = place + 1, [], 0

    return spark.range(0, len(files), 1, max(len(files), 1)).mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")
