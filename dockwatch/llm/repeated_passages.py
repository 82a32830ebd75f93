"""Removes passages of many words that stand more than once in a corpus.

Every run of ``WINDOW`` consecutive words counts. Most windows stand once, and
sorting them all would move far more data than the corpus holds. So a count-min
sketch, made per partition and merged, first bounds from above how often each
window stands. A second pass groups, exactly, only the windows that may repeat.

The sketch counts a window by its anchor: the lowest hash among the short word
runs inside it. Equal windows have equal anchors at different places, so the
anchor's count is never below the window's, and neighbouring windows mostly
share one anchor, which keeps both the sketch and the second pass small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.words import identified, slices
from dockwatch.sources.storage import new_run_dir

WINDOW, GRAM = 35, 8
GRAMS = WINDOW - GRAM + 1
#: The sketch has two rows of 2 ** SKETCH_BITS cells of one byte. A small sketch costs time, never results.
SKETCH_BITS, BLOCK_BITS = 25, 16
_ROW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Anchors estimated to stand more often are dealt out over several groups of about this size.
GROUP_ROWS = 5_000


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xD6E8FEB86659FD93) + b
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _extreme(x: np.ndarray, size: int, which: np.ufunc) -> np.ndarray:
    """Lowest or highest of each ``size`` neighbours, by doubling."""
    span = 1
    while 2 * span <= size:
        x, span = which(x[:-span], x[span:]), 2 * span
    return which(x[: len(x) - (size - span)], x[size - span :]) if size > span else x


class Windows:
    """Hashes and anchors of all windows in some texts; ``valid`` ones lie within one text."""

    def __init__(self, texts: list[str]):
        words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        n = int(self.lengths.sum())
        one = np.fromiter((h for w in words for h in map(xxhash.xxh3_64_intdigest, w)), np.uint64, n)
        self.count = max(0, n - WINDOW + 1)
        if not self.count:
            self.hashes = self.anchors = self.grams = np.zeros(0, np.uint64)
            self.valid = np.zeros(0, bool)
            self.text = self.start = np.zeros(0, np.int64)
            return
        runs = {1: one}
        for size in (2, 4, 8, 16, 32):
            half = runs[size // 2]
            runs[size] = _mixed(half[: -size // 2], half[size // 2 :])
        self.grams = runs[GRAM]
        self.hashes = _mixed(_mixed(runs[32][: self.count], runs[2][32 : 32 + self.count]), one[34 : 34 + self.count])
        self.anchors = _extreme(self.grams, GRAMS, np.minimum)
        self.text = np.repeat(np.arange(len(texts)), self.lengths)[: self.count]
        self.start = np.arange(self.count) - self.begins[self.text]
        self.valid = self.start + WINDOW <= self.lengths[self.text]

    def anchor_places(self) -> np.ndarray:
        """The anchors, once for each place in the texts where a window has them."""
        if not self.count:
            return self.anchors
        pad = np.zeros(GRAMS - 1, np.uint64)
        reached = _extreme(np.concatenate([pad, np.where(self.valid, self.anchors, np.uint64(0)), pad]), GRAMS, np.maximum)
        return self.grams[reached == self.grams]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchors * _ROW_FACTORS[row]) >> np.uint64(64 - bits)


def _as_code(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte: exact below 128, then four steps for each doubling, rounded up."""
    large = 128 + np.ceil(4 * np.log2(np.maximum(counts, 128) / 128))
    return np.where(counts < 128, counts, np.minimum(large, 255)).astype(np.uint8)


def _as_count(code: np.ndarray) -> np.ndarray:
    return np.where(code < 128, code, 128 * 2.0 ** ((np.maximum(code, 128).astype(np.float64) - 128) / 4))


def anchor_sketch(docs: DataFrame, bits: int = SKETCH_BITS) -> np.ndarray:
    """The merged count-min sketch of ``docs`` (from ``identified``): two rows of 2 ** bits byte codes."""
    block_bits = min(bits, BLOCK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches):
            waiting.append(Windows(batch.column("text").to_pylist()).anchor_places())
            size += len(waiting[-1])
            if size > 4_000_000:
                yield from blocks(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield from blocks(np.concatenate(waiting))

    def blocks(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in (0, 1):
            cells, counts = np.unique(_cells(anchors, row, bits), return_counts=True)
            block = (cells >> np.uint64(block_bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(block)) + 1
            inner = (cells & np.uint64((1 << block_bits) - 1)).astype(np.uint16)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array([row] * (len(cuts) + 1), pa.int32()),
                "block": pa.array(block[np.concatenate([[0], cuts])].astype(np.int32)),
                "cells": pa.array([x.tobytes() for x in np.split(inner, cuts)], pa.binary()),
                "counts": pa.array([x.astype(np.uint32).tobytes() for x in np.split(counts, cuts)], pa.binary()),
            })

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << block_bits, np.int64)
        for cells, counts in zip(part["cells"], part["counts"]):
            total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"row": part["row"].iloc[:1], "block": part["block"].iloc[:1], "codes": [_as_code(total).tobytes()]})

    counted = docs.select("text").mapInArrow(count, "row int, block int, cells binary, counts binary")
    sketch = np.zeros((2, 1 << bits), np.uint8)
    # The result has the size of the sketch, whatever the size of the corpus.
    for row, block, codes in counted.groupBy("row", "block").applyInPandas(merge, "row int, block int, codes binary").toLocalIterator():
        sketch[row, block << block_bits : (block + 1) << block_bits] = np.frombuffer(codes, np.uint8)
    return sketch


def _runs(flags: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of flagged neighbours with equal values in ``same``."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.diff(at) != 1
    for values in same:
        new |= values[at[1:]] != values[at[:-1]]
    cuts = np.flatnonzero(new) + 1
    return at[np.concatenate([[0], cuts])], at[np.concatenate([cuts - 1, [len(at) - 1]])]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by anchor and salt."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        anchor, salt = (table.column(c).to_numpy() for c in ("anchor", "salt"))
        begin = int(np.flatnonzero((anchor != anchor[-1]) | (salt != salt[-1]))[-1:].sum() + 1) if (anchor[0], salt[0]) != (anchor[-1], salt[-1]) else 0
        if begin:
            yield table.slice(0, begin)
        rest = table.slice(begin)
    if rest is not None:
        yield rest


def repeated_ranges(docs: DataFrame, sketch_bits: int = SKETCH_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Word ranges (doc_id, text_key, first, past) of ``docs`` (from ``identified``) covered by windows that stand more than once."""
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(anchor_sketch(docs, sketch_bits))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sketch.value
        for batch in slices(batches):
            w = Windows(batch.column("text").to_pylist())
            code = np.minimum(*(table[row, _cells(w.anchors, row, sketch_bits)] for row in (0, 1)))
            first, last = _runs(w.valid & (code > 1), w.text, w.anchors)
            if not len(first):
                continue
            sizes = last - first + 1
            inner = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text, salts = w.text[first], np.ceil(_as_count(code[first]) / group_rows).astype(np.int64)
            keys, spread = (batch.column(c).to_numpy()[text] for c in ("text_key", "spread"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "text_key": pa.array(keys),
                "anchor": pa.array(w.anchors[first].view(np.int64)),
                # Which group of a frequent anchor: by document, or by place where the text repeats itself.
                "salt": pa.array(np.where(salts > 1, 1 + (spread ^ w.start[first] // 64) % salts, 0).astype(np.int32)),
                "start": pa.array(w.start[first].astype(np.int32)),
                "windows": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(w.hashes[inner].view(np.int64))),
            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches):
            table = table.combine_chunks()
            anchor, salt, start = (table.column(c).to_numpy() for c in ("anchor", "salt", "start"))
            group = np.cumsum(np.concatenate([[0], (np.diff(anchor) != 0) | (np.diff(salt) != 0)]))
            lists = table.column("windows").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            window = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = np.lexsort((window, group[row]))
            same = (np.diff(window[order]) == 0) & (np.diff(group[row][order]) == 0)
            repeated = np.zeros(len(row), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            first, last = _runs(repeated, row)
            # Of a frequent anchor, one of each different window goes on to be compared across its groups.
            leads = order[np.concatenate([[True], ~same])]
            leads = leads[salt[row[leads]] > 0]
            rows, none = np.concatenate([row[first], row[leads]]), len(first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": table.column("doc_id").combine_chunks().take(pa.array(rows)),
                "text_key": table.column("text_key").combine_chunks().take(pa.array(rows)),
                "first": pa.array(np.concatenate([at[first], at[leads]]).astype(np.int32)),
                "past": pa.array(np.concatenate([at[last], at[leads]]).astype(np.int32) + WINDOW),
                "anchor": pa.array(np.where(np.arange(len(rows)) < none, 0, anchor[rows])),
                "window": pa.array(np.concatenate([np.zeros(none, np.int64), window[leads]]), mask=np.arange(len(rows)) < none),
                "done": pa.array(np.concatenate([np.ones(none, bool), repeated[leads]])),
            })

    folder = new_run_dir(spark, "repeated-passages")
    (
        docs.withColumn("spread", F.xxhash64("doc_id", "text_key")).mapInArrow(likely, f"doc_id {id_type}, text_key long, anchor long, salt int, start int, windows array<long>")
        .repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
        .mapInArrow(compare, f"doc_id {id_type}, text_key long, first int, past int, anchor long, window long, done boolean")
        .write.parquet(folder)
    )
    found = spark.read.parquet(folder)
    ranges = found.where("window is null").select("doc_id", "text_key", "first", "past")
    leads = found.where("window is not null")
    across = leads.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "window")
    return ranges.unionByName(leads.where("not done").join(across, ["anchor", "window"]).select(*ranges.columns))


def remove_repeated_passages(docs: DataFrame, sketch_bits: int = SKETCH_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed, kept_sha256 and the kept words, joined by single spaces, as ``kept_text``.

    A word goes when a window of WINDOW words that covers it stands anywhere
    else too, in the same text or another. Windows are judged on the input, so
    all places of a repeated passage go. Null text has no words. Repeated rows
    are copies of each other and each give a row; further columns are ignored;
    no rows give no rows.
    """
    texts = identified(docs)
    ranges = repeated_ranges(texts, sketch_bits, group_rows).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("first", "past")).alias("ranges"),  # no more than the text has words
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = text.encode("utf-8", "surrogatepass").split()
                n = len(words)
                if gone:
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, [r["first"] for r in gone], 1)
                    np.add.at(edges, [r["past"] for r in gone], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept = b" ".join(words)
                rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "surrogatepass")))
            n, removed, digests, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    joined = texts.join(ranges, texts["doc_id"].eqNullSafe(F.col("id")) & (texts["text_key"] == F.col("key")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select(texts["doc_id"], "text", "ranges").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")
