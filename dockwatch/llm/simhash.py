"""Near-duplicate documents by SimHash fingerprints.

Each document has a 64-bit fingerprint of its word shingles. Two documents are
linked when their fingerprints differ in few bits, and linked documents form a
class. The links are found by joining a binary trie of the fingerprints with
itself: two nodes are entered together, the bits in which their paths differ are
added up, and the pair is left as soon as they exceed the budget.

Of two fingerprints within the budget, one block of bits is equal in both. So
the fingerprints are dealt out once per block, by that block's value, and each
group is a subtree whose pairs can be traversed on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.components import connected_components
from dockwatch.llm.words import identified, slices
from dockwatch.sources.storage import new_run_dir

BITS, SHINGLE_WORDS, MAX_DISTANCE, SEED = 64, 3, 3, 42
#: Groups above so many fingerprints are dealt out again, by pairs of deeper nodes.
GROUP_ROWS = 100_000
#: Node pairs expanded at once.
FRONTIER = 2_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of the text's shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    size = max(1, min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if size > 1 else words
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    if not len(hashes):
        return 0
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id and its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return identified(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


class _Forest:
    """Which positions are known to be linked, so that no pair within one class is looked at again."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self._mark()

    def _mark(self) -> None:
        self.changes = np.concatenate([[0], np.cumsum(self.root[1:] != self.root[:-1])]) if len(self.root) else self.root

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            if (low == high).all():
                break
            np.minimum.at(self.root, high, low)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
        self._mark()

    def one_class(self, lo: np.ndarray, hi: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """Whether all positions of both ranges are in one class."""
        whole = lambda a, b: self.changes[b - 1] == self.changes[a]
        return (self.root[lo] == self.root[lo2]) & whole(lo, hi) & whole(lo2, hi2)


def trie_links(values: np.ndarray, nodes: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Joins the trie of the sorted ``values`` with itself; the class root's position for each position.

    A node is a range of ``values``. ``nodes`` has the pairs to begin with, as
    rows (lo, hi, lo2, hi2), all at ``depth`` with no differing bit above.
    """
    forest = _Forest(len(values))
    ones = [np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - d)) & np.uint64(1))]).astype(np.int64) for d in range(depth, BITS)]
    stack = [(depth, np.column_stack([nodes, np.zeros(len(nodes), np.int64)]))]
    while stack:
        at, pairs = stack.pop()
        pairs = pairs[~forest.one_class(*pairs[:, :4].T)]
        if not len(pairs):
            continue
        if at == BITS:
            forest.link(pairs[:, 0], pairs[:, 2])
            continue
        if len(pairs) > FRONTIER:  # depth first, so that classes known by then prune the rest
            stack += [(at, pairs[FRONTIER:]), (at, pairs[:FRONTIER])]
            continue
        lo, hi, lo2, hi2, differing = pairs.T
        count = ones[at - depth]
        mid, mid2 = hi - (count[hi] - count[lo]), hi2 - (count[hi2] - count[lo2])
        crossed, own = differing + 1, lo == lo2
        children = [(lo, mid, lo2, mid2, differing), (mid, hi, mid2, hi2, differing), (lo, mid, mid2, hi2, crossed)]
        rows = [np.stack(c, 1) for c in children] + [np.stack((mid, hi, lo2, mid2, crossed), 1)[~own]]
        rows = np.concatenate(rows)
        filled = (rows[:, 0] < rows[:, 1]) & (rows[:, 2] < rows[:, 3]) & (rows[:, 4] <= budget)
        stack.append((at + 1, rows[filled]))
    return forest.root


def _subtrees(values: np.ndarray, group: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Node pairs to begin with: each group with itself, or its two sides with each other."""
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(side) != 0)]))
    end = np.concatenate([edge[1:], [len(values)]])
    cross = np.flatnonzero(side[edge] == 2)
    alone = np.flatnonzero(side[edge] == 0)
    apart = [(edge[i - 1], end[i - 1], edge[i], end[i]) for i in cross if i and group[edge[i - 1]] == group[edge[i]]]
    return np.array([*((edge[i], end[i], edge[i], end[i]) for i in alone), *apart], np.int64).reshape(-1, 4)


def similar_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_distance`` bits of each other.

    Only as many links as connect each group's classes are returned, not all pairs.
    """
    blocks = max_distance + 1
    width = BITS // blocks
    value = F.col("fingerprint")
    turned = lambda k: F.shiftleft(value, k * width).bitwiseOR(F.shiftrightunsigned(value, BITS - k * width)) if k else value
    dealt = distinct.select(F.explode(F.array(*(F.struct(F.lit(k).alias("block"), turned(k).alias("value")) for k in range(blocks)))).alias("x")).select(
        "x.block", "x.value", F.shiftrightunsigned("x.value", BITS - width).alias("prefix"),
    )
    # A large group is split by its next bits: a fingerprint goes to each pair of child nodes within the budget.
    large = dealt.groupBy("block", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > group_rows).select(
        F.col("block").alias("in_block"), F.col("prefix").alias("in_prefix"), F.least(F.lit(10), F.ceil(F.log2(F.col("n") / group_rows)) + 1).cast("int").alias("more"),
    )
    child = F.expr(f"cast(shiftrightunsigned(shiftleft(value, {width}), {BITS} - more) as int)")
    masks = F.expr(f"filter(sequence(0, shiftleft(1, more) - 1), m -> bit_count(m) <= {max_distance})")
    split = (
        dealt.join(large, (F.col("block") == F.col("in_block")) & (F.col("prefix") == F.col("in_prefix")), "left")
        .withColumn("child", F.when(F.col("more").isNull(), 0).otherwise(child))
        .withColumn("mask", F.explode(F.when(F.col("more").isNull(), F.array(F.lit(0))).otherwise(masks)))
        .withColumn("other", F.col("child").bitwiseXOR(F.col("mask")))
        .select(
            "block", "value", "prefix", F.least("child", "other").alias("low"), F.greatest("child", "other").alias("high"),
            F.when(F.col("mask") == 0, 0).when(F.col("child") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    keys = ["block", "prefix", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, keys):
            value = table.column("value").to_numpy().view(np.uint64)
            columns = [table.column(c).to_numpy() for c in keys]
            group = np.cumsum(np.concatenate([[False], np.any([np.diff(c) != 0 for c in columns], 0)]))
            begin = _subtrees(value, group, table.column("side").to_numpy())
            # Below the shared block; where a group was split, the two sides meet again from there.
            root = trie_links(value, begin, width, max_distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            back = columns[0][linked].astype(np.uint64) * np.uint64(width)
            turn = lambda x: np.where(back == 0, x, (x >> back) | (x << (np.uint64(BITS) - np.maximum(back, np.uint64(1)))))
            yield pa.RecordBatch.from_pydict({"a": pa.array(turn(value[linked]).view(np.int64)), "b": pa.array(turn(value[root[linked]]).view(np.int64))})

    return split.repartition(*keys).sortWithinPartitions(*keys, "side", F.col("value").bitwiseXOR(F.lit(-(2**63)))).mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of whole groups and about ``rows`` rows, from batches sorted by ``keys``."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(waiting)
            differs = np.any([(c := table.column(k).to_numpy()) != c[-1] for k in keys], 0)
            begin = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if begin:
                yield table.slice(0, begin)
            waiting, size = table.slice(begin).to_batches(), 0
    if waiting and (table := pa.Table.from_batches(waiting)).num_rows:
        yield table


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of its class.

    Null text and text without words have fingerprint zero and are linked like
    any other. Rows without an id get their class's smallest id, null where it
    has none. Repeated rows each give a row; further columns are ignored; no
    rows give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)  # texts are read once
    rows = spark.read.parquet(folder)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = connected_components(similar_fingerprints(distinct, max_distance, group_rows))
    linked = distinct.join(classes, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("key"), "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("key")).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs``, with all their columns, but for near-duplicates of a document with a smaller doc_id.

    Rows that share an id are one document, which goes only if each of its texts
    does. Rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    later = found.groupBy(F.col("doc_id").alias("later")).agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first")).where("not first")
    return docs.join(later, docs["doc_id"] == later["later"], "left_anti")
