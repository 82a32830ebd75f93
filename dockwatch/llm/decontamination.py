"""Finds benchmark items in training documents.

Every passage of every document is a query to an index of the items. What
scores above the threshold is then compared word by word: both the question and
the answer must stand in the document, in runs of five words or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.item_index import LEFT_OUT, PIECE_WORDS, ItemIndex, WordStatistics, plain_words
from dockwatch.llm.words import slices, text_or_empty

#: Passages are twice as long as the index's pieces and overlap by half, so each piece lies whole in one of them.
PASSAGE_WORDS = 2 * PIECE_WORDS
MIN_SCORE = 0.7
RUN_WORDS = 5
MIN_QUESTION, MIN_ANSWER = 0.8, 0.5
#: Items are indexed and searched in blocks of so many characters, so that an index fits a task at any number of items.
BLOCK_CHARS = 8_000_000


def question_length(text: str) -> int:
    """Words before the last sentence, which holds the answer; all words where there is one sentence."""
    parts = re.split(r"(?<=[.!?:])\s+", text.strip())
    return len(plain_words(text)) - (len(plain_words(parts[-1])) if len(parts) > 1 else 0)


def covered_words(item: Sequence[str], runs: set[tuple[str, ...]]) -> np.ndarray:
    """Which words of the item lie in a run of RUN_WORDS words that is in ``runs``; shorter items are one run."""
    size, out = min(RUN_WORDS, len(item)), np.zeros(len(item), bool)
    for i in range(len(item) - size + 1):
        if tuple(item[i : i + size]) in runs:
            out[i : i + size] = True
    return out


def find_items(documents: Sequence[list[str]], index: ItemIndex, items: Sequence[tuple], min_score: float) -> Iterator[tuple]:
    """(document's place, item_id, score, question_overlap, answer_overlap) for each item that a document holds.

    ``documents`` are words; ``items`` are (item_id, words, question length), as indexed.
    """
    step = PASSAGE_WORDS // 2
    lengths = np.array([len(words) for words in documents])
    terms = np.fromiter(map(index.term.get, chain.from_iterable(documents), repeat(-1)), np.int64, lengths.sum())
    begins, halves = np.cumsum(lengths) - lengths, lengths // step + 2
    first_half = np.cumsum(halves) - halves + 1
    half = np.repeat(first_half, lengths) + (np.arange(len(terms)) - np.repeat(begins, lengths)) // step
    scores: dict[tuple[int, int], float] = {}
    for number in index.likely_passages(terms, half, min_score).tolist():
        doc = int(np.searchsorted(first_half, number, "right")) - 1
        start = (number - first_half[doc]) * step if doc >= 0 else -1
        if 0 <= start < lengths[doc]:
            passage = terms[begins[doc] + start : begins[doc] + min(start + PASSAGE_WORDS, lengths[doc])]
            for piece, score in index.search(set(passage.tolist()) - {-1}, min_score):
                key = doc, index.item_of[piece]
                scores[key] = max(score, scores.get(key, 0.0))
    runs: dict[tuple[int, int], set] = {}
    for (doc, item), score in scores.items():
        item_id, item_words, n_question = items[item]
        size = min(RUN_WORDS, len(item_words))
        if (doc, size) not in runs:
            runs[doc, size] = set(zip(*(documents[doc][k:] for k in range(size))))
        covered = covered_words(item_words, runs[doc, size])
        question = float(covered[:n_question].mean()) if n_question else 1.0
        answer = float(covered[n_question:].mean()) if n_question < len(covered) else 1.0
        if question >= MIN_QUESTION and answer >= MIN_ANSWER:
            yield doc, item_id, score, question, answer


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", text_or_empty().alias("text")).toLocalIterator():
        block.append((item_id, plain_words(text), question_length(text)))
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each document and item (``item_id``, ``text``) that it holds: doc_id, item_id, score, question_overlap, answer_overlap.

    ``score`` is the highest BM25 score of a passage, where 1 is the item's own.
    Texts or items that are null or have no words hold nothing and are found
    nowhere. Rows repeated in either table repeat their results; further columns
    are ignored; without documents or items there are no rows. The documents are
    read once for each ``block_chars`` characters of items.
    """
    if min_score <= LEFT_OUT:
        raise ValueError(f"min_score must exceed {LEFT_OUT}")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    rows = docs.select("doc_id", text_or_empty().alias("text"))

    def search(items: list[tuple]) -> DataFrame:
        index = ItemIndex([words for _, words, _ in items], statistics)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                texts = batch.column("text").to_pylist()
                found = list(find_items([plain_words(t) for t in texts], index, items, min_score))
                if found:
                    at, ids, *scores = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(ids), *map(pa.array, scores)], schema=_arrow_schema)

        _arrow_schema = pa.schema([("doc_id", _arrow(docs, "doc_id")), ("item_id", _arrow(benchmark, "item_id")), *((c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))])
        return rows.mapInArrow(run, schema)

    # Over all items first, so that scores don't depend on the blocks.
    statistics = WordStatistics()
    for block in _blocks(benchmark, block_chars):
        statistics.add(words for _, words, _ in block)
    found = None
    for block in _blocks(benchmark, block_chars):
        part = search(block)
        found = part if found is None else found.unionByName(part)
    return found


def _arrow(table: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(table.schema[column].dataType)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item, with all their columns."""
    held = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("held")).distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held"]), "left_anti")
