"""Words, text batches and row identity shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters. Null text reads as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

#: Rows handed to a text function at once, so that a batch of long texts stays small.
ROWS_AT_ONCE = 128


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text, in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def identified(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``text`` and the columns ``more``, nothing else.

    Documents are matched on ``doc_id`` and ``text_key`` together, so rows that
    share an id, or have none, keep their own results.
    """
    text = text_or_empty()
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The record batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
