"""Token counts of whole documents under a public tokenizer file.

Huge documents are encoded as overlapping chunks with offsets. Two chunks are
spliced at a boundary inside their overlap where both encodings start a token
and which no token can cross: between a character that is not white space and
white space. The pre-tokenizer never joins the two, and it reads only forwards,
so the tokens on either side don't depend on the other side. Where an overlap
has no such boundary, it is widened until it has one or the chunks are one.

Ordinary documents are cut at the same kind of boundary into words with the
white space before them. Each distinct piece is encoded once and remembered, so
the cost follows the vocabulary rather than the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.words import slices, text_or_empty

#: White space as the tokenizer's split pattern sees it: Python's without the four separator controls.
_SPACE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
_PIECE = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
_BOUNDARY = re.compile(f"(?<={_OTHER})(?={_SPACE})")

#: Documents above so many characters are encoded chunk by chunk.
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 512
#: Distinct pieces that a task remembers; the memory starts anew beyond them.
REMEMBERED = 500_000


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library gives them, without added special tokens."""

    def __init__(self, tokenizer, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk_chars, self.overlap_chars = tokenizer, chunk_chars, overlap_chars
        self.remembered: dict[str, int] = {}

    def count(self, text: str) -> int:
        return self.count_chunked(text) if len(text) > self.chunk_chars else self.count_pieces(text)

    def count_pieces(self, text: str) -> int:
        pieces, known = _PIECE.findall(text), self.remembered
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            new = [p for p in dict.fromkeys(pieces) if p not in known]
            known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            return sum(map(known.__getitem__, pieces))

    def _token_starts(self, text: str, start: int, end: int) -> list[int]:
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [start + a for a, _ in encoded.offsets]

    def count_chunked(self, text: str) -> int:
        """Tokens up to each splice come from the earlier chunk, the rest from the later one."""
        total, begin, end = 0, 0, min(len(text), self.chunk_chars)
        starts = self._token_starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap_chars
            next_end = min(len(text), end + self.chunk_chars)
            while True:
                from_ = max(begin, end - overlap)
                later = self._token_starts(text, from_, next_end)
                splice = self._splice(text, starts, later, from_, end)
                if splice is not None or from_ == begin:
                    break
                overlap *= 4
            if splice is None:  # no boundary since the last splice: the two chunks become one
                splice = begin
            total += sum(a < splice for a in starts)
            starts = [a for a in later if a >= splice]
            begin, end = splice, next_end
        return total + len(starts)

    @staticmethod
    def _splice(text: str, earlier: list[int], later: list[int], from_: int, end: int) -> int | None:
        """The middlemost boundary in text[from_:end] that both encodings share and no token can cross."""
        both = set(earlier).intersection(later)
        found = [m.start() for m in _BOUNDARY.finditer(text, from_ + 1, end - 1) if m.start() in both]
        return found[len(found) // 2] if found else None


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and whether n_tokens exceeds ``limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can
    open. Null text counts as empty: no bytes and no tokens. Repeated rows each
    give a row; further columns of ``docs`` are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        counter = TokenCounter(Tokenizer.from_file(tokenizer_file))
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
