"""Secrets in text: passwords and keys in assignments, access keys, long hex strings, checksummed tokens.

One Aho-Corasick pass over a text finds every keyword. Regular expressions run
only anchored at those hits, so their cost follows the hits and not the text.
Tokens of the formats that carry their own checksum are reported only when the
checksum holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.spans import Span, digest, joined
from dockwatch.llm.words import slices, text_or_empty

KINDS = ("assign", "access", "hex", "checksummed")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
#: Tokens whose last six characters are the base-62 CRC-32 of the thirty before them.
_CHECKSUMMED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Keywords as they stand in lower-cased text, with the kind that each one opens.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "checksummed", "gho_": "checksummed", "ghu_": "checksummed",
    "ghs_": "checksummed", "ghr_": "checksummed", "npm_": "checksummed",
}
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

_LOWER = {i: i + 32 for i in range(65, 91)}
#: Maps text to "h" for each lower-case hex digit and a space for all else, one byte per character.
_HEX_CLASS = bytes(ord("h") if chr(i) in "0123456789abcdef" else 32 for i in range(256))


def base62_crc32(value: str) -> str:
    """CRC-32 of ``value`` as six base-62 digits."""
    n, out = zlib.crc32(value.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


def _keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Spans of all kinds; per kind leftmost and not overlapping."""
    found: list[Span] = []
    past = dict.fromkeys(KINDS, 0)  # per kind, where its last match ended
    lower = text.lower()
    if len(lower) != len(text):  # a letter whose lower case is longer would shift the positions
        lower = text.translate(_LOWER)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in automaton.iter(lower))
    for start, kind in hits:
        if start < past[kind]:
            continue
        if kind == "assign":
            if m := _ASSIGN.match(text, start):
                past[kind] = m.end()
                if len(m[1]) >= MIN_VALUE:
                    found.append((kind, start, m.end()))
        elif kind == "access":
            if m := _ACCESS.match(text, start):
                past[kind] = m.end()
                if m.end() - start >= MIN_ACCESS:
                    found.append((kind, start, m.end()))
        elif (m := _CHECKSUMMED.match(text, start)) and base62_crc32(m[1]) == m[2]:
            past[kind] = m.end()
            found.append((kind, start, m.end()))
    # One byte per character: whatever lies outside Latin-1 becomes "?", which is no hex digit.
    classes = text.encode("latin-1", "replace").translate(_HEX_CLASS)
    at = classes.find(b"h" * MIN_HEX)
    while at >= 0:
        end = _HEX.match(text, at).end()
        found.append(("hex", at, end))
        at = classes.find(b"h" * MIN_HEX, end)
    return found


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, counts per base kind, digest of the base spans, and all spans.

    Null text counts as empty: no spans. Texts are scanned whole. Repeated rows
    each give a row; further columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _keyword_automaton()
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = find_secrets(text, automaton)
                base = [s for s in spans if s[0] in BASE_KINDS]
                counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
                rows.append((*counts, digest(joined(base, KINDS)), joined(spans, KINDS)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
