"""Personal data in text: e-mail addresses, IP addresses, payment cards and phone numbers.

Plain rules find the well-formed spans. A character tagger, trained from
labelled spans, adds forms that the rules don't know, such as a phone number
without a leading plus or an address written with "(at)". It reads overlapping
windows; what the windows say is joined over the whole text, checked for its
kind, and dropped where it meets a span of the rules.

An added span must hold a digit, an at sign or a bracketed "at", so decoding
starts with the windows around these. Where a found span touches the edge of
its window, the next window on that side is decoded too.
"""

from __future__ import annotations

import ipaddress
import random
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.char_tagger import CharTagger, symbols
from dockwatch.llm.spans import Span, digest, joined, overlaps
from dockwatch.llm.words import slices, text_or_empty

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive and guarded so that long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT_EMAIL = re.compile(r"[\w.%+-]+\x20?(?:@|[(\[]at[)\]])\x20?[\w-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[\w-]+)+")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Well-formed spans, per kind leftmost and not overlapping; a failing match is passed over whole."""
    found, past, before = [], 0, 0
    at = text.find("@")
    while at >= 0:
        run = text[max(past, before) : at]
        start = at - (len(run) - len(run.rstrip(run and _LOCAL)))
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, m.end()))
            past = m.end()
        before, at = at + 1, text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _plausible(kind: str, text: str) -> bool:
    """Whether an added span can be of its kind."""
    n = len(_digits(text))
    if kind == "email":
        return bool(_SPELT_EMAIL.fullmatch(text))
    if kind == "ip":
        try:
            return text.count(":") > 2 and ipaddress.ip_address(text).version == 6
        except ValueError:
            return False
    if kind == "card":
        return 14 <= n <= 19 and passes_luhn(_digits(text))
    return 10 <= n <= 15 and bool(re.fullmatch(r"\(?[0-9]{2,4}(?:[)\x20./-]{1,2}[0-9]{2,4}){2,5}", text))


def example_spans(n: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Labelled training texts. All names, numbers and addresses in them are made up at random."""
    rng = random.Random(seed)
    number = lambda size: "".join(rng.choices("0123456789", k=size))
    word = lambda: "".join(rng.choices("etaoinshrdlucmfwypvbgkqjxzéèüñ", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 3, 2, 2, 2, 2, 1, 1, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 9)))
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8)))

    def card(separators: Sequence[str]) -> str:
        digits = next(d for d in iter(lambda: number(16), "") if passes_luhn(d))
        return rng.choice(separators).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+{number(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", "0" + number(1) + "".join(" " + number(2) for _ in range(4)), f"+{number(2)} {a} {b} {c}"])

    def email() -> str:
        user, host, end = name() + rng.choice(["", "." + name(), number(2), "." + number(2)]), name(), rng.choice(["com", "org", "net", "example.com", "fr", "de"])
        return rng.choice([f"{user}@{host}.{end}"] * 2 + [f"{user} (at) {host}.{end}", f"{user}[at]{host}.{end}", f"{user} [at] {host}.{end}", f"{user} @ {host}.{end}", f"{user} (at) {host} (dot) {end}"])

    def ip() -> str:
        four = ".".join(str(rng.randint(0, 255)) for _ in range(4))
        return rng.choice([four, ":".join("".join(rng.choices("0123456789abcdef", k=4)) for _ in range(8))])

    def other() -> str:
        """Digits that are no personal data: years, versions, prices, times, plain numbers, hex strings."""
        return rng.choice([number(4), f"{number(1)}.{number(1)}", f"{number(1)}.{number(1)}.{number(2)}", f"{number(2)}:{number(2)}", f"${number(3)}.{number(2)}", number(rng.randint(1, 18)), "".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40))), f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(1)},{number(3)},{number(3)}"])

    makers = {"email": email, "ip": ip, "card": lambda: card([" ", "-", ".", "  ", ""]), "phone": phone}
    out = []
    for _ in range(n):
        text, spans, shout = "", [], rng.random() < 0.1
        while len(text) < WINDOW:
            if rng.random() < 0.22:
                kind = rng.choice([*KINDS, "", ""])
                piece = makers[kind]() if kind else other()
                if kind:
                    spans.append((kind, len(text), len(text) + len(piece)))
            else:
                piece = word().upper() if shout else word()
            text += piece + rng.choice([" ", " ", " ", " ", ", ", ". ", "\n", "!! "])
        cut = rng.randrange(max(1, len(text) - WINDOW + 1))
        spans = [(k, max(s, cut) - cut, min(e, cut + WINDOW) - cut) for k, s, e in spans if e > cut and s < cut + WINDOW]
        out.append((text[cut : cut + WINDOW], spans))
    return out


def train_tagger(examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 12) -> CharTagger:
    """A tagger fitted to texts of at most WINDOW characters with their labelled spans."""
    x = np.stack([symbols(text, WINDOW) for text, _ in examples])
    y = np.zeros((len(examples), WINDOW), np.int64)
    for row, (_, spans) in zip(y, examples):
        for kind, start, end in spans:
            row[start:end] = 2 * KINDS.index(kind) + 2
            row[start] -= 1
    tagger = CharTagger(len(KINDS))
    tagger.fit(x, y, epochs)
    return tagger


@cache
def default_tagger() -> CharTagger:
    return train_tagger(example_spans(2400), epochs=10)


def _tagged(tags: np.ndarray, offset: int) -> Iterator[Span]:
    """Spans of one window's tags, moved by ``offset``."""
    start = None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and (tag == 0 or tag % 2):
            yield KINDS[(tags[start] - 1) // 2], offset + start, offset + i
            start = None
        if tag % 2:
            start = i


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit, an at sign or a bracketed "at"."""
    starts = set()
    for m in _TRIGGER.finditer(text):
        k = m.start() // STRIDE
        starts.update((max(0, k - 1) * STRIDE, k * STRIDE))
    return sorted(starts)


def tagged_pieces(texts: Sequence[str], tagger: CharTagger) -> list[list[Span]]:
    """What the windows of each text say, followed to both sides until no span touches the edge of what was read."""
    pieces: list[list[Span]] = [[] for _ in texts]
    windows = [(i, start) for i, t in enumerate(texts) for start in window_starts(t)]
    known, first = set(windows), 0
    while some := windows[first : first + 512]:
        first += len(some)
        tags = tagger.decode(np.stack([symbols(texts[i][s : s + WINDOW], WINDOW) for i, s in some]))
        for (i, start), row in zip(some, tags):
            if not row.any():
                continue
            found = list(_tagged(row[: len(texts[i]) - start], start))
            pieces[i].extend(found)
            before = start > 0 and any(s == start for _, s, _ in found)
            after = start + WINDOW < len(texts[i]) and any(e == start + WINDOW for _, _, e in found)
            more = [(i, start - STRIDE)] * before + [(i, start + STRIDE)] * after
            windows.extend(w for w in more if w not in known)
            known.update(more)
    return pieces


def reconciled(text: str, pieces: Sequence[Span], base: Sequence[Span]) -> list[Span]:
    """One reading of the whole text from what overlapping windows found.

    Pieces of one kind that overlap are one span; each is trimmed and checked,
    and longer spans win over shorter ones. Spans of the rules stand.
    """
    whole: list[list] = []
    for kind, start, end in sorted(pieces):
        if whole and whole[-1][0] == kind and start < whole[-1][2]:
            whole[-1][2] = max(end, whole[-1][2])
        else:
            whole.append([kind, start, end])
    added: list[Span] = []
    for kind, start, end in sorted(whole, key=lambda s: (s[1] - s[2], s[1])):
        end -= len(text[start:end]) - len(text[start:end].rstrip(" \n\t.,;:!?"))
        start += len(text[start:end]) - len(text[start:end].lstrip(" \n\t.,;:!?"))
        if kind == "email" and (m := _SPELT_EMAIL.match(text, start, end)):
            end = m.end()  # the next word belongs to the sentence
        # A span cut out of a longer run of letters or digits is no span.
        loose = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
        if loose and _plausible(kind, text[start:end]) and not overlaps((kind, start, end), [*base, *added]):
            added.append((kind, start, end))
    return added


def find_personal_data(docs: DataFrame, tagger: CharTagger | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, counts and digest of the rules' spans, and all spans.

    Null text counts as empty: no spans. Texts are scanned whole. Repeated rows
    each give a row; further columns are ignored; no rows give no rows. The
    tagger is trained on made-up examples where none is given.
    """
    tagger = tagger or default_tagger()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            base = [rule_spans(t) if _TRIGGER.search(t) else [] for t in texts]
            rows = []
            for text, own, more in zip(texts, base, tagged_pieces(texts, tagger)):
                counts = [sum(s[0] == kind for s in own) for kind in KINDS]
                spans = own + reconciled(text, more, own) if more else own
                rows.append((*counts, digest(joined(own, KINDS)), joined(spans, KINDS)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
