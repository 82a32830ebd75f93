"""Text spans found by the scanners: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span, comma-joined, by start and then by the order of ``kinds``."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], rank[x[0]], x[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def overlaps(span: Span, others: Iterable[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)
