"""Orderings with explicit tie-breakers.

Rankings sort descending with NULLs last and break ties on the row's keys,
ascending with NULLs first, so that a limit returns the same rows on every
run and on every partitioning. ``orderBy`` directly followed by ``limit``
plans as ``TakeOrderedAndProject``: each task keeps its own top k and only
k rows per task reach the final merge, so no full sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def ranking(by: Sequence[str], ties: Sequence[str]) -> list[Column]:
    """Sort keys: ``by`` descending (NULLs last), then ``ties`` ascending (NULLs first)."""
    return [desc(c) for c in by] + [asc(c) for c in ties]


def top(df: DataFrame, by: Sequence[str], ties: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by ``by`` descending, ties broken by ``ties`` ascending."""
    return df.orderBy(*ranking(by, ties)).limit(k)
