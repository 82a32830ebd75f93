"""Whitening of embeddings along the exact principal axes of their covariance.

Entries become whole numbers, so the scatter of all distinct vectors is summed
without rounding: results don't depend on how rows are spread over tasks. The
axes come from that matrix's characteristic polynomial (``exact_spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.exact_spectrum import principal_axes
from dockwatch.llm.words import slices

#: Rows multiplied at once: with 20-bit parts their products still add up exactly in doubles.
ROWS = 4096
_PART, _LOW = 20, 60


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: the fitted vectors' number and sums, and the axes scaled to unit variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def whole_vectors(embeddings: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """``embeddings`` with ``units``: floor(scale * entry) of each entry of its vector.

    Rows stay only if the vector has ``dimensions`` entries, none of them null,
    non-finite or too large for a long.
    """
    scaled = lambda c: c.cast("double") * scale
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(scaled(c)) < float(2**62)))
    kept = embeddings.where((F.size("embedding") == dimensions) & usable)
    return kept.withColumn("units", F.transform("embedding", lambda c: F.floor(scaled(c)).cast("long")))


def usual_length(embeddings: DataFrame) -> int:
    """The number of entries that most vectors have; the greater one in a tie, 1 where all are empty."""
    lengths = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most.length if most else 1


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("units").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python ints, for up to ``ROWS`` rows of longs."""
    parts, half = [], 1 << _PART - 1
    while not parts or rows.any():
        low = (rows + half & (1 << _PART) - 1) - half
        parts.append(low.astype(float))
        rows = rows - low >> _PART
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total += (a.T @ b).astype(np.int64).astype(object) << _PART * (i + j)
    return total


def _summed_products(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sums over all vectors of the products of any two entries, a constant 1 being the last entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in slices(batches, ROWS):
            rows = _matrix(batch, dimensions)
            total += exact_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        cells = [(i, j, total[i, j]) for i in range(dimensions + 1) for j in range(i + 1)]
        exact = lambda values: pa.array(map(Decimal, values), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_pydict({
            "i": pa.array([c[0] for c in cells], pa.int32()), "j": pa.array([c[1] for c in cells], pa.int32()),
            "high": exact(c[2] >> _LOW for c in cells), "low": exact(c[2] & (1 << _LOW) - 1 for c in cells),
        })

    parts = vectors.select("units").mapInArrow(run, "i int, j int, high decimal(38,0), low decimal(38,0)")
    total = np.zeros((dimensions + 1,) * 2, object)
    for i, j, high, low in parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        total[i, j] = total[j, i] = (int(high) << _LOW) + int(low)
    return total


def fit_whitening(vectors: DataFrame, dimensions: int, components: int = 16) -> Whitening:
    """Principal axes of the distinct ``units`` of ``vectors``, greatest variance first.

    Axes without variance are left out, so there may be fewer than
    ``components``; fewer than two distinct vectors have none. The greatest
    departure of the whitened vectors' covariance from the identity follows
    from the same exact sums.
    """
    products = _summed_products(vectors.select("units").distinct(), dimensions)
    n, sums = products[-1, -1], products[-1, :-1]
    # n * n times the covariance, in whole numbers
    scatter = n * products[:-1, :-1] - np.outer(sums, sums)
    values, axes = principal_axes(vectors.sparkSession, scatter, components)
    axes = axes / np.sqrt(np.array(values))[:, None]
    off = np.abs(axes @ scatter.astype(float) @ axes.T - np.eye(len(values)))
    return Whitening(n, sums.tolist(), axes, [v / float(np.trace(scatter)) for v in values], float(off.max(initial=0.0)))


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * row - sums, exact: longs where their squares add up to a long, Python ints otherwise."""
    greatest = n * max(abs(int(rows.min(initial=0))), int(rows.max(initial=0))) + max(map(abs, sums), default=0)
    kind = np.int64 if greatest**2 * max(rows.shape[1], 1) < 2**63 else object
    return rows.astype(kind) * n - np.array(sums, kind)


def whiten(embeddings: DataFrame, scale: int = 64, components: int = 16) -> DataFrame:
    """Whitened coordinates of ``embeddings`` (vec_id, embedding), fitted on its distinct vectors.

    Returns per row: vec_id; n, the number of distinct vectors; deviation, the
    squared length of n times the vector less the sum of all, exact (null if a
    long can't hold it); the arrays whitened and explained, one entry per axis;
    and identity_error. Vectors that are null, hold null, non-finite or huge
    entries, or differ from the usual length are dropped. Repeated rows each
    give a row but count once in the fit. Further columns are ignored.
    """
    dimensions = usual_length(embeddings)
    vectors = whole_vectors(embeddings.select("vec_id", "embedding"), scale, dimensions)
    fitted = fit_whitening(vectors, dimensions, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            away = _deviations(_matrix(batch, dimensions), fitted.n, fitted.sums)
            squares = (int(s) for s in (away * away).sum(axis=1))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"),
                "deviation": pa.array([s if s < 2**63 else None for s in squares], pa.int64()),
                "whitened": pa.array((away.astype(float) @ fitted.axes.T).tolist(), pa.list_(pa.float64())),
            })

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    placed = vectors.select("vec_id", "units").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")
    return placed.select(
        "vec_id", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(fitted.explained).cast("array<double>").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def whitened_components(whitened: DataFrame) -> DataFrame:
    """One row per vector and axis, numbered from 1, of what ``whiten`` returns."""
    return whitened.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error",
    )
