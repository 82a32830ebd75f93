"""Centroid clustering of embeddings with exact whole-number distances.

The nearest centroid of a vector is found by a threshold algorithm. Each
dimension keeps the centroids sorted by their value there. From the vector's own
value the lists are walked outwards, nearest first, and every centroid met gets
its exact distance. A centroid not met yet is at least as far away in each
dimension as that dimension's frontier, so the walk ends when the frontiers'
squared distances add up to more than the best distance.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.words import slices
from dockwatch.sources.storage import new_run_dir

ROWS = 512
#: Whole-number entries stay below this, so that a squared distance fits a long.
GREATEST = 2**27
_FAR = np.iinfo(np.int64).max


class Centroids:
    """Centroids with their sorted list for each dimension."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.argsort(points, axis=0, kind="stable")
        self.values = np.take_along_axis(points, self.order, axis=0)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid, the smaller number in a tie."""
        k, place = len(self.points), np.arange(rows.shape[1])
        distances = np.full((len(rows), k), _FAR)
        above = np.column_stack([np.searchsorted(self.values[:, j], rows[:, j]) for j in place])
        below, walking = above - 1, np.arange(len(rows))
        while len(walking):
            at, up, down = rows[walking], above[walking], below[walking]
            gap_up = np.where(up < k, self.values[np.minimum(up, k - 1), place] - at, GREATEST * 2)
            gap_down = np.where(down >= 0, at - self.values[np.maximum(down, 0), place], GREATEST * 2)
            going_up = gap_up < gap_down
            frontier = (np.minimum(gap_up, gap_down) ** 2).sum(axis=1)
            known = distances[walking]
            on = (frontier <= known.min(axis=1)) & (known == _FAR).any(axis=1)
            walking, going_up, up, down = walking[on], going_up[on], up[on], down[on]
            met = np.zeros((len(walking), k), bool)
            met[np.arange(len(walking))[:, None], self.order[np.where(going_up, up, down), place]] = True
            row, centroid = np.nonzero(met & (distances[walking] == _FAR))
            away = rows[walking[row]] - self.points[centroid]
            distances[walking[row], centroid] = np.einsum("ij,ij->i", away, away)
            above[walking] += going_up
            below[walking] -= ~going_up
        return distances.argmin(axis=1), distances.min(axis=1)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("units").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def cluster_totals(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Per centroid of its nearest ``vectors``: the sum of each entry, their number and summed squared distance.

    Each task sums its own rows first, so a cluster's size doesn't matter.
    """
    k, dimensions = centroids.points.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 2), object)
        for batch in slices(batches, ROWS):
            rows = _rows(batch)
            cluster, distance = centroids.nearest(rows)
            # Columns below 2 ** 32 in size add up exactly in doubles; distances go in two halves.
            columns = np.column_stack([rows, np.ones(len(rows), np.int64), distance & 2**31 - 1, distance >> 31])
            summed = ((np.arange(k)[:, None] == cluster).astype(float) @ columns).astype(np.int64).astype(object)
            total += np.column_stack([summed[:, :-2], summed[:, -2] + (summed[:, -1] << 31)])
        cells = [(i, j, Decimal(total[i, j])) for i in range(k) for j in range(dimensions + 2)]
        kinds = {"cluster": pa.int32(), "place": pa.int32(), "total": pa.decimal128(38, 0)}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds[name]) for name, values in zip(kinds, zip(*cells))})

    parts = vectors.select("units").mapInArrow(run, "cluster int, place int, total decimal(38,0)")
    found = np.zeros((k, dimensions + 2), object)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        found[cluster, place] = int(total)
    return found


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``units``, floor(scale * entry), of the vectors with ``dimensions`` finite entries."""
    scaled = lambda c: c.cast("double") * scale
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(scaled(c)) < float(GREATEST)))
    kept = embeddings.where((F.size("embedding") == dimensions) & usable)
    return kept.select("vec_id", F.transform("embedding", lambda c: F.floor(scaled(c)).cast("int")).alias("units"))


def cluster_embeddings(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of each vector of ``embeddings`` (vec_id, embedding) after ``rounds`` of moving the centroids.

    Centroids start at the vectors whose ids hash lowest with ``seed``, and move
    to the floored mean of their vectors; one without vectors stays. Returns per
    row: vec_id, cluster, distance (squared), cluster_inertia and inertia (summed
    distances; null if a long can't hold them) and centroid_sha256.

    Vectors that are null, of another length, or hold null, non-finite or huge
    entries are dropped. Repeated rows count each time. With fewer vectors than
    ``clusters`` there are fewer centroids. Further columns are ignored.
    """
    spark = embeddings.sparkSession
    path = posixpath.join(new_run_dir(spark, "clusters"), "vectors")
    whole_vectors(embeddings, dimensions, scale).write.parquet(path)
    vectors = spark.read.parquet(path)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "units").limit(clusters).collect()
    centroids = Centroids(np.array([row.units for row in first], np.int64).reshape(-1, dimensions))
    for _ in range(rounds if first else 0):
        totals = cluster_totals(vectors, centroids)
        means = [t[:-2] // t[-2] if t[-2] else old for t, old in zip(totals, centroids.points)]
        centroids = Centroids(np.array(means).astype(np.int64))
    inertia = cluster_totals(vectors, centroids)[:, -1].tolist() if first else []
    as_long = lambda total: total if total < 2**63 else None
    hashes = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.points.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            cluster, distance = centroids.nearest(_rows(batch))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance),
                "cluster_inertia": pa.array([as_long(inertia[c]) for c in cluster], pa.int64()),
                "inertia": pa.array([as_long(sum(inertia))] * len(cluster), pa.int64()),
                "centroid_sha256": pa.array([hashes[c] for c in cluster], pa.string()),
            })

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
