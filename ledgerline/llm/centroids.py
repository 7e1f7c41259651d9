"""Exact k-means of integer vectors that skips far centroids by distances to fixed pivots.

Every vector's distances to a few fixed pivots are computed once and stored beside it. By the triangle
inequality, the distance from a vector to a centroid is at least the difference of their distances to any pivot.
In each round these differences bound all centroids from below; only those that the bound leaves in the race get
an exact integer distance, so the result is that of comparing every vector with every centroid.

Components are scaled and rounded down to whole numbers first. Vectors take no part that are null, have another
number of components than asked, or hold a component that is null, not finite or, once scaled, of 2**27 or more
in size, beyond which squared distances no longer fit 64 bits. Fewer vectors than centroids make fewer centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import new_run_folder

CENTROIDS, ROUNDS, PIVOTS = 16, 3, 8
LARGEST = 2**27
# Vectors whose distances are computed together.
_BLOCK = 4096
# Square roots are rounded; a bound counts only beyond this share of it.
_ROUNDING = 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to each of a few points."""
    return np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points: the first, then always the one farthest from those taken."""
    chosen = points[:1]
    while len(chosen) < min(n, len(points)):
        nearest = squared_distances(points, chosen).min(axis=1)
        if not nearest.any():
            break
        chosen = np.concatenate([chosen, points[[nearest.argmax()]]])
    return chosen


@dataclass
class Centroids:
    """Centroids with their distances to the pivots."""

    points: np.ndarray
    to_pivots: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, pivots: np.ndarray) -> Centroids:
        return cls(points, np.sqrt(squared_distances(points, pivots)))

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest centroid (ties: the smaller number), its squared distance, and how many exact distances that took."""
        known = np.sqrt(to_pivots)
        bounds = np.zeros((len(vectors), len(self.points)))
        for pivot in range(known.shape[1]):
            np.maximum(bounds, np.abs(known[:, [pivot]] - self.to_pivots[:, pivot]) - _ROUNDING * known[:, [pivot]], out=bounds)
        every = np.arange(len(vectors))
        first = bounds.argmin(axis=1)
        distances = np.full(bounds.shape, np.iinfo(np.int64).max)
        distances[every, first] = ((vectors - self.points[first]) ** 2).sum(axis=1)
        left = bounds <= np.sqrt(distances[every, first])[:, None] * (1 + _ROUNDING)
        left[every, first] = False
        for number in range(len(self.points)):
            rows = left[:, number].nonzero()[0]
            distances[rows, number] = ((vectors[rows] - self.points[number]) ** 2).sum(axis=1)
        own = distances.argmin(axis=1)
        return own, distances[every, own], len(vectors) + int(left.sum())


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    scale: float = 1.0,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    pivots: int = PIVOTS,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Rows (``key``, cluster, distance, cluster_inertia, inertia, centroid), one for each vector that takes part.

    The vectors whose ``seed:key`` has the smallest SHA-256 are the first centroids, in that order. Each round
    gives every vector to its nearest centroid, then moves the centroid to the mean of its vectors, rounded down;
    one without vectors stays. ``distance`` is the squared distance to the final centroid, and the inertias are
    its sums over the cluster and over all vectors. Repeated rows count each time; rows without a key are
    clustered but never start a centroid.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "centroids")
    kind = vectors.schema[key].dataType.simpleString()
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * F.lit(float(scale))) < LARGEST))
    whole = vectors.where((F.size(vector) == dimensions) & usable).select(F.col(key).alias("id"), parts.cast("array<int>").alias("parts"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seeds = whole.where("id is not null").orderBy(order, "parts").limit(centroids).select("parts").collect()
    points = np.array([row["parts"] for row in seeds], np.int64).reshape(len(seeds), dimensions)
    if not len(points):
        empty = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], f"`{key}` {kind}, {empty}")
    fixed = far_apart(points, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_matrix(batch.column(1), dimensions), fixed)
            table = pa.ListArray.from_arrays(pa.array(np.arange(len(distances) + 1, dtype=np.int32) * len(fixed)), pa.array(distances.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, table], ["id", "parts", "to_pivots"])

    whole.mapInArrow(measure, f"id {kind}, parts array<int>, to_pivots array<bigint>").write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    def blocks(batches: Iterator[pa.RecordBatch], current: Centroids) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                block = batch.slice(at, _BLOCK)
                rows = _matrix(block.column(1), dimensions)
                own, distances, _ = current.nearest(rows, _matrix(block.column(2), len(fixed)))
                yield block.column(0), rows, own, distances

    for _ in range(rounds):
        current = Centroids.at(points, fixed)

        def add_up(batches: Iterator[pa.RecordBatch], current: Centroids = current) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(current.points), np.int64), np.zeros_like(current.points)
            for _, rows, own, _ in blocks(batches, current):
                counts += np.bincount(own, minlength=len(counts))
                for number in np.unique(own):
                    sums[number] += rows[own == number].sum(axis=0)
            filled = counts.nonzero()[0]
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(filled, pa.int32()), "n": counts[filled], "sums": pa.array(sums[filled].tolist(), pa.list_(pa.int64()))})

        partial = measured.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>").select("cluster", "n", F.posexplode("sums").alias("place", "value"))
        totals = partial.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
        points = points.copy()
        for row in totals:
            points[row["cluster"], row["place"]] = int(row["total"]) // row["n"]

    final = Centroids.at(points, fixed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, own, distances in blocks(batches, final):
            yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    measured.mapInArrow(assign, f"id {kind}, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, inertia[number], sum(inertia.values()), points[number].tolist()) for number in sorted(inertia)]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # At most one row for each centroid.
    found = assigned.join(F.broadcast(described), "cluster")
    return found.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
