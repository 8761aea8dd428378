"""Exact centroid clustering of integer vectors, with a table of distances to fixed pivots.

Each vector's distances to a few fixed pivots are computed once and stored.  In
every round, the difference between a vector's and a centroid's distance to a pivot is
a lower bound of the distance between the two.  Only centroids that this bound
doesn't rule out are compared on all components, in integers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import Workspace

PIVOTS = 8
_TOGETHER = 4_000  # vectors whose bounds are held at once


class Clusters(NamedTuple):
    """``rows``: the key, ``cluster`` and ``distance`` (squared) of each vector.
    ``centroids``: ``cluster``, ``centroid`` (array of long) and ``inertia``, the sum of its distances."""

    rows: DataFrame
    centroids: DataFrame


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def choose_pivots(points: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Points far from each other: each is the one farthest from those before it."""
    pivots, nearest = [0], _squared(points, points[0])
    while len(pivots) < most and nearest.max() > 0:
        pivots.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(points, points[pivots[-1]]))
    return points[pivots]


def nearest_centroids(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (the smaller number of equals), the squared distance, and the distances computed."""
    between = np.sqrt(_squared(centroids[:, None], pivots).astype(np.float64))
    bound = np.zeros((len(points), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - between[:, pivot]), out=bound)
    # Room for the rounding of square roots.
    bound -= 1e-12 * (to_pivots.max(axis=1)[:, None] + between.max(axis=1)) + 1e-9
    number = bound.argmin(axis=1)
    best = _squared(points, centroids[number])
    left = bound <= np.sqrt(best.astype(np.float64))[:, None]
    left[np.arange(len(points)), number] = False
    computed = len(points)
    for centroid in np.flatnonzero(left.any(axis=0)):
        rows = np.flatnonzero(left[:, centroid])
        rows = rows[bound[rows, centroid] <= np.sqrt(best[rows].astype(np.float64))]
        distance = _squared(points[rows], centroids[centroid])
        computed += len(rows)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < number[rows]))
        best[rows[closer]], number[rows[closer]] = distance[closer], centroid
    return number, best, computed


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2,
    key: str = "vec_id", vector: str = "embedding",
) -> Clusters:
    """Cluster the vectors, each component x taken as the integer floor(scale * x).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:key``.
    Every round assigns each vector to its nearest centroid and moves each centroid
    with vectors to the floor of their mean.  Sums are exact, so the result does
    not depend on how the rows are partitioned.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out.  Integers are cut to a range in which squared
    distances fit a long (about 190 million for 64 dimensions).  A row without a key is
    assigned, but isn't a first centroid.  With fewer vectors than ``clusters``,
    each starts a cluster; an empty table gives empty results.  Other columns are ignored.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, label="centroids")
    most = math.isqrt((2**63 - 1) // dimensions) // 2
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("v") == dimensions) & finite)

    def integers(column: pa.ChunkedArray) -> np.ndarray:
        values = column.flatten().to_numpy().reshape(-1, dimensions)
        return np.clip(np.floor(values * scale), -most, most).astype(np.int64)

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    first = rows.where("key is not null").orderBy(hashed, "v").limit(clusters).select("v").collect()
    if not first:
        empty = spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long")
        return Clusters(empty, spark.createDataFrame([], "cluster int, centroid array<long>, inertia long"))
    centroids = integers(pa.array([r.v for r in first], pa.list_(pa.float64())))
    pivots = choose_pivots(centroids)

    def measure(batches):
        for batch in batches:
            points = integers(batch.column("v"))
            apart = np.sqrt(np.stack([_squared(points, pivot) for pivot in pivots], axis=1).astype(np.float64))
            lists = lambda values: pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), lists(points).cast(pa.list_(pa.int64())), lists(apart).cast(pa.list_(pa.float64()))],
                ["key", "point", "to_pivots"],
            )

    table = work.save("pivots", rows.mapInArrow(measure, f"key {kind}, point array<long>, to_pivots array<double>"))

    def assigned(batches, centroids):
        for whole in batches:
            for batch in (whole.slice(a, _TOGETHER) for a in range(0, len(whole), _TOGETHER)):
                points = batch.column("point").flatten().to_numpy().reshape(-1, dimensions)
                to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(-1, len(pivots))
                yield batch, points, *nearest_centroids(points, to_pivots, centroids, pivots)[:2]

    def sums_of(centroids):
        def add_up(batches):
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, points, number, _ in assigned(batches, centroids):
                order = np.argsort(number, kind="stable")
                present, start = np.unique(number[order], return_index=True)
                total[present] += np.add.reduceat(points[order], start)
                count += np.bincount(number, minlength=len(count))
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                ["cluster", "n", "total"],
            )

        return add_up

    for _ in range(rounds):
        sums = table.select("point", "to_pivots").mapInArrow(sums_of(centroids), "cluster int, n long, total array<long>")
        total = F.array(*(F.sum(F.col("total")[i]) for i in range(dimensions)))
        # One row per cluster comes to the driver.
        moved = sums.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect()
        centroids = centroids.copy()
        for row in moved:
            centroids[row.cluster] = [value // row.n for value in row.total]

    def assign(batches):
        for batch, _, number, distance in assigned(batches, centroids):
            columns = [batch.column("key"), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [key, "cluster", "distance"])

    rows = work.save("rows", table.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"))
    last = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    whole = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(2**63 - 1)).cast("long")
    inertia = rows.groupBy("cluster").agg(whole.alias("inertia"))
    return Clusters(rows, last.join(inertia, "cluster", "left").select("cluster", "centroid", F.coalesce("inertia", F.lit(0)).alias("inertia")))
