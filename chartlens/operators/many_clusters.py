"""k-means with thousands of clusters, and the silhouette of such a clustering.

The work grows with points times clusters. Tasks therefore compare a block of
points with all centres at once, as one matrix product, and send back one sum
for each cluster. The driver holds centres and sums, never points, apart from
the few points per cluster that the centres start from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distances that a task holds at a time; they should fit a core's cache.
BLOCK = 400_000
#: Number types for comparing centres, fastest first, and the rounding error of a product relative to the squared norms.
PRECISIONS = ((np.float32, 2e-6), (np.float64, 1e-13))


def _matrix(columns: Iterable) -> np.ndarray:
    return np.column_stack([np.asarray(c, dtype=float) for c in columns])


def _blocks(points: np.ndarray, weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of the points, with the product of (point, 1) and ``weights``; each product takes the place of the last."""
    rows = max(1, BLOCK // weights.shape[1])
    points = np.column_stack([points, np.ones(len(points))]).astype(weights.dtype, copy=False)
    space = np.empty((min(rows, len(points)), weights.shape[1]), weights.dtype)
    for start in range(0, len(points), rows):
        block = points[start:start + rows]
        yield slice(start, start + len(block)), np.matmul(block, weights, out=space[:len(block)])


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties to the smaller index, and their squared distance.

    Points whose nearest centres a product can't tell apart are compared again, at last by
    coordinates, so the result is exact and equal points share a centre.
    """
    found, open_rows = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
    middle = centres.mean(axis=0)
    near_zero = centres - middle
    norms = (near_zero**2).sum(axis=1)
    for kind, error in PRECISIONS:
        x, unclear = points[open_rows] - middle, []
        slack = error * ((x**2).sum(axis=1) + norms.max())
        for part, closeness in _blocks(x, np.vstack([near_zero.T, -norms / 2]).astype(kind)):
            best, rows = closeness.argmax(axis=1), np.arange(len(closeness))
            least = closeness[rows, best] - slack[part]
            found[open_rows[part]] = best
            closeness[rows, best] = -np.inf
            close = np.flatnonzero(~(closeness.max(axis=1) < least))
            if kind is not np.float64:
                unclear.append(open_rows[part][close])
                continue
            for row in close:
                point = open_rows[part.start + row]
                near = np.union1d(np.flatnonzero(closeness[row] >= least[row]), best[row])
                found[point] = near[((points[point] - centres[near]) ** 2).sum(axis=1).argmin()]
        open_rows = np.concatenate([open_rows[:0], *unclear])
    return found, ((points - centres[found]) ** 2).sum(axis=1)


class NearestCentre:
    """A fitted clustering, used like MLlib's ``KMeansModel``."""

    def __init__(self, centres: np.ndarray, features: Sequence[str]):
        self._centres, self._features = centres, list(features)

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self._centres)

    def transform(self, points: DataFrame) -> DataFrame:
        """``points`` with the index of their nearest centre as ``prediction``."""
        centres = self._centres

        @F.pandas_udf("int")
        def label(columns: pd.DataFrame) -> pd.Series:
            return pd.Series(nearest(_matrix(columns[c] for c in columns), centres)[0])

        return points.withColumn("prediction", label(F.struct(*[F.col(f).cast("double") for f in self._features])))


def _sums(points: DataFrame, features: list[str], centres: np.ndarray) -> np.ndarray:
    """For each centre, the sum of its points' coordinates and their number."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), len(features) + 1))
        for batch in batches:
            x, copies = _matrix(batch.column(f) for f in features), np.asarray(batch.column("copies"), dtype=float)
            found, _ = nearest(x, centres)
            for i, values in enumerate([*x.T, 1.0]):
                total[:, i] += np.bincount(found, copies * values, len(centres))
        used = np.flatnonzero(total[:, -1])
        part = np.full(len(used), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, part, *total[used].T)], ["cluster", "part", *names])

    names = [f"s{i}" for i in range(len(features) + 1)]
    parts = points.mapInArrow(add, f"cluster long, part long, {', '.join(f'{n} double' for n in names)}")
    # In a fixed order, so that repeated fits round alike.
    ordered = parts.repartition("cluster").sortWithinPartitions("cluster", "part")
    found = ordered.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((len(centres), len(names)))
    sums[found.column("cluster").to_numpy()] = _matrix(found.column(n) for n in names)
    return sums


def _drawn(points: DataFrame, features: list[str], centres: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` points, drawn with chances proportional to their squared distance from the nearest centre."""
    def race(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(f) for f in features)
            chance = nearest(x, centres)[1] * np.asarray(batch.column("copies"), dtype=float)
            far = chance > 0
            time = -np.log(np.asarray(batch.column("draw"))[far]) / chance[far]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (time, *x[far].T)], ["time", *features])

    draw: Column = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *features), 11) + 0.5) * 2.0**-53
    timed = points.withColumn("draw", draw).mapInArrow(race, f"time double, {', '.join(f'`{f}` double' for f in features)}")
    first = timed.orderBy("time", *features).limit(n).toArrow()
    return _matrix(first.column(f) for f in features)


def _thinned(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the weighted candidates, each drawn by its squared distance from those before it (k-means++)."""
    if len(candidates) <= k:
        return candidates
    random, norms, columns = np.random.default_rng(seed), (candidates**2).sum(axis=1), np.ascontiguousarray(candidates.T)
    distance, chosen = np.ones(len(candidates)), []
    apart, chances = np.empty(len(candidates)), np.empty(len(candidates))
    for _ in range(k):
        np.cumsum(np.multiply(distance, weights, out=chances), out=chances)
        i = min(int(np.searchsorted(chances, random.random() * chances[-1], side="right")), len(candidates) - 1)
        np.matmul(-2 * candidates[i], columns, out=apart)
        apart += norms
        apart += norms[i]
        if not chosen:
            distance.fill(np.inf)
        np.minimum(distance, np.maximum(apart, 0, out=apart), out=distance)
        distance[i] = 0
        chosen.append(i)
    return candidates[chosen]


def fit(
    profiles: DataFrame, features: Sequence[str], k: int, seed: int, max_iter: int, tol: float, points_per_partition: int
) -> NearestCentre:
    """k-means from k-means|| centres: two draws of 2 k points, thinned to k.

    Equal points are compared once and count as often as they occur; with no more than ``k`` different points, each
    gets a cluster of its own.
    """
    features = list(features)
    points = profiles.groupBy(*[F.col(f).cast("double").alias(f) for f in features]).agg(F.count(F.lit(1)).alias("copies"))
    partitions = max(1, -(-profiles.count() // points_per_partition))
    points = points.repartition(partitions, *features).sortWithinPartitions(*features).persist(StorageLevel.MEMORY_AND_DISK)
    first = points.orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(1).toArrow()
    centres = _matrix(first.column(f) for f in features)
    for step in (1, 2):
        centres = np.vstack([centres, _drawn(points, features, centres, 2 * k, seed + step)])
    if len(centres) > k:
        centres = _thinned(centres, _sums(points, features, centres)[:, -1], k, seed)
        for _ in range(max_iter):
            sums = _sums(points, features, centres)
            used = sums[:, -1] > 0
            moved = centres.copy()
            moved[used] = sums[used, :-1] / sums[used, -1:]
            change, centres = ((moved - centres) ** 2).sum(axis=1).max(), moved
            if change <= tol**2:
                break
    points.unpersist()
    return NearestCentre(centres, features)


def mean_silhouette(points: DataFrame, features: Sequence[str], prediction: str) -> float:
    """Mean squared-Euclidean silhouette of at least two clusters.

    A point's mean squared distance from a cluster follows from the cluster's size, mean point and mean squared norm.
    """
    values = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    points = points.select(F.col(prediction).alias("cluster"), *values)
    names = points.columns[1:]
    norm = sum((F.col(n) * F.col(n) for n in names), F.lit(0.0))
    found = points.groupBy("cluster").agg(*[F.avg(n).alias(n) for n in names], F.avg(norm).alias("norm"), F.count(F.lit(1)).alias("n"))
    clusters = found.orderBy("cluster").toArrow()
    ids, sizes = clusters.column("cluster").to_numpy(), clusters.column("n").to_numpy()
    weights = np.vstack([-2 * _matrix(clusters.column(n) for n in names).T, clusters.column("norm").to_numpy()])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = _matrix(batch.column(n) for n in names), np.searchsorted(ids, batch.column("cluster").to_numpy())
            total = 0.0
            for part, distance in _blocks(x, weights):
                norms, mine = (x[part] ** 2).sum(axis=1), own[part]
                rows, size = np.arange(len(mine)), sizes[mine]
                inside = np.maximum(distance[rows, mine] + norms, 0) * size / np.maximum(size - 1, 1)
                distance[rows, mine] = np.inf
                outside = np.maximum(distance.min(axis=1) + norms, 0)
                larger = np.maximum(inside, outside)
                total += np.where((size > 1) & (larger > 0), (outside - inside) / np.where(larger > 0, larger, 1), 0).sum()
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([len(x)])], ["total", "n"])

    scored = points.mapInArrow(score, "total double, n long")
    return scored.agg(F.sum("total") / F.sum("n")).first()[0]
