"""The nearest other points of every point, exact, for points with few coordinates.

Space is cut into cells of about equal numbers of points. Each point is first
compared with its own cell, which bounds how far its nearest points can be. It
then visits only the cells whose bounding boxes lie within that distance. As
cells and distances shrink together when points are added, the number of cells
that a point visits hardly grows with the table.

Thousands of equal points would fill a cell that no cut divides. Of such a
crowd only a few points take part in the search; they are the nearest ones of
all the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.operators.ranking import top_n_per_group
from chartlens.session import cut_lineage

#: Points of a cell on average, up to MAX_CELLS cells; beyond that, cells grow.
CELL_ROWS = 2048
MAX_CELLS = 16384
#: Sampled points for each cell that the cuts are learned from.
SAMPLED_PER_CELL = 32
#: Visiting points that one task compares with a cell.
VISIT_ROWS = 65536
#: Points whose coordinates agree to this many decimals count as equal.
DECIMALS = 12


@dataclass(frozen=True)
class Cuts:
    """A binary tree of cuts in heap order: node i sends coordinate ``axis[i]`` above ``at[i]`` to its right child."""

    axis: np.ndarray
    at: np.ndarray

    @classmethod
    def learn(cls, points: np.ndarray, cells: int) -> Cuts:
        """Cut at medians, each time across the coordinate that the middle half of the points spreads most in."""
        inner = (1 << max(0, cells - 1).bit_length()) - 1
        axis, at = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        members = {0: points}
        for node in range(inner):
            own = members.pop(node)
            if len(own) > 1:
                low, middle, high = np.quantile(own, [0.25, 0.5, 0.75], axis=0)
                axis[node] = np.argmax(high - low)
                at[node] = middle[axis[node]]
            right = own[:, axis[node]] > at[node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
        return cls(axis, at)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.at[node])
        return node - len(self.axis)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` to each row of ``b``, coordinate by coordinate, so that it is exact for close points."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += (x[:, None] - y[None, :]) ** 2
    return np.sqrt(total)


def _own_reach(n: int):
    def reach(cell: pa.Table) -> pa.Table:
        """Each point with the distance of its nth nearest other point in its cell (infinite if there are fewer)."""
        points = _matrix(cell.column("point"))
        found = np.full(len(points), np.inf)
        if len(points) > n:
            for start in range(0, len(points), 256):
                # A point itself is the first of its n + 1 nearest.
                found[start : start + 256] = np.partition(_distances(points[start : start + 256], points), n, axis=1)[:, n]
        # The coordinates may be marked as never null, which the declared result is not.
        coordinates = cell.column("point").cast(pa.list_(pa.float64()))
        return pa.table({"id": cell.column("id"), "point": coordinates, "reach": found})

    return reach


def _compare(n: int):
    def compare(candidates: pa.Table, visitors: pa.Table) -> pa.Table:
        """The n nearest candidates of each visitor, as far as they lie within its reach."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if candidates.num_rows and visitors.num_rows:
            ids, own = candidates.column("id").to_numpy(), visitors.column("id").to_numpy()
            points, asked, reach = _matrix(candidates.column("point")), _matrix(visitors.column("point")), visitors.column("reach").to_numpy()
            most = min(n, len(ids))
            for start in range(0, len(own), 256):
                away = _distances(asked[start : start + 256], points)
                away[own[start : start + 256, None] == ids[None, :]] = np.inf
                near = np.argpartition(away, most - 1, axis=1)[:, :most]
                away = np.take_along_axis(away, near, axis=1)
                row, at = np.nonzero((away <= reach[start : start + 256, None]) & np.isfinite(away))
                found.append((own[start + row], ids[near[row, at]], away[row, at]))
        return pa.table(dict(zip(("id", "neighbour", "distance"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compare


def nearest_points(points: DataFrame, n: int) -> DataFrame:
    """(id, position, neighbour, distance): the ``n`` nearest other points of every point by Euclidean distance.

    ``points`` has id (long, unique) and point (array of doubles, all of one length, without nulls). It is read
    several times, so it should be a stored table. All other points if there are fewer than ``n``; equal distances may
    come in any order.
    """
    schema = "id long, position int, neighbour long, distance double"
    keyed = points.select("id", "point", F.transform("point", lambda x: F.round(x, DECIMALS)).alias("_key"))
    searched = cut_lineage(top_n_per_group(keyed, ["_key"], [F.col("id")], n + 1))
    rows = searched.count()
    if not rows:
        return points.sparkSession.createDataFrame([], schema)
    cells = min(MAX_CELLS, -(-rows // CELL_ROWS))
    share = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53) < SAMPLED_PER_CELL * cells / rows
    cuts = Cuts.learn(_matrix(searched.filter(share).select("point").toArrow().column("point")), cells) if cells > 1 else Cuts.learn(np.zeros((0, 1)), 1)

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(cuts.locate(_matrix(column)).astype(np.int32))

    placed = searched.select("id", "point", cell_of("point").alias("cell"))
    # One row for each cell, at most twice MAX_CELLS.
    size = len(searched.select("point").first()[0])
    sides = [f(F.col("point")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(size)]
    boxes = placed.groupBy("cell").agg(*sides).toArrow().to_pandas().to_numpy(dtype=np.float64)
    names, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1 : size + 1], boxes[:, size + 1 :]

    @F.arrow_udf("array<int>")
    def within_reach(column: pa.Array, reach: pa.Array) -> pa.Array:
        asked, far = _matrix(column), reach.to_numpy(zero_copy_only=False)
        visited = []
        for start in range(0, len(asked), 256):
            total = np.zeros((len(asked[start : start + 256]), len(names)))
            for x, a, b in zip(asked[start : start + 256].T, low.T, high.T, strict=True):
                total += np.maximum(np.maximum(a[None, :] - x[:, None], x[:, None] - b[None, :]), 0) ** 2
            # Rounding must not leave out a cell whose box lies just at the reach.
            visited += [names[near] for near in np.sqrt(total) <= far[start : start + 256, None] * (1 + 1e-9) + 1e-12]
        return pa.array(visited, pa.list_(pa.int32()))

    reached = placed.groupBy("cell").applyInArrow(_own_reach(n), "id long, point array<double>, reach double")
    visits = cut_lineage(reached.withColumn("cells", within_reach("point", "reach")))
    visits = visits.select("id", "point", "reach", F.explode("cells").alias("cell"))
    blocks = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISIT_ROWS).cast("int").alias("blocks"))
    visitors = visits.join(F.broadcast(blocks), "cell").select(
        "id", "point", "reach", "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    hosts = placed.join(F.broadcast(blocks), "cell").select(
        "id", "point", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = hosts.groupBy("cell", "block").cogroup(visitors.groupBy("cell", "block")).applyInArrow(
        _compare(n), "id long, neighbour long, distance double")
    nearest = top_n_per_group(pairs, ["id"], [F.col("distance"), F.col("neighbour")], n)

    crowds = searched.groupBy("_key").agg(F.collect_list(F.struct("id", "point")).alias("_first")).filter(F.size("_first") > n)
    rest = keyed.join(crowds, "_key").filter(~F.exists("_first", lambda x: x["id"] == F.col("id")))

    def apart(other):
        return F.sqrt(F.aggregate(F.zip_with("point", other["point"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))

    others = F.slice(F.array_sort(F.transform("_first", lambda x: F.struct(apart(x).alias("distance"), x["id"].alias("neighbour")))), 1, n)
    crowded = rest.select("id", F.posexplode(others).alias("_at", "_other")).select(
        "id", (F.col("_at") + 1).alias("position"), "_other.neighbour", "_other.distance")
    columns = ["id", F.col("position").cast("int").alias("position"), "neighbour", "distance"]
    return nearest.select(columns).unionByName(crowded.select(columns))
