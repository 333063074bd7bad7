"""Approximate nearest neighbours over learned partitions.

A sample's neighbour graph is cut into equal parts that keep neighbours
together. A small classifier learns from it in which parts a vector's
neighbours lie. Every row is indexed in its most probable part, and a query is
compared exactly with all rows of its several most probable parts. How many
parts that takes is measured: as few as find the wanted share of the true
neighbours of sampled queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm.vectors import matrix, sample, units, usable
from chartlens.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors that the partitions are learned from, at most (on average over hashes of their ids).
SAMPLE_ROWS = 6000
#: Rows of a part on average, and the largest number of parts.
PART_ROWS = 4096
MAX_PARTS = 1024
#: Rows of a part that one task compares with its queries.
BLOCK_ROWS = 1024
#: Share of the true neighbours of sampled queries that the chosen number of parts finds at least.
WANTED_RECALL = 0.97


@dataclass
class Router:
    """Gives each direction a score for every part; a query visits the ``visits`` best ones."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        directions = units(vectors)
        scores = np.hstack([directions, np.ones((len(directions), 1))]) @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def neighbour_graph(vectors: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rows with the largest inner product with each row, itself excluded."""
    near = np.empty((len(vectors), n), dtype=np.int64)
    for start in range(0, len(vectors), 512):
        scores = vectors[start : start + 512] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        near[start : start + 512] = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return near


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` of nearly equal size.

    Starts from slices along random directions. In each round the nodes, surest
    first, move to the part of most of their neighbours that still has room.
    """
    n = len(vectors)
    rng = np.random.default_rng(1)
    seeds = vectors[rng.choice(n, parts, replace=False)]
    votes = vectors @ seeds.T
    room = -(-n * 21 // (20 * parts))
    part = np.zeros(n, dtype=np.int64)
    for step in range(rounds):
        if step:
            votes = np.zeros((n, parts))
            np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
            np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        wishes = np.argsort(-votes, axis=1, kind="stable")
        left = np.full(parts, room)
        for node in np.argsort(-votes.max(axis=1), kind="stable").tolist():
            for wish in wishes[node].tolist():
                if left[wish]:
                    left[wish] -= 1
                    part[node] = wish
                    break
    return part


def train_router(vectors: np.ndarray, parts: int, n: int, recall: float = WANTED_RECALL) -> Router:
    """Learn ``parts`` partitions from sampled vectors and how many of them a query must visit for its ``n`` nearest."""
    if parts < 2 or len(vectors) <= 2 * parts:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    near = neighbour_graph(vectors, min(n, len(vectors) - 1))
    part = balanced_parts(vectors, near, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), near.shape[1]), part[near].ravel()), 1)
    wanted[np.arange(len(vectors)), part] += near.shape[1] / 2
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.hstack([units(vectors), np.ones((len(vectors), 1))])
    weights, mean, spread = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, 201):
        scores = inputs @ weights
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (wanted - likely / likely.sum(axis=1, keepdims=True)) / len(vectors)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    router = Router(weights, parts)
    ranked = router.ranked(vectors, parts)
    home = ranked[:, 0]
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], axis=1)
    needed = np.take_along_axis(place, home[near], axis=1).ravel()
    router.visits = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def nearest(vectors: DataFrame, queries: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``n`` rows of ``vectors`` with the largest inner product with each query.

    Both have (vec_id, embedding). A query is no neighbour of its own; ties go
    to the smaller vec_id; fewer candidates give fewer rows. Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do
    rows without an id. All vectors must have the same length.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    vectors, queries = clean(vectors), clean(queries)
    n_rows = vectors.count()
    if not n_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = min(MAX_PARTS, -(-n_rows // PART_ROWS))
    seen = sample(vectors, "vec_id", n_rows, SAMPLE_ROWS)
    router = train_router(seen, parts, n)
    home = router.ranked(seen, 1)[:, 0] if len(seen) else np.zeros(0, dtype=np.int64)

    def route(visits: int):
        @F.arrow_udf("array<int>")
        def ranked(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.ranked(matrix(embeddings), visits).astype(np.int32).tolist(), pa.list_(pa.int32()))

        return ranked("embedding")

    @F.arrow_udf("double")
    def floor(embeddings: pa.Array) -> pa.Array:
        """A score that n other rows of a query's parts reach for certain: sampled rows do, one of which may be its own."""
        questions = matrix(embeddings)
        found = np.full(len(questions), -np.inf)
        for start in range(0, len(questions) if len(seen) > n else 0, 512):
            part = questions[start : start + 512]
            visited = np.zeros((len(part), router.weights.shape[1]), dtype=bool)
            np.put_along_axis(visited, router.ranked(part, router.visits), True, axis=1)
            scores = np.where(visited[:, home], part @ seen.T, -np.inf)
            found[start : start + 512] = np.partition(scores, -n - 1, axis=1)[:, -n - 1]
        return pa.array(found)

    rows = vectors.withColumn("part", route(1)[0])
    # One row for each part, at most MAX_PARTS.
    sizes = {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in rows.groupBy("part").count().collect()}
    blocks = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("part")]).cast("int"))
    asked = queries.withColumn("floor", floor("embedding")).withColumn("part", F.explode(route(router.visits))).filter(F.map_contains_key(blocks, F.col("part")))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)))

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if candidates.num_rows and wanted.num_rows:
            ids, query_ids = (t.column("vec_id").to_numpy() for t in (candidates, wanted))
            floors = wanted.column("floor").to_numpy()
            points, questions = matrix(candidates.column("embedding")), matrix(wanted.column("embedding"))
            for start in range(0, len(questions), 512):
                part = questions[start : start + 512]
                scores = part @ points.T
                scores[query_ids[start : start + 512, None] == ids[None, :]] = -np.inf
                last = np.partition(scores, -min(n, len(ids)), axis=1)[:, -min(n, len(ids))]
                last = np.maximum(last, floors[start : start + 512])
                # Rounding may differ between equal vectors, so near ties with the last one are kept and scored again.
                row, at = np.nonzero((scores >= last[:, None] - 1e-9 * np.abs(last[:, None])) & np.isfinite(scores))
                found.append((query_ids[start + row], ids[at], (part[row] * points[at]).sum(axis=1)))
        query, vec, score = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    pairs = rows.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
