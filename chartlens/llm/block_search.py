"""Exact search for the largest inner products, block by block.

Vectors become whole numbers, and similar ones are laid side by side in ranges
of blocks. Each block keeps the largest and smallest value of every component:
together they give the highest score that any of its vectors can have with a
query. A query goes through the blocks from the highest such bound down, scores
whole blocks, and stops where no bound reaches the last of its best scores.

Queries travel in batches of similar ones. A batch first searches one range of
its own surroundings; the scores found there tell which other ranges to visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm.vectors import matrix, sample
from chartlens.session import fresh_path
from chartlens.sources.tables import read_table

TOP = 20
#: A component x counts as floor(SCALE * x).
SCALE = 64
BLOCK_ROWS = 256
#: Vectors in a range, on average, and queries in a batch.
RANGE_ROWS = 8192
BATCH_QUERIES = 512
#: Batches that one task compares with a range, on average.
TASK_BATCHES = 1024
#: Places around which vectors are gathered, at most, and the sampled vectors for each that they are learned from.
MAX_PLACES = 1024
PLACE_SAMPLE = 16

#: Below every score, with room to change its sign.
LOWEST = -np.iinfo(np.int64).max
PACKED = "place int, part int, ids binary, points binary, kind string"


def whole(scale: int = SCALE, column: str = "embedding") -> Column:
    """The components as whole numbers."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * scale))


def complete(column: str = "embedding") -> Column:
    """Whether a vector is not null and holds no null or non-finite component."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _places(seen: np.ndarray, n: int) -> np.ndarray:
    """``n`` centres of sampled vectors."""
    centres = seen[np.linspace(0, len(seen) - 1, n).astype(int)]
    for _ in range(5 if n > 1 else 0):
        near = _nearest(seen, centres)
        sizes = np.bincount(near, minlength=n)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, seen)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _pack(table: pa.Table) -> pa.Table:
    """One row of all ids and vectors of a group, similar ones side by side in blocks; a block is in order of ids."""
    ids, points = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
    seeds = points[:: BLOCK_ROWS] if len(points) else points
    order = np.lexsort((ids, _nearest(points, seeds)))
    order = order[np.lexsort((ids[order], np.arange(len(ids)) // BLOCK_ROWS))]
    kind = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
    return pa.table({
        "place": table.column("place")[:1], "part": table.column("part")[:1], "ids": pa.array([ids[order].tobytes()], pa.binary()),
        "points": pa.array([points[order].astype(kind).tobytes()], pa.binary()), "kind": [kind.str]})


def _packed(df: DataFrame, rows: int) -> DataFrame:
    """Vectors with their ``place``, packed into rows of about ``rows`` vectors of one place."""
    # One row for each place, at most MAX_PLACES.
    sizes = {r["place"]: -(-r["count"] // rows) for r in df.groupBy("place").count().collect()}
    if not sizes:
        return df.sparkSession.createDataFrame([], PACKED)
    parts = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    dealt = df.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("place")]).cast("int"))
    return dealt.groupBy("place", "part").applyInArrow(_pack, PACKED)


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    return ids, np.frombuffer(row[prefix + "points"], np.dtype(row[prefix + "kind"])).reshape(len(ids), -1)


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """Double precision where it holds all inner products exactly, 64-bit integers where it might not."""
    wide = [a.astype(np.float64) for a in arrays]
    largest = np.prod([np.abs(a).max(initial=0) for a in wide]) * arrays[0].shape[1]
    return wide if largest < 2**53 else [a.astype(np.int64) for a in arrays]


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The highest score that a vector between ``low`` and ``high`` can have with each query."""
    return (np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T).astype(np.int64)


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, n: int, last: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``n`` of ``points`` for each query, best first; unused places have the score LOWEST.

    Only those better than ``last`` count, the score and id of the best ones known of from elsewhere. Of equal scores,
    the smaller id is better.
    """
    queries, points = _exact(queries, points)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    bounds = _bounds(queries, np.maximum.reduceat(points, starts), np.minimum.reduceat(points, starts))
    smallest = np.minimum.reduceat(ids, starts)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores, found = np.full((len(queries), n), LOWEST), np.full((len(queries), n), np.iinfo(np.int64).max)
    score, vec = (a.copy() for a in last)
    everyone = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[:, step]
        bound = bounds[everyone, block]
        if (bound < score).all():
            break
        asking = (bound > score) | ((bound == score) & (smallest[block] < vec))
        for b in np.unique(block[asking]):
            who = np.flatnonzero(asking & (block == b))
            some = slice(starts[b], starts[b] + BLOCK_ROWS)
            new = (queries[who] @ points[some].T).astype(np.int64)
            new[query_ids[who, None] == ids[some]] = LOWEST
            best = np.argsort(-new, axis=1, kind="stable")[:, :n]
            new, names = np.take_along_axis(new, best, axis=1), ids[some][best]
            new[(new < score[who, None]) | ((new == score[who, None]) & (names >= vec[who, None]))] = LOWEST
            new, names = np.hstack([scores[who], new]), np.hstack([found[who], names])
            best = np.lexsort((names, -new), axis=1)[:, :n]
            scores[who], found[who] = np.take_along_axis(new, best, axis=1), np.take_along_axis(names, best, axis=1)
            full = who[scores[who, -1] > LOWEST]
            score[full], vec[full] = scores[full, -1], found[full, -1]
    return scores, found


def top_products(vectors: DataFrame, queries: DataFrame, n: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``n`` rows of ``vectors`` with the largest inner product with each query.

    Both have (vec_id, embedding); a component x counts as floor(scale * x), and scores must fit 64 bits. A query does
    not find rows with its own vec_id; ties go to the smaller vec_id; fewer candidates give fewer rows. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows without an id. All vectors must have the
    same length. The blocks are kept below the shared checkpoint folder.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return df.filter(complete() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole(scale).alias("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    n_rows = vectors.count()
    if not n_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_places = min(MAX_PLACES, -(-n_rows // RANGE_ROWS))
    seen = sample(vectors, "vec_id", n_rows, PLACE_SAMPLE * n_places) if n_places > 1 else np.zeros((1, 1))
    centres = _places(seen, min(n_places, len(seen)))

    @F.arrow_udf("int")
    def place(embeddings: pa.Array) -> pa.Array:
        points = matrix(embeddings)
        return pa.array(_nearest(points, centres) if len(centres) > 1 else np.zeros(len(points)), pa.int32())

    path = fresh_path(spark, "vector-blocks")
    _packed(vectors.withColumn("place", place("embedding")), RANGE_ROWS).write.parquet(path)
    ranges = spark.read.parquet(path)
    path = fresh_path(spark, "query-batches")
    _packed(queries.withColumn("place", place("embedding")), BATCH_QUERIES).write.parquet(path)
    batches = spark.read.parquet(path).withColumnsRenamed({c: f"query_{c}" for c in ["ids", "points", "kind"]})
    n_parts = {r["place"]: r["n"] for r in ranges.groupBy("place").agg((F.max("part") + 1).alias("n")).collect()}
    lots = max(1, -(-batches.count() // TASK_BATCHES))

    batch_type = pa.struct([("place", pa.int32()), ("part", pa.int32())])
    matched = pa.schema([("batch", batch_type), ("last_score", pa.binary()), ("last_id", pa.binary()),
                         *((c, pa.list_(pa.int64())) for c in ["query_id", "vec_id", "score"])])

    def compare(pairs: DataFrame) -> DataFrame:
        """What the batches of ``pairs`` find in the range that each is paired with."""
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for b in rows for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
                query_ids, questions = _unpack(row, "query_")
                last = tuple(np.frombuffer(row[c], np.int64) for c in ["last_score", "last_id"])
                scores, found = search(query_ids, questions, *_unpack(row), n, last)
                at, _ = np.nonzero(scores > LOWEST)
                full = scores[:, -1] > LOWEST
                last = np.where(full, scores[:, -1], last[0]), np.where(full, found[:, -1], last[1])
                yield pa.RecordBatch.from_pydict({
                    "batch": [row["batch"]], "last_score": [last[0].tobytes()], "last_id": [last[1].tobytes()],
                    "query_id": [query_ids[at]], "vec_id": [found[scores > LOWEST]], "score": [scores[scores > LOWEST]]}, matched)

        # Each pair is much work for its size, so the number of tasks is set here and not left to the size of the data.
        tasks = 2 * lots * sum(n_parts.values())
        lot = F.pmod(F.xxhash64("batch"), F.lit(lots)).cast("int")
        sides = [pairs.withColumn("lot", lot), ranges.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))]
        joined = sides[0].repartition(tasks, "place", "part", "lot").join(sides[1].repartition(tasks, "place", "part", "lot").hint("merge"), ["place", "part", "lot"])
        return joined.drop("lot").mapInArrow(run, "batch struct<place:int,part:int>, last_score binary, last_id binary, "
                                                  "query_id array<long>, vec_id array<long>, score array<long>")

    parts = F.create_map(*[F.lit(x) for pair in n_parts.items() for x in pair])
    nothing = [F.expr(f"unhex(repeat('{np.int64(x).tobytes().hex()}', cast(length(query_ids) / 8 as int)))") for x in (LOWEST, np.iinfo(np.int64).max)]
    asked = batches.select(F.struct("place", "part").alias("batch"), "query_ids", "query_points", "query_kind")
    home = asked.select("*", nothing[0].alias("last_score"), nothing[1].alias("last_id"), F.col("batch.place").alias("place"),
                        F.pmod(F.col("batch.part"), F.coalesce(parts[F.col("batch.place")], F.lit(1))).cast("int").alias("part"))
    path = fresh_path(spark, "first-matches")
    compare(home).write.parquet(path)
    first = spark.read.parquet(path)

    boxes = _boxes(ranges)
    known = home.drop("last_score", "last_id").join(first.select("batch", "last_score", "last_id"), "batch", "left")
    known = known.withColumns({"last_score": F.coalesce("last_score", nothing[0]), "last_id": F.coalesce("last_id", nothing[1])})

    @F.arrow_udf("array<int>")
    def promising(points: pa.Array, kinds: pa.Array, scores: pa.Array) -> pa.Array:
        """Places that may hold a better match for some query of a batch."""
        out = []
        for p, kind, s in zip(points.to_pylist(), kinds.to_pylist(), scores.to_pylist(), strict=True):
            last = np.frombuffer(s, np.int64)
            questions, high, low = np.frombuffer(p, np.dtype(kind)).reshape(len(last), -1), *boxes[1:]
            questions, both = _exact(questions, np.vstack([high, low]))
            bounds = _bounds(questions, both[: len(high)], both[len(high) :])
            out.append(boxes[0][(bounds >= last[:, None]).any(axis=0)].astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    visits = known.withColumnRenamed("place", "own_place").withColumnRenamed("part", "own_part")
    visits = visits.withColumn("place", F.explode(promising("query_points", "query_kind", "last_score")))
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("place")] - 1)))
    visits = visits.filter("place <> own_place or part <> own_part").drop("own_place", "own_part")
    pairs = first.unionByName(compare(visits)).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("pair")).select("pair.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def _boxes(ranges: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places, and the largest and smallest value of each component there."""
    def widest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in rows for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            _, points = _unpack(row)
            n = points.shape[1]
            yield pa.RecordBatch.from_pydict({"place": np.full(n, row["place"], np.int32), "component": np.arange(n, dtype=np.int32),
                                              "high": points.max(axis=0).astype(np.int64), "low": points.min(axis=0).astype(np.int64)})

    found = ranges.mapInArrow(widest, "place int, component int, high long, low long").groupBy("place", "component")
    # One row for each component of each place, of which there are MAX_PLACES at most.
    table = found.agg(F.max("high").alias("high"), F.min("low").alias("low")).toArrow().sort_by([("place", "ascending"), ("component", "ascending")])
    places = np.unique(table.column("place").to_numpy())
    high, low = (table.column(c).to_numpy().reshape(len(places), -1) for c in ["high", "low"])
    return places, high, low


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest whole-number inner product with every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
