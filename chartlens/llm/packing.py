"""Pack documents into training sequences of a fixed number of tokens.

Documents above a third of the capacity fit at most twice into one sequence,
so they are matched in pairs, each with the largest partner that still fits.
The smaller ones then go, largest first, into the tightest gap that takes
them. Only the number of documents of each length matters for this, at most
``capacity`` numbers: the driver plans on these counts, and Spark gives every
document its place from its rank among the documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.word_ids import encoder, vocabulary_path
from chartlens.session import cut_lineage
from chartlens.sources.tables import read_table

CAPACITY = 2048
#: Documents of one length are ranked in this many parts.
RANK_PARTS = 64

RUN_SCHEMA = "length long, first_rank long, last_rank long, first_bin long, per_bin long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, ids): every document's token ids with ``end_id`` after them.

    ``ids`` are little-endian unsigned 32-bit integers. Only documents longer
    than ``capacity`` are cut, into full pieces and a shorter last one. A null
    or empty text has the end id alone. Rows with a null or repeated doc_id
    are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            end = np.array([end_id], dtype="<u4")
            rows, pieces, starts, parts = [], [], [], []
            for row in range(batch.num_rows):
                own = np.concatenate([ids[bounds[row] : bounds[row + 1]], end])
                for piece, start in enumerate(range(0, len(own), capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    parts.append(own[start : start + capacity].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "piece", "start", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, ids binary"
    )


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go, as rows of ``RUN_SCHEMA``.

    Documents of one length with ranks in [first_rank, last_rank) fill bins
    from ``first_bin`` on, ``per_bin`` to a bin, from ``first_offset`` on.
    """
    left = {size: n for size, n in counts.items() if n}
    given: dict[int, int] = defaultdict(int)
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)
    gaps: list[int] = []
    runs = []
    bins = 0

    def place(size: int, n: int, first_bin: int, per_bin: int, gap: int) -> None:
        runs.append((size, given[size], given[size] + n, first_bin, per_bin, capacity - gap))
        given[size] += n
        left[size] -= n

    def leave(gap: int, first_bin: int, n: int) -> None:
        if gap and n:
            if not open_bins[gap]:
                insort(gaps, gap)
            open_bins[gap].append((first_bin, n))

    large = sorted(size for size in left if 3 * size > capacity)
    for size in reversed(large):
        at = bisect_left(large, min(size, capacity - size) + 1) - 1
        while left[size]:
            while at >= 0 and left[large[at]] < 1 + (large[at] == size):
                at -= 1
            partner = large[at] if at >= 0 else 0
            n = left[size] // 2 if partner == size else min(left[size], left[partner]) if partner else left[size]
            place(size, n, bins, 1, capacity)
            if partner:
                place(partner, n, bins, 1, capacity - size)
            leave(capacity - size - partner, bins, n)
            bins += n

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                n = -(-left[size] // (capacity // size))
                leave(capacity, bins, n)
                bins += n
                continue
            gap = gaps[at]
            first_bin, n = open_bins[gap].pop()
            if not open_bins[gap]:
                gaps.pop(at)
            per_bin = min(gap // size, left[size])
            used = min(n, left[size] // per_bin)
            place(size, used * per_bin, first_bin, per_bin, gap)
            leave(gap, first_bin + used, n - used)
            leave(gap - per_bin * size, first_bin, used)
    return runs


def pack(items: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a ``length`` from 1 to ``capacity``.

    Each sequence is filled from offset 0 without gaps. ``order`` names the
    columns that tell items of one length apart; rows equal in them and in
    length are interchangeable. An empty input gives an empty result.
    """
    spark = items.sparkSession
    items = cut_lineage(items.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS))))
    by_part = cut_lineage(items.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_bins(counts, capacity), RUN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_rank") - F.col("first_rank")
    return (
        items.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1)
        # At most capacity x RANK_PARTS rows, and a few runs for each length.
        .join(F.broadcast(before), ["length", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(runs.withColumnRenamed("length", "_length")),
              (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank"))
              & (F.col("_rank") < F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_bin") + F.floor(place / F.col("per_bin")))
        .withColumn("offset", F.col("first_offset") + place % F.col("per_bin") * F.col("length"))
        .drop("_part", "_rank", "_before", "_length", *[c.split()[0] for c in RUN_SCHEMA.split(", ")[1:]])
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack documents; one row per piece with a checksum in place of its ids."""
    pieces = token_pieces(docs, tokenizer or vocabulary_path())
    digests = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                            F.crc32("ids").alias("ids_crc32"))
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
