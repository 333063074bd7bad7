"""Group documents whose fingerprints differ in few bits.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles, so small edits flip few bits. Copies share one fingerprint and are
compared once. The distinct fingerprints are dealt into tiles by their number
of set bits; two fingerprints within the radius differ in that number by no
more than the radius, so only tiles that close are compared, every fingerprint
of one with every fingerprint of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.components import Forest, components
from chartlens.session import cut_lineage
from chartlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints of a tile on average; two tiles are in a task's memory at a time.
TILE = 65_536
#: Fingerprints of one tile that are compared with some of the other tile at a time.
BLOCK = 32

#: The eight bits of each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of UTF-8 text; 0 for one without words.

    Words are runs without ASCII white space with A-Z in lower case. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("lv,vb->lb", np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS)
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` as a signed 64-bit integer, 0 for null or empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_numpy(zero_copy_only=False)
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


def text_fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A function of a text column that gives the ``fp`` of ``fingerprints``, never null."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    # Known to be never null, it needs no check for null, which a join on it would otherwise run on rows that other joins drop.
    return lambda text: F.coalesce(of(text), F.lit(0).cast("long"))


def candidates(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and in ``right`` to compare with each other, all pairs within ``max_bits`` bits among them.

    Both sides are sorted by each of ``max_bits + 1`` parts of the 64 bits in turn, and a block of ``left`` meets the
    stretch of ``right`` with the same values of that part.
    """
    for bits in np.array_split(np.arange(64, dtype=np.uint64), max_bits + 1):
        part = np.bitwise_or.reduce(np.uint64(1) << bits)
        rows, others = np.argsort(left & part), np.argsort(right & part)
        values, sought = (right & part)[others], (left & part)[rows]
        first, end = np.searchsorted(values, sought, "left"), np.searchsorted(values, sought, "right")
        for start in range(0, len(left), BLOCK):
            block = slice(start, start + BLOCK)
            yield rows[block], others[first[start] : end[block][-1]]


def _compare(tiles: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links (a, b) that connect whatever the close fingerprints of one or two tiles connect."""
    sides = [(np.asarray(r.fps, dtype=np.int64).view(np.uint64), np.asarray(r.ids, dtype=np.int64)) for r in tiles.itertuples()]
    (left, _), (right, _) = sides[0], sides[-1]
    ids = np.concatenate([i for _, i in sides])
    shift = len(ids) - len(right)
    forest = Forest(len(ids))
    for rows, others in candidates(left, right, max_bits):
        a, b = np.nonzero(np.bitwise_count(left[rows, None] ^ right[others]) <= max_bits)
        a, b = rows[a], others[b] + shift
        if np.any(forest.root[a] != forest.root[b]):
            forest.link(a, b)
    linked = np.flatnonzero(forest.root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[forest.root[linked]]})


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ids whose ``fp`` differ in at most ``max_bits`` bits, thinned to what connects them.

    ``distinct`` has (fp, id) with every fingerprint once.
    """
    spark = distinct.sparkSession
    counted = distinct.withColumn("ones", F.bit_count("fp"))
    # A fingerprint has 0 to 64 set bits, so these are at most 65 rows.
    tiles = {r["ones"]: -(-r["n"] // TILE) for r in counted.groupBy("ones").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not tiles:
        return spark.createDataFrame([], "a long, b long")
    n_tiles = F.create_map(*[F.lit(int(x)) for pair in tiles.items() for x in pair])
    dealt = counted.withColumn("part", F.pmod(F.xxhash64("fp"), n_tiles[F.col("ones")]).cast("int"))
    filled = dealt.groupBy("ones", "part").agg(F.collect_list(F.struct("fp", "id")).alias("rows"))
    filled = filled.select("ones", "part", F.col("rows.fp").alias("fps"), F.col("rows.id").alias("ids"))
    own = F.struct(F.col("ones"), F.col("part"))
    others = F.flatten(F.transform(
        F.sequence(F.greatest(F.col("ones") - max_bits, F.lit(0)), F.least(F.col("ones") + max_bits, F.lit(64))),
        lambda ones: F.transform(F.sequence(F.lit(0), F.coalesce(n_tiles[ones], F.lit(0)).cast("int")),
                                 lambda part: F.struct(ones.alias("ones"), part.alias("part")))))
    pairs = filled.select("fps", "ids", own.alias("own"), F.explode(others).alias("other"))
    pairs = pairs.filter(F.col("other.part") < F.coalesce(n_tiles[F.col("other.ones")], F.lit(0)))
    keyed = pairs.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fps", "ids")
    return keyed.groupBy("low", "high").applyInPandas(lambda rows: _compare(rows, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits. Texts without words have fingerprint 0
    and link like any other. A row with a null doc_id takes part and gets the
    component of its fingerprint, null if no row with an id shares it.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("id")))
    linked = components(close_links(distinct.filter("id is not null"), max_bits))
    groups = distinct.join(linked, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
