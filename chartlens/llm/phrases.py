"""Find phrases whose words stand together more often than their parts explain.

Texts are parsed into chunks that start at words chosen by their hash, so equal
passages give equal chunks wherever they stand. Each chunk carries the next few
words along, and each phrase belongs to the chunk that holds its first word.
Phrases are then counted inside the distinct chunks only, weighted by how often
each chunk occurs.

A phrase can only be frequent if its shorter parts are. Hashes of short phrases
are counted first, and what cannot be frequent is left out before any text is
shuffled. Equal hashes let too much through, never too little; the phrases that
remain are counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.session import fresh_path
from chartlens.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
#: A longer phrase replaces its part if it has at least this percentage of the part's occurrences.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"

#: One word of so many starts a chunk.
CHUNK_WORDS = 16
#: Text that a task has as numpy arrays at a time.
SLICE_BYTES = 8_000_000
#: Hashes that one task counts, on average.
BUCKET_KEYS = 4_000_000
#: Bits of the filter that is sent to all tasks: 32 MB. With many more frequent phrases it lets more through.
FILTER_BITS = 2**28
#: Bits of the filter that one task sets.
SEGMENT_BITS = 2**16
#: Parts of a language's phrases that are ranked separately first.
RANKED_PARTS = 512

#: What a byte is: 0 part of a word, 1 white space, 2 punctuation or a line break, which no phrase spans.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\v\f\r")] = 2


@dataclass
class Words:
    """The words of several texts.

    ``ids`` numbers equal words alike. ``joined`` tells whether a phrase may go on to the next word, and ``text`` holds
    the words with one separator behind each of them, a space where it may and a line break where it may not.
    """

    text: bytes
    starts: np.ndarray
    ids: np.ndarray
    joined: np.ndarray
    row: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        kinds = KINDS[data]
        inside = kinds == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        breaks = np.cumsum(kinds == 2)
        joined = np.zeros(len(starts), dtype=bool)
        joined[:-1] = breaks[starts[1:]] == breaks[ends[:-1] - 1]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[inside])])
        coded = words.dictionary_encode()
        inside[ends] = True
        spaced = data.copy()
        spaced[ends] = np.where(joined, ord(" "), ord("\n"))
        rows = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        return cls(spaced[inside].tobytes(), offsets + np.arange(len(offsets)), coded.indices.to_numpy().astype(np.int64), joined,
                   np.searchsorted(rows, starts, side="right") - 1, coded.dictionary)

    def hashes(self) -> np.ndarray:
        """A hash of each word of the vocabulary."""
        return np.array([xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()], dtype=np.uint64)

    def phrase(self, first: int, n: int) -> bytes:
        return self.text[self.starts[first] : self.starts[first + n] - 1]


def parse(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, chunk, own, count): the distinct chunks of the texts and how often each occurs.

    A chunk has ``own`` words, then up to ``max_words`` - 1 more for the phrases that start among the former.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = Words.of([(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()])
            n = len(words.ids)
            if not n:
                continue
            chosen = (words.hashes() % CHUNK_WORDS == 0)[words.ids]
            first = np.flatnonzero(chosen | (np.diff(words.row, prepend=-1) > 0))
            after = np.append(first[1:], n)
            end, goes_on = after.copy(), np.ones(len(first), dtype=bool)
            for _ in range(max_words - 1):
                goes_on &= words.joined[end - 1]
                end += goes_on
            chunks = [words.text[a:b] for a, b in zip(words.starts[first].tolist(), (words.starts[end] - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(words.row[first])), pa.array(chunks, pa.binary()).cast(pa.string()),
                 pa.array((after - first).astype(np.int32))], names=["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return rows.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("count"))


@dataclass
class Phrases:
    """The distinct phrases of ``n`` words in some chunks: a place of each, its hash and its weighted count."""

    n: int
    first: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def _phrases(batch: pa.RecordBatch, words: Words, max_words: int, frequent: np.ndarray | None, filtered: int) -> Iterator[Phrases]:
    """Phrases of one to ``max_words`` words; those whose parts of up to ``filtered`` words miss the filter are left out."""
    row = words.row
    place = np.arange(len(row)) - np.searchsorted(row, row)
    own = place < batch.column("own").to_numpy()[row]
    weights = batch.column("count").to_numpy()[row]
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x.encode(), 1) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    word_hashes = words.hashes()
    # Places where a phrase of n words starts, the number of that phrase, and its hash.
    at, group, hashes = np.arange(len(row)), langs.indices.to_numpy()[row].astype(np.int64), seeds
    for n in range(1, max_words + 1):
        if n > 1:
            # Both the phrase without its last word and the one without its first must have passed.
            known = np.full(len(row) + 1, -1)
            known[at] = group
            at = at[words.joined[at + n - 2]]
            at = at[known[at + 1] >= 0]
            group = known[at]
        last = words.ids[at + n - 1]
        keys, some, new = np.unique(group * len(word_hashes) + last, return_index=True, return_inverse=True)
        hashes = (hashes[group[some]] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) + word_hashes[last[some]]
        hashes ^= hashes >> np.uint64(29)
        group = new
        counts = np.bincount(group[own[at]], weights=weights[at[own[at]]], minlength=len(keys)).astype(np.int64)
        if frequent is not None and n <= filtered:
            spots = hashes % np.uint64(FILTER_BITS)
            passed = (frequent[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 > 0
        else:
            passed = np.ones(len(keys), dtype=bool)
        wanted = passed & (counts > 0)
        yield Phrases(n, at[some][wanted], hashes[wanted], counts[wanted])
        at, group = at[passed[group]], group[passed[group]]


def _filter_of(chunks: DataFrame, n_words: int, lengths: tuple[int, ...], min_count: int, frequent, filtered: int) -> np.ndarray:
    """Bits set at the hashes of all phrases of these ``lengths`` that occur ``min_count`` times or more."""
    buckets = max(1, -(-n_words // BUCKET_KEYS))
    small = np.min_scalar_type(min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk", SLICE_BYTES):
            words = Words.of(batch.column("chunk").cast(pa.binary()).to_pylist())
            found = [p for p in _phrases(batch, words, max(lengths), frequent and frequent.value, filtered) if p.n in lengths]
            hashes, counts = np.concatenate([p.hashes for p in found]), np.concatenate([p.counts for p in found])
            # A phrase with min_count occurrences here is frequent whatever the others say.
            counts = np.minimum(counts, min_count).astype(small)
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            filled = np.flatnonzero(np.diff(ends, prepend=0))
            cut = [order[a:b] for a, b in zip((np.append(0, ends[:-1]))[filled], ends[filled], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled), pa.array([hashes[c].tobytes() for c in cut], pa.binary()), pa.array([counts[c].tobytes() for c in cut], pa.binary())],
                names=["bucket", "hashes", "counts"])

    def frequent_spots(table: pa.Table) -> pa.Table:
        hashes, some = np.unique(np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64), return_inverse=True)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), small)
        hashes = hashes[np.bincount(some, weights=counts, minlength=len(hashes)) >= min_count]
        return pa.table({"spot": np.unique(hashes % np.uint64(FILTER_BITS)).astype(np.int64)})

    def bits(table: pa.Table) -> pa.Table:
        spots = table.column("spot").to_numpy()
        segment = np.zeros(SEGMENT_BITS, dtype=np.uint8)
        segment[spots % SEGMENT_BITS] = 1
        return pa.table({"segment": [int(spots[0]) // SEGMENT_BITS], "bits": pa.array([np.packbits(segment, bitorder="little").tobytes()], pa.binary())})

    spots = chunks.mapInArrow(count, "bucket long, hashes binary, counts binary").groupBy("bucket").applyInArrow(frequent_spots, "spot long")
    segments = spots.distinct().groupBy((F.col("spot") / SEGMENT_BITS).cast("long")).applyInArrow(bits, "segment long, bits binary")
    found = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    # At most FILTER_BITS / SEGMENT_BITS rows, whatever the number of texts.
    for segment in segments.collect():
        start = segment["segment"] * SEGMENT_BITS // 8
        found[start : start + SEGMENT_BITS // 8] = np.frombuffer(segment["bits"], np.uint8)
    return found


def frequent_phrases(chunks: DataFrame, n_words: int, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n, count): the phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    ``chunks`` comes from ``parse`` and is read several times, so it should be a stored table; ``n_words`` is about the
    number of its words.
    """
    context = chunks.sparkSession.sparkContext
    short = min(2, max_words)
    frequent = context.broadcast(_filter_of(chunks, n_words, tuple(range(1, short + 1)), min_count, None, 0))
    if max_words > short:
        longer = _filter_of(chunks, n_words, tuple(range(short + 1, max_words + 1)), min_count, frequent, short)
        frequent = context.broadcast(frequent.value | longer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk", SLICE_BYTES):
            words = Words.of(batch.column("chunk").cast(pa.binary()).to_pylist())
            for found in _phrases(batch, words, max_words, frequent.value, max_words):
                texts = [words.phrase(i, found.n) for i in found.first.tolist()]
                lang = batch.column("lang").take(pa.array(words.row[found.first]))
                yield pa.RecordBatch.from_arrays(
                    [lang, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.full(len(texts), found.n, np.int32)), pa.array(found.counts)],
                    names=["lang", "phrase", "n", "count"])

    counted = chunks.mapInArrow(count, "lang string, phrase string, n int, count long").groupBy("lang", "phrase", "n")
    return counted.agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)


def collocations(
    docs: DataFrame, *, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together most.

    Texts count in lower case (A-Z only) and are cut at punctuation and line breaks, which no phrase spans; words are
    the runs between spaces and tabs. ``a`` counts a phrase of 2 to ``max_words`` words, ``l`` and ``r`` its two parts
    where they explain it best, and ``n`` all words of the language. ``score`` is 2,000,000 a / (l + r) rounded down.
    Phrases with fewer than ``min_count`` occurrences are left out, and so are those of which a longer one covers
    ``covered_percent`` percent. Ties go to the more frequent phrase, then to the first in byte order.

    Documents without a language form one of their own. Null and empty texts hold no words, repeated rows count each
    time, and other columns are ignored. The distinct chunks are kept below the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "phrase-chunks")
    parse(docs, max_words).write.parquet(path)
    chunks = spark.read.parquet(path)
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("count")).alias("n"), F.sum("own").alias("distinct"))
    n_words = sizes.agg(F.sum("distinct")).first()[0] or 0
    path = fresh_path(spark, "frequent-phrases")
    frequent_phrases(chunks, n_words, max_words, min_count).write.parquet(path)
    found = spark.read.parquet(path)

    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    long = found.filter("n > 1").select("lang", "phrase", "n", F.col("count").alias("a"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n") - F.col("k")).alias("right"))
    counts = found.select("lang", "phrase", "count")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = long.withColumn("m", F.explode(F.sequence(F.lit(2), F.greatest(F.col("n") - 1, F.lit(2))))).filter("m < n")
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("m") + 1)))
    covers = inner.groupBy("lang", part(F.col("start"), F.col("m")).alias("phrase")).agg(F.max("a").alias("cover"))
    kept = scored.join(covers, ["lang", "phrase"], "left")
    kept = kept.filter(F.expr(f"cover is null or 100 * cast(cover as decimal(20, 0)) < {covered_percent} * cast(a as decimal(20, 0))"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    rows = kept.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return best.join(sizes.select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
