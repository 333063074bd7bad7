"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words. It is repeated if the same
words also stand in a document with a smaller id, and all its words go.

Comparing windows one by one would send every word of the corpus many times.
Instead, each window is sent to the bucket of its smallest short shingle, the
minimiser. Neighbouring windows mostly share it and travel as one string. A
bucket receives every window with its minimisers, so sorting the windows there
finds the first document of each. Very common minimisers would fill a bucket;
they are counted over all texts, and their windows travel singly, each to a
bucket of its own content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.edits import edit_texts, keyed_texts
from chartlens.session import cut_lineage
from chartlens.sources.tables import read_table

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
#: Bytes of text whose windows a bucket gets on average.
BUCKET_BYTES = 4_000_000
#: Bytes of text that are cut into strings at a time.
SLICE_BYTES = 3_000_000
#: Share of all strings from which on a minimiser is common.
COMMON_SHARE = 0.001
#: Bytes of a bucket's strings whose words are hashed at a time.
HASHED_BYTES = 1_000_000

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, dtype=np.uint64)]))[:n]


@dataclass
class Words:
    """Words of several texts, one after the other with a space after each."""

    text: bytes
    #: Where each word starts, and the length of ``text`` at the end.
    starts: np.ndarray
    #: Number of the first word of each text, and the number of all words at the end.
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes | None]) -> Words:
        """Words are runs without ASCII white space; null has none."""
        spaced = [b" ".join([*(text or b"").split(), b""]) for text in texts]
        return cls.spaced(b"".join(spaced), np.cumsum([0, *map(len, spaced)]))

    @classmethod
    def spaced(cls, text: bytes, bounds: np.ndarray) -> Words:
        """``bounds``: where each text starts in ``text``, and where the last one ends."""
        starts = np.append(0, np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x20) + 1)
        return cls(text, starts, np.searchsorted(starts, bounds))

    def hashes(self) -> np.ndarray:
        """A 128-bit hash of each word, as two numbers."""
        ends = pa.py_buffer(self.starts.astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(self.starts) - 1, [None, ends, pa.py_buffer(self.text)]).dictionary_encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_pylist()))
        return np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)[words.indices.to_numpy()]

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie within one text."""
        last = np.repeat(self.firsts[1:], np.diff(self.firsts)) - size
        return np.flatnonzero(np.arange(len(last)) <= last)


def _rolling(hashes: np.ndarray, at: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """A hash of the ``size`` words from each position ``at`` on."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(base, len(hashes)))])
    inverse = np.uint64(pow(int(base), -1, 2**64))
    return _mix((sums[at + size] - sums[at]) * _powers(inverse, len(hashes) + 1)[at])


def _minimisers(words: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes, and the smallest shingle hash of each window."""
    hashes = words.hashes()[:, 0]
    if not len(at):
        return hashes, np.zeros(0, dtype=np.uint64)
    low = _rolling(hashes, np.arange(len(hashes) - MINIMISER_WORDS + 1), MINIMISER_WORDS, BASES[1])
    width, span = size - MINIMISER_WORDS + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return hashes, np.minimum(low[at], low[at + width - span])


def _strings(words: Words, size: int, common: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that travel together: first and last window, minimiser and bucket."""
    at = words.windows(size)
    hashes, low = _minimisers(words, at, size)
    single = np.isin(low, common)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (np.diff(at) != 1) | single[1:]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    route = low[first]
    alone = single[first]
    route[alone] = _rolling(hashes, at[first[alone]], size, BASES[0])
    return at[first], at[last], low[first], (_mix(route) % np.uint64(buckets)).astype(np.int64)


def _common_minimisers(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """All minimisers of at least ``COMMON_SHARE`` of the strings of all texts, and the bytes of all texts.

    Each slice of the texts reports the minimisers of at least half that share of its own strings. What it leaves out of
    a minimiser's count is less than half that share, so half of it in reports is enough to find every common one.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = Words.of(batch.column("text").cast(pa.binary()).to_pylist())
            _, _, low, _ = _strings(words, size, np.zeros(0, np.uint64), 1)
            values, counts = np.unique(low, return_counts=True)
            often = counts >= COMMON_SHARE / 2 * len(low)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                 pa.array([len(low), *counts[often].tolist()], pa.int64()), pa.array([len(words.text), *[0] * int(often.sum())], pa.int64())],
                names=["low", "n", "bytes"])

    found = docs.select("text").mapInArrow(count, "low long, n long, bytes long")
    counted = cut_lineage(found.groupBy("low").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")))
    total = counted.filter("low is null").first()
    if total is None:
        return np.zeros(0, dtype=np.uint64), 0
    # At most 2 / COMMON_SHARE rows.
    rows = counted.filter(F.col("low").isNotNull() & (F.col("n") >= max(3, COMMON_SHARE / 2 * total["n"]))).select("low").collect()
    return np.array([r["low"] for r in rows], dtype=np.int64).view(np.uint64), total["bytes"]


def _pack(docs: DataFrame, size: int, common: np.ndarray, buckets: int) -> DataFrame:
    """(bucket, docs, keys, firsts, texts): the strings of each bucket, compressed; and in bucket -1 the strings that
    repeat one of an earlier document nearby, whose windows need no further look."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            words = Words.of(batch.column("text").cast(pa.binary()).to_pylist())
            first, last, _, bucket = _strings(words, size, common, buckets)
            text, starts = words.text, words.starts
            strings = [text[a:b] for a, b in zip(starts[first].tolist(), (starts[last + size] - 1).tolist(), strict=True)]
            row = np.searchsorted(words.firsts, first, side="right") - 1
            seen: dict[bytes, int] = {}
            firsts_seen = np.fromiter(map(seen.setdefault, strings, ids[row].tolist()), dtype=np.int64, count=len(strings))
            bucket[firsts_seen < ids[row]] = -1
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-2))
            first = first - words.firsts[row]
            lengths = last - words.firsts[row] - first + size
            found = []
            for a, b in zip(cuts, [*cuts[1:], len(order)], strict=False):
                own = order[a:b]
                repeated = bucket[own[0]] < 0
                payload = lengths[own].astype("<i8").tobytes() if repeated else b"\n".join([strings[i] for i in own.tolist()])
                at = row[own]
                found.append((int(bucket[own[0]]), *(squeeze(x.tobytes()) for x in (ids[at], keys[at], first[own])), squeeze(payload)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 5, [pa.int64(), *[pa.binary()] * 4], strict=True)],
                names=["bucket", "docs", "keys", "firsts", "texts"])

    return docs.mapInArrow(pack, "bucket long, docs binary, keys binary, firsts binary, texts binary")


SPANS = "doc_id long, text_key long, first long, last long"


def _spans(ids: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": ids, "text_key": keys, "first": first.astype(np.int64), "last": last.astype(np.int64)})


def _windows(records: pa.Table, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Two hashes, doc_id, text_key and first word of all windows in packed strings, a bounded part at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    lines, notes, held = [], [], 0
    for i in range(records.num_rows):
        *note, text = (expand(records.column(c)[i].as_py()) for c in ("docs", "keys", "firsts", "texts"))
        lines.append(text)
        notes.append([np.frombuffer(x, dtype=np.int64) for x in note])
        held += len(text)
        if held < HASHED_BYTES and i + 1 < records.num_rows:
            continue
        text = b"\n".join([*lines, b""])
        bounds = np.append(0, np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x0A) + 1)
        words = Words.spaced(text.replace(b"\n", b" "), bounds)
        ids, keys, firsts = (np.concatenate(c) for c in zip(*notes, strict=True))
        at = words.windows(size)
        row = np.searchsorted(words.firsts, at, side="right") - 1
        low, high = (_rolling(h, at, size, b) for h, b in zip(words.hashes().T, BASES, strict=True))
        yield low, high, ids[row], keys[row], firsts[row] + at - words.firsts[row]
        lines, notes, held = [], [], 0


def _find_repeats(table: pa.Table, size: int) -> pa.Table:
    """Spans of words in a bucket's windows that an earlier document holds too."""
    low, high, ids, keys, at = (np.concatenate(c) for c in zip(*_windows(table, size), strict=True))
    order = np.argsort(low)
    same = np.diff(low[order]) == 0
    if np.any(same & (np.diff(high[order]) != 0)):
        order = np.lexsort((high, low))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
    earliest = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = np.sort(order[ids[order] > earliest])
    ids, keys, at = ids[repeated], keys[repeated], at[repeated]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(keys) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return _spans(ids[first], keys[first], at[first], at[last] + size)


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_key, first, last): words [first, last) of repeated windows; spans may overlap.

    ``docs`` has (doc_id, text, text_key), where ``text_key`` tells texts under one id apart.
    """
    common, n_bytes = _common_minimisers(docs, size)
    buckets = max(1, -(-n_bytes // BUCKET_BYTES))

    def search(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= 0:
            return _find_repeats(table, size)
        expand = zstandard.ZstdDecompressor().decompress
        rows = [[np.frombuffer(expand(x.as_py()), dtype=np.int64) for x in table.column(c)] for c in ("docs", "keys", "firsts", "texts")]
        ids, keys, first, length = (np.concatenate(c) for c in rows)
        return _spans(ids, keys, first, first + length)

    packed = _pack(docs, size, common, buckets)
    # Strings that need no search are spread by their own content.
    salted = packed.withColumn("salt", F.when(F.col("bucket") < 0, F.xxhash64("docs")).otherwise(0))
    return salted.groupBy("bucket", "salt").applyInArrow(search, SPANS)


def _without(text: bytes, spans: list[dict] | None, keep_layout: bool) -> tuple[bytes, int, int]:
    words = text.split()
    if not spans:
        return text if keep_layout else b" ".join(words), len(words), 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, [s["first"] for s in spans], 1)
    np.add.at(edges, [s["last"] for s in spans], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]), len(words), int(gone.sum())


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, keep_layout: bool = False) -> DataFrame:
    """``docs`` with the words of each ``text`` that no repeated window covers, ``n_words`` and ``n_removed``.

    Kept words are joined by one space; with ``keep_layout``, texts that lose
    nothing stay as they are. Words are runs without ASCII white space. Null
    texts stay null and have none. Rows without a doc_id are kept whole and
    repeat nothing; rows with the same doc_id repeat nothing of each other.
    Other columns stay.
    """
    notes = repeated_spans(keyed_texts(docs), size).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("note"))
    return edit_texts(docs, notes, lambda text, spans: _without(text, spans, keep_layout), ["n_words", "n_removed"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of those kept."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
