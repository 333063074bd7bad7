"""Remove runs of lines that stand earlier in the corpus.

A run is long enough to go if it has a number of words, so a single long line
goes too, or a number of lines. Every longer run is covered by shortest ones,
which cannot spare their first or their last line. They depend on their own lines
only, so an earlier copy of the run holds the same ones. Each is compared with
its first occurrence in the corpus, and its lines go where it stands later.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.edits import edit_texts, keyed_texts
from chartlens.session import cut_lineage
from chartlens.sources.tables import read_table

#: Words or lines from which on a run is removed.
MIN_WORDS = 8
MIN_LINES = 3
#: Bytes that count as a word at least, for scripts that write no spaces.
WORD_BYTES = 8

RUNS = "doc_id long, text_key long, start long, size long, run binary"


def filled_lines(text: bytes) -> tuple[list[int], list[bytes]]:
    """Numbers of the lines that are not blank, and these lines without outer white space."""
    lines = [(i, line.strip()) for i, line in enumerate(text.split(b"\n"))]
    return [i for i, line in lines if line], [line for _, line in lines if line]


def shortest_runs(lines: list[bytes], min_words: int) -> list[tuple[int, int]]:
    """First line and number of lines of the runs that are long enough, but not without their first or their last line."""
    words = [max(len(line.split()), len(line) // WORD_BYTES) for line in lines]
    found = set()
    for i, own in enumerate(words):
        if own >= min_words:
            found.add((i, 1))
            continue
        for step in (1, -1):
            total, size = own, 1
            while total < min_words and size < MIN_LINES and 0 <= i + step * size < len(words):
                total += words[i + step * size]
                size += 1
            if total >= min_words or size == MIN_LINES:
                found.add((min(i, i + step * (size - 1)), size))
    return sorted(found)


def fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for each shortest run of each text: where it starts, its number of lines, and a hash of them."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, starts, sizes, hashes = [], [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                _, lines = filled_lines(text)
                for start, size in shortest_runs(lines, min_words):
                    rows.append(row)
                    starts.append(start)
                    sizes.append(size)
                    hashes.append(xxhash.xxh3_128_digest(b"\n".join(lines[start : start + size])))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary())],
                names=["doc_id", "text_key", "start", "size", "run"])

    return docs.mapInArrow(runs, RUNS)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, line): lines, counted without blank ones, of runs that an earlier place holds.

    A place is earlier if its doc_id is smaller, or if it ends before the run starts in the same document.
    """
    runs = cut_lineage(fingerprints(docs, min_words))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so that the join below can split a very common run over several tasks.
    first = cut_lineage(first.filter("n > 1").drop("n"))
    later = (F.col("first.doc_id") < F.col("doc_id")) | (
        (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.start") + F.col("size") <= F.col("start")))
    found = runs.join(first, "run").filter(later)
    return found.select("doc_id", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("line"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later repeated runs of ``min_words`` words or ``MIN_LINES`` lines, and the number of ``lines_removed``.

    Blank lines neither count nor go, and white space around a line does not
    matter. Other columns stay, and so does a text that loses nothing. Null
    texts stay null. Rows without a doc_id stay whole and repeat nothing; rows
    that share a doc_id and a text lose the same lines.
    """
    notes = repeated_lines(keyed_texts(docs), min_words).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("note"))

    def cut(text: bytes, found: list[int] | None) -> tuple[bytes, int]:
        if not found:
            return text, 0
        numbers, _ = filled_lines(text)
        gone = {numbers[k] for k in found}
        return b"\n".join([line for i, line in enumerate(text.split(b"\n")) if i not in gone]), len(gone)

    return edit_texts(docs, notes, cut, ["lines_removed"])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")
