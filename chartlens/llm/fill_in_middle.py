"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places and its parts are written in another order,
each behind a mark. Cuts are drawn in words or in characters, while texts are
UTF-8 bytes. A sparse index converts between characters and bytes: it holds only
the characters of several bytes, so a plain ASCII stretch costs a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.llm.batches import text_slices
from chartlens.sources.tables import read_table

#: Marks before the first part, the last part and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and percent of these that start with their last part.
REARRANGED = 50
SUFFIX_FIRST = 80
SEED = 42

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ADDED = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


@dataclass
class CharacterIndex:
    """Converts places in UTF-8 text between bytes and characters; all places must lie between characters."""

    at_byte: np.ndarray
    at_char: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> CharacterIndex:
        """Index the characters of more than one byte: where they start, and all excess bytes up to each of them."""
        at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[at_byte]
        excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        return cls(at_byte, at_byte - excess[:-1], excess)

    def chars(self, byte: np.ndarray) -> np.ndarray:
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        return char + self.excess[np.searchsorted(self.at_char, char)]


def _word_cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of units of each text and the bytes after which its drawn numbers of units end.

    A unit is a word with the white space before it; white space at the end of a text is a unit too.
    """
    space = SPACE[data]
    last = np.zeros(len(data), dtype=bool)
    filled = bounds[1:] > bounds[:-1]
    last[bounds[1:][filled] - 1] = True
    ends = np.flatnonzero(~space & (np.append(space[1:], True) | last)) + 1
    before = np.searchsorted(ends, bounds, side="right")
    words = np.diff(before)
    units = words.copy()
    units[filled] += space[bounds[1:][filled] - 1]
    taken = draws % (units + 1)[:, None]
    ends = np.append(ends, 0)
    cuts = ends[np.minimum(before[:-1, None] + taken - 1, len(ends) - 1)]
    cuts = np.where(taken > words[:, None], bounds[1:, None], np.where(taken == 0, bounds[:-1, None], cuts))
    return units, cuts


def _char_cuts(index: CharacterIndex, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of characters of each text and the bytes after which its drawn numbers of characters end."""
    start = index.chars(bounds)
    units = np.diff(start)
    return units, index.bytes(start[:-1, None] + draws % (units + 1)[:, None])


def rearrange(
    docs: DataFrame, *, by_character: bool = False, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED
) -> DataFrame:
    """``docs`` with the text to train on in ``output``, and how it came about.

    ``n_units`` counts the words of a text, each with the white space before it (white space at the end counts as one
    more), or its characters with ``by_character``. ``form`` is ``psm`` (first part, last part, middle), ``spm`` (last
    part, first part, middle) or ``plain`` for an unchanged text: an empty one, one that holds a mark already, and all
    but ``rearranged`` percent of the others. ``prefix_chars`` and ``middle_chars`` are the lengths of the first two
    parts in characters, null for plain texts. All draws follow from ``seed`` and doc_id alone, so repeated ids are cut
    by the same draws; rows without an id share those of an empty one. A null text counts as empty. All columns
    stay; those named like a new one are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    kept = [c for c in docs.columns if c != "text" and c not in ADDED]
    rows = docs.select(F.struct(*kept).alias("kept"), "text", draws.alias("draws"))
    marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            drawn = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
            index = CharacterIndex.of(data)
            units, cuts = _char_cuts(index, bounds, drawn[:, :2]) if by_character else _word_cuts(data, bounds, drawn[:, :2])
            cuts = np.sort(cuts, axis=1)
            plain = (drawn[:, 2] % 100 >= rearranged) | (units == 0) | np.array([any(m in t for m in marks) for t in texts])
            form = np.where(plain, "plain", np.where(drawn[:, 3] % 100 < suffix_first, "spm", "psm"))
            start = index.chars(bounds[:-1])
            first, second = index.chars(cuts[:, 0]), index.chars(cuts[:, 1])
            outputs = []
            for text, kind, (a, b) in zip(texts, form.tolist(), (cuts - bounds[:-1, None]).tolist(), strict=True):
                before, middle, after = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
                outputs.append(text if kind == "plain" else before + after + middle if kind == "psm" else after + before + middle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), batch.column("text"), pa.array(units, pa.int64()), pa.array(form.tolist(), pa.string()),
                 pa.array(first - start, pa.int64(), mask=plain), pa.array(second - first, pa.int64(), mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())], names=["kept", "text", *ADDED])

    schema = T.StructType([rows.schema["kept"], rows.schema["text"],
                           *(T.StructField(c, T.StringType() if t == "string" else T.LongType()) for c, t in ADDED.items())])
    columns = [F.col("text") if c == "text" else F.col("kept")[c].alias(c) for c in docs.columns if c not in ADDED]
    return rows.mapInArrow(run, schema).select(*columns, *ADDED)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``rearrange`` made the ``output`` of this ``form`` from."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    first, last = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2]), F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(first, parts[3], last))


def document_arrangements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text restored from it."""
    found = rearrange(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
