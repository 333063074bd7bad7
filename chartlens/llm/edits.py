"""Change the texts of documents by what was found for each of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.llm.batches import text_slices


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_key) of the rows that have an id and a text; the key tells texts under one id apart."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.crc32("text").alias("text_key"))
    return keyed.filter("doc_id is not null and text is not null")


def edit_texts(
    docs: DataFrame, notes: DataFrame, edit: Callable[[bytes, object], tuple[bytes, ...]], counts: list[str]
) -> DataFrame:
    """``docs`` with each ``text`` replaced by the first value of ``edit(text, note)``, and ``counts`` from the others.

    ``notes`` has (doc_id, text_key, note) with at most one row for a key; texts without one get None. Null texts stay
    null and count as empty. All other columns stay; those named like one of ``counts`` are replaced.
    """
    others = [c for c in docs.columns if c != "text" and c not in counts]
    rows = docs.select(F.struct(*others).alias("others"), "text", F.col("doc_id").cast("long").alias("doc_id"),
                       F.crc32("text").alias("text_key"))
    joined = rows.join(notes, ["doc_id", "text_key"], "left").select("others", "text", "note")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [edit(t or b"", n) for t, n in zip(texts, batch.column("note").to_pylist(), strict=True)]
            new, *numbers = zip(*found, strict=True)
            new = [None if t is None else n for t, n in zip(texts, new, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(new, pa.binary()).cast(pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                names=["others", "text", *counts])

    schema = T.StructType([joined.schema["others"], T.StructField("text", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in counts)])
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns if c not in counts]
    return joined.mapInArrow(run, schema).select(*columns, *counts)
