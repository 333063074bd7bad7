"""Token ids on disk, with access to every document by its key.

A store is a folder of raw id files and of index files. An id file
(``ids-00000.bin``) holds the little-endian ids of consecutive documents and
nothing else, so a training loader can map it into memory. An index file
(``index-00000.bin``) covers the keys of one hash range, about a million of
them: a minimal perfect hash sends each key to its own slot, which holds a
fingerprint of the key and leads to the place of its ids. A lookup reads a few
records, whatever the number of documents.

Files are written under a temporary name and renamed when complete, so a task
that runs again replaces its file with an equal one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.key_index import ROW, index_bytes, look_up
from chartlens.llm.word_ids import encoder, load_tokenizer, vocabulary_path
from chartlens.session import cut_lineage, fresh_path
from chartlens.sources.tables import read_table

#: Documents of an index file on average.
KEYS_PER_INDEX = 1 << 20


@dataclass(frozen=True)
class Store:
    """Folder, number of index files and numpy type of the ids on disk, the smallest one that holds the vocabulary."""

    path: str
    parts: int
    id_type: str


PLACE = "doc_id long, shard int, first long, n_tokens long, start long"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it; Spark's names for S3 (``s3a``, ``s3n``) are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path)) if ":/" in path else (fs.LocalFileSystem(), path)


def _write(path: str, name: str, chunks: Iterator[bytes]) -> None:
    files, folder = _filesystem(path)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(part, f"{folder}/{name}")


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_type: str) -> DataFrame:
    """Write the id files in ascending doc_id order; return each document's place (``PLACE``)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, places = TaskContext.get().partitionId(), 0, []

        def chunks() -> Iterator[bytes]:
            nonlocal first
            for batch in text_slices(batches):
                ids, bounds = encoder(tokenizer).encode(batch.column("text"))
                yield np.insert(ids, bounds[1:], end_id).astype(id_type).tobytes()
                sizes = np.diff(bounds) + 1
                firsts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                places.append(pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(sizes), shard, np.int32)), pa.array(firsts),
                     pa.array(sizes)], names=["doc_id", "shard", "first", "n_tokens"]))

        _write(path, f"ids-{shard:05d}.bin", chunks())
        yield from places

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    places = cut_lineage(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "doc_id long, shard int, first long, n_tokens long"))
    # One row for each id file.
    totals = places.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return places.join(F.broadcast(before), "shard").select(
        "doc_id", "shard", "first", "n_tokens", (F.col("_before") + F.col("first")).alias("start"))


def write_index(places: DataFrame, path: str, parts: int) -> int:
    """Write ``parts`` index files over the documents' places; return the number of keys.

    Documents without a key have ids on disk but no index entry.
    """

    def build(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=rows["doc_id"].astype("uint64")).sort_values(["key", "start"])
        records = np.zeros(len(rows), ROW)
        for name in ROW.names:
            records[name] = rows[name]
        _write(path, f"index-{part[0]:05d}.bin", iter([index_bytes(rows["key"].to_numpy(), records)]))
        return pd.DataFrame({"keys": [rows["key"].nunique()]})

    keyed = places.filter(F.col("doc_id").isNotNull()).withColumn("_part", _index_part(parts))
    return keyed.groupBy("_part").applyInPandas(build, "keys long").agg(F.coalesce(F.sum("keys"), F.lit(0))).first()[0]


def _index_part(parts: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts))


def find(keys: DataFrame, store: Store) -> DataFrame:
    """Places of the documents whose ``doc_id`` is in ``keys``; unknown keys give no row."""

    def places(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        files, folder = _filesystem(store.path)
        name = f"{folder}/index-{part[0]:05d}.bin"
        if files.get_file_info(name).type == fs.FileType.NotFound:
            return pd.DataFrame({c.split()[0]: [] for c in PLACE.split(", ")})
        with files.open_input_file(name) as source:
            which, found = look_up(source, rows["doc_id"].to_numpy().astype(np.uint64))
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[which]} | {c: found[c] for c in ROW.names})

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).filter(F.col("doc_id").isNotNull()).distinct()
    return wanted.withColumn("_part", _index_part(store.parts)).groupBy("_part").applyInPandas(places, PLACE)


def without_key(spark: SparkSession, store: Store) -> DataFrame:
    """Places of the documents that have no ``doc_id``."""
    return spark.read.schema(PLACE).parquet(f"{store.path}/without-key")


def read_ids(places: DataFrame, store: Store) -> DataFrame:
    """(doc_id, start, ids) from the id files; ``ids`` as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _filesystem(store.path)
        size = np.dtype(store.id_type).itemsize
        shard, source = None, None
        for batch in batches:
            payload = []
            for at, first, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "first", "n_tokens")), strict=True):
                if at != shard:
                    shard, source = at, files.open_input_file(f"{folder}/ids-{at:05d}.bin")
                payload.append(np.frombuffer(source.read_at(n * size, first * size), store.id_type).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(payload, pa.binary())],
                names=["doc_id", "start", "ids"])

    near = places.repartitionByRange("shard", "first").sortWithinPartitions("shard", "first")
    return near.mapInArrow(read, "doc_id long, start long, ids binary")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> Store:
    """Write a store of all documents to a new folder ``path``.

    A null or empty text has the end id alone. Documents with the same key are
    all found under it; those without one are listed by :func:`without_key`.
    """
    files, folder = _filesystem(path)
    files.create_dir(folder, recursive=True)
    id_type = "<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    places = write_ids(docs, path, tokenizer, end_id, id_type)
    places.filter(F.col("doc_id").isNull()).select(*[c.split()[0] for c in PLACE.split(", ")]).write.parquet(f"{path}/without-key")
    parts = max(1, -(-places.count() // KEYS_PER_INDEX))
    write_index(places, path, parts)
    return Store(path, parts, id_type)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents' token ids and read every document back by its key."""
    docs = read_table(spark, data_dir, "documents")
    store = write_store(docs, fresh_path(spark, "token-store"), vocabulary_path())
    places = find(docs, store).unionByName(without_key(spark, store))
    return read_ids(places, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
