"""Prepare the documents table for training, in five stages.

Documents in no known language go; repeated runs of lines go; one document of
each group of near copies stays; passages that an earlier document holds go;
the rest is packed into token sequences. Each stage is written as Parquet and
read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm import language, line_dedup, packing, simhash, substrings
from chartlens.session import fresh_path
from chartlens.sources.tables import read_table

#: Least mean probability of a document's language over its words.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is clear. Null texts and texts without letters go.

    Where no document names its language, there is nothing to learn from and all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(model)("text")
    return docs.filter(found["score"] >= MIN_LANGUAGE_SCORE)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove runs of lines that stand earlier; a document that holds nothing else stays with an empty text."""
    return _with_length(docs, line_dedup.remove_repeated_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once. Rows without an id stay.

    Different texts under one id are told apart by their fingerprints.
    """
    found = simhash.near_duplicates(docs)
    kept = found.filter("doc_id = component_id").select("doc_id", "fp").distinct()
    several = found.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    alone = docs.join(several, "doc_id", "left_anti").join(kept, "doc_id", "left_semi")
    shared = docs.join(several, "doc_id", "left_semi").withColumn("fp", simhash.text_fingerprint()("text"))
    shared = shared.join(kept, ["doc_id", "fp"], "left_semi").dropDuplicates(["doc_id", "fp"])
    return alone.unionByName(shared.select(*docs.columns)).unionByName(docs.filter("doc_id is null")).select(*docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; other texts stay as they are."""
    return _with_length(docs, substrings.remove_repeats(docs, keep_layout=True))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of tokens."""
    return packing.pack_documents(docs)


def _with_length(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` as the length of the edited text."""
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.length("text").cast("long"))
    return edited.select(*docs.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("passage deduplication", unrepeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
