"""Encode whole texts to token ids and decode the ids again.

Text is split at its spaces; long text without any is encoded in halves that
are joined exactly (see ``halves``). Both ways give what the ``tokenizers``
library gives for the text or the ids in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.word_ids import encoder, vocabulary_path
from chartlens.sources.tables import read_table


class Decoder:
    """Decodes ids as the library's ``decode`` does, special tokens included."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = np.full(max(vocabulary.values(), default=-1) + 1, "", dtype=object)
        for token, i in vocabulary.items():
            self.tokens[i] = token

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``; empty for none."""
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``.

    ``ids`` are the token ids of the whole text without added special tokens
    and ``decoded`` is their text. A null or empty text has no ids and decodes
    to an empty string. Null and repeated ids of documents pass through.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        decoder = Decoder(words.tokenizer)
        for batch in text_slices(batches, max_bytes=4_000_000):
            ids, bounds = words.encode(batch.column("text"))
            decoded = [decoder.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        convert, "doc_id long, ids array<int>, decoded string"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids, and digests of ids and decoded text, for every document."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
