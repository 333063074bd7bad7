"""Exact repeated rows, told by a short fingerprint instead of all columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, seed: int = 0) -> Column:
    """Two 64-bit hashes over all columns of ``df``; nulls count, so moving a value to another column changes them."""
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    return F.struct(F.xxhash64(F.lit(seed), F.lit(1), *values).alias("a"), F.xxhash64(F.lit(seed), F.lit(2), *values).alias("b"))


def distinct_rows(df: DataFrame, columns: list[str], keys: list[str | Column] = ()) -> DataFrame:
    """``columns`` of the rows of ``df``, exact repeated rows once.

    Only ``columns`` and the fingerprint are shuffled, and copies meet before the shuffle, however many there are.
    """
    marked = df.select(*columns, row_fingerprint(df).alias("_row"))
    return marked.groupBy("_row").agg(F.first(F.struct(*columns)).alias("_kept")).select("_row", "_kept.*")
