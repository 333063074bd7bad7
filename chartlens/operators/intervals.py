"""Interval join on days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 28


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], name: str, *, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of intervals that have the same ``keys``, different ``name``s and at least one common day.

    ``intervals`` has ``keys``, ``name`` and the days ``start`` and ``end``, both included. The result has ``keys``,
    then ``name``, ``start`` and ``end`` of both sides, ending in ``_a`` for the smaller name and ``_b`` for the other.
    Time is cut into buckets and an interval is sent to each bucket it touches, so only neighbours in time are compared;
    a pair comes from the first bucket that both touch. Null keys match nothing.
    """
    def bucket(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / bucket_days)

    cut = intervals.select(*keys, name, "start", "end", F.explode(F.sequence(bucket("start"), bucket("end"))).alias("_bucket"))
    a, b = (cut.withColumnsRenamed({c: f"{c}_{side}" for c in (name, "start", "end")}) for side in "ab")
    pairs = a.join(b, [*keys, "_bucket"]).filter(
        (F.col(f"{name}_a") < F.col(f"{name}_b")) & (F.col("start_a") <= F.col("end_b")) & (F.col("start_b") <= F.col("end_a"))
        & (F.col("_bucket") == bucket(F.greatest("start_a", "start_b"))))
    return pairs.drop("_bucket")
