"""Samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_share(key: str, share: float) -> Column:
    """Whether a row belongs to the ``share`` of rows with the smallest hashes of ``key``, however small that share is."""
    return F.shiftrightunsigned(F.xxhash64(key), 2) < int(min(1.0, share) * 2**62)
