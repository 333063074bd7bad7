"""Scalar statistics expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96


def interval_half_width(stddev: Column, n: Column, z: float = Z_95) -> Column:
    """``z * stddev / sqrt(n)``; null when stddev is null or n is not positive
    (never a division by zero, whatever the ANSI setting)."""
    return F.when(n > 0, F.lit(z) * stddev / F.sqrt(n.cast("double")))


def confidence_interval(centre: Column, stddev: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """(lower, upper) = centre -/+ z * stddev / sqrt(n)."""
    half = interval_half_width(stddev, n, z)
    return centre - half, centre + half
