"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(days: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Split each key's distinct days into runs of consecutive days.

    ``days`` must hold distinct (keys, day) rows. Within a run the day
    number minus the row number is constant, so one window and one
    aggregate give every run: (keys, run_start, run_days).
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    island = F.unix_date(date_col) - F.row_number().over(w)
    tagged = days.withColumn("_island", island)
    return tagged.groupBy(*keys, "_island").agg(
        F.min(date_col).alias("run_start"), F.count(F.lit(1)).alias("run_days")
    ).drop("_island")
