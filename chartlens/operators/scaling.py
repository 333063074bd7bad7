"""Min-max scaling that maps a constant column to 0.

``(x - min) / (max - min)``, and 0 when ``max = min``. MLlib's
``MinMaxScaler`` would give 0.5 for a constant column, so the scaling is
written as expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """The min-max scaled value of ``x`` given its bounds."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_scale_within(df: DataFrame, value_col: str, group_cols: Sequence[str], out_col: str) -> DataFrame:
    """Scale ``value_col`` within each group of ``group_cols``.

    Meant for aggregated inputs (a few rows per group), where a window is
    the cheapest way to get the bounds next to each row.
    """
    w = Window.partitionBy(*group_cols)
    return df.withColumn(
        out_col, scaled(F.col(value_col), F.min(value_col).over(w), F.max(value_col).over(w))
    )


def minmax_scale_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale each of ``cols`` across all rows of ``df``.

    One global aggregate computes every bound at once; it is attached as a
    scalar subquery (evaluated once, one row), not joined.
    """
    bounds = df.agg(
        F.struct(
            *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
            *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
        ).alias("b")
    ).scalar()
    withb = df.withColumn("_bounds", bounds)
    index = {c: i for i, c in enumerate(cols)}
    out = [
        scaled(F.col(c), F.col("_bounds")[f"lo_{index[c]}"], F.col("_bounds")[f"hi_{index[c]}"]).alias(c)
        if c in index
        else F.col(c)
        for c in df.columns
    ]
    return withb.select(*out)
