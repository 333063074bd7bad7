"""Top-N and arg-max per group.

Both are a ``row_number`` window directly under a ``<= n`` filter, which
Catalyst turns into a ``WindowGroupLimit``: every map task keeps only its
own best ``n`` rows per group before the shuffle, so a hot group (one
region holding a third of the rows) ships at most ``n`` rows per task
instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Ties that ``order`` does not break are interchangeable. Groups with
    fewer rows keep all of them.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).filter(F.col(position_col) <= n)


def top_entries(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    position_col: str = "position",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The ``n`` most-streamed entries per group, ties to the smaller id.

    Rows equal in streams and id are interchangeable; ``tie_break`` names the
    columns (ascending, nulls first) that then decide, so that a result that
    depends on them is the same on every run.
    """
    order = [F.desc("streams"), F.asc("id"), *[F.asc_nulls_first(c) for c in tie_break]]
    return top_n_per_group(df, group_cols, order, n, position_col)


def argmax_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, key_col: str
) -> DataFrame:
    """One row per group: the ``key_col`` with the largest ``value_col``,
    ties to the smaller key."""
    ranked = top_n_per_group(df, group_cols, [F.desc(value_col), F.asc(key_col)], 1, "_pick")
    return ranked.drop("_pick")


def duckdb_top_entries(
    n: int, first: int | None, last: int | None, columns: str = "*", tie_break: Sequence[str] = ("title",)
) -> str:
    """DuckDB: rows of chart_entries with ``year`` and ``rn`` (position by
    streams descending, ties to the smaller id) kept up to ``n`` per
    (year, region)."""
    if first is None or last is None:
        where = "date IS NOT NULL"
    else:
        where = f"date >= DATE '{first}-01-01' AND date < DATE '{last + 1}-01-01'"
    return (
        f"(SELECT * FROM (SELECT {columns}, CAST(year(date) AS INTEGER) AS year, "
        f"row_number() OVER (PARTITION BY year(date), region ORDER BY streams DESC, id"
        + "".join(f", {c} NULLS FIRST" for c in tie_break)
        + ") AS rn "
        f"FROM chart_entries WHERE {where}) WHERE rn <= {n})"
    )
