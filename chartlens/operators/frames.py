"""Small row-level building blocks shared by the analyses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_of(col: str = "date") -> Column:
    """Calendar year of a date column, as int."""
    return F.year(col).cast("int")


def in_years(df: DataFrame, first: int, last: int, date_col: str = "date") -> DataFrame:
    """Rows dated in calendar years ``first..last``, with an int ``year`` column.

    The filter is a half-open date range, which Parquet can push down and
    prune row groups with; ``year(date) = y`` could not be pushed.
    """
    lo = dt.date(first, 1, 1)
    hi = dt.date(last + 1, 1, 1)
    return df.filter((F.col(date_col) >= F.lit(lo)) & (F.col(date_col) < F.lit(hi))).withColumn(
        "year", year_of(date_col)
    )


def with_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds ``year`` = calendar year of ``date_col`` (null for a null date)."""
    return df.withColumn("year", year_of(date_col))


def feature_long(df: DataFrame, ids: Sequence[str], features: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot ``features`` into (feature, value_col) rows, keeping ``ids``."""
    return df.unpivot(list(ids), list(features), "feature", value_col)


def year_grid(df: DataFrame, first: int, last: int, features: Sequence[str]) -> DataFrame:
    """Every (feature, year) pair for ``features`` and years ``first..last``,
    generated on the executors from a Spark range."""
    spark = df.sparkSession
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"), "year")


def fixed_assignment(title: Column | str = "title", k: int = 5) -> Column:
    """A deterministic stand-in clustering: length of the title modulo ``k``
    (0 for a null title). Useful to test cluster-based reports without a fit."""
    c = F.col(title) if isinstance(title, str) else title
    return F.coalesce(F.length(c) % k, F.lit(0)).cast("int")


# DuckDB form of the fixed assignment, used by the reference SQL of the queries.
DUCKDB_FIXED_ASSIGNMENT = "CAST(coalesce(length({x}) % 5, 0) AS INTEGER)"


def duckdb_unpivot(source: str, features: Sequence[str], value: str = "value") -> str:
    """DuckDB: unpivot ``features`` of ``source`` into (feature, value), keeping nulls."""
    return f"(SELECT * FROM {source} UNPIVOT INCLUDE NULLS ({value} FOR feature IN ({', '.join(features)})))"
