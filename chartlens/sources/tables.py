"""Readers for the chart tables stored as Parquet under one folder.

Every reader returns a lazy DataFrame, so the projection and the filters of
the analysis that uses it reach the Parquet scan (column pruning and
predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTRY_COLUMNS = ["iso2", "iso3", "iso_num", "country", "country_common"]


def binary_as_string(df: DataFrame) -> DataFrame:
    """Cast binary columns to string: Parquet writers that store text without
    a string annotation then read back as text."""
    if not any(isinstance(f.dataType, T.BinaryType) for f in df.schema.fields):
        return df
    return df.select(
        *[F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
          for f in df.schema.fields]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; unannotated binary reads as string."""
    return binary_as_string(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the country dimension from headed CSV, all columns as text
    (quoted fields may hold commas; ``NA`` is a code, not a null)."""
    df = (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        .option("nullValue", None).csv(path)
    )
    return df.select(*COUNTRY_COLUMNS)


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed chart table: one row per chart entry (track, region, day)."""
    return read_table(spark, data_dir, "chart_entries")


def chart_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chart rows as a headed CSV reader returns them: 29 string columns."""
    return read_table(spark, data_dir, "chart_raw")


def chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery feed: chart rows in arrival order, with corrections."""
    return read_table(spark, data_dir, "chart_feed")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country dimension: iso2, iso3, iso_num, country, country_common."""
    return read_table(spark, data_dir, "countries")
