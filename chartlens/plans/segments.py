"""The combinations of region, year, chart, artist and explicit flag that carry most streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.frames import with_year
from chartlens.session import cut_lineage
from chartlens.sources import tables

DIMENSIONS = ["region", "year", "chart", "artist", "explicit"]
LEAST_PERCENT = 1


def heavy_cells(df: DataFrame, dimensions: list[str], measure: str, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups by every subset of ``dimensions`` that hold at least ``least_percent`` percent of the total ``measure``.

    Returns ``dimensions`` (names of the subset), the dimension columns (null outside the subset), ``entries``,
    ``measure`` and ``share``. ``measure`` must not be negative: then a group can only be heavy if each of its values is
    heavy by itself. At most 100 / ``least_percent`` values of a dimension are, all others are merged before the groups
    are formed, and groups of merged values are left out. Null is a value like others. Nothing is returned if the total is 0.
    """
    base = cut_lineage(df.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("entries"), F.sum(measure).alias("total")))
    total = base.agg(F.sum(F.col("total").cast("decimal(38,0)"))).first()[0]
    if not total:
        return base.limit(0).select(F.lit("").alias("dimensions"), *dimensions, "entries", F.col("total").alias(measure), F.lit(0.0).alias("share"))
    heavy = F.sum("total").cast("decimal(38,0)") * 100 >= F.lit(total) * least_percent

    def merged(dimension: str) -> Column:
        """The value in a struct if it is heavy by itself, else null."""
        values = [r[0] for r in base.groupBy(dimension).agg(heavy.alias("heavy")).filter("heavy").select(dimension).collect()]
        found = F.col(dimension).isin([v for v in values if v is not None]) if any(v is not None for v in values) else F.lit(False)
        return F.when(F.coalesce(found, F.lit(None in values)), F.struct(F.col(dimension).alias("value"))).alias(dimension)

    few = base.select(*[merged(d) for d in dimensions], "entries", "total").groupBy(*dimensions).agg(
        F.sum("entries").alias("entries"), F.sum("total").alias("total"))
    cells = few.cube(*dimensions).agg(F.sum("entries").alias("entries"), F.sum("total").alias("total"), heavy.alias("heavy"),
                                      *[F.grouping(d).alias(f"_{d}") for d in dimensions])
    for d in dimensions:
        cells = cells.filter((F.col(f"_{d}") == 1) | F.col(d).isNotNull())
    names = F.concat_ws(",", *[F.when(F.col(f"_{d}") == 0, F.lit(d)) for d in dimensions])
    return cells.filter("heavy").select(
        names.alias("dimensions"), *[F.col(d)["value"].alias(d) for d in dimensions], "entries", F.col("total").alias(measure),
        (F.col("total") / F.lit(float(total))).alias("share"))


def dominant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of region, year, chart, artist and explicit flag that carries at least 1% of all streams."""
    return heavy_cells(with_year(tables.chart_entries(spark, data_dir)).filter("streams >= 0"), DIMENSIONS, "streams")


# Reference SQL (DuckDB).
DOMINANT_SEGMENTS_SQL = """
WITH b AS (SELECT region, CAST(year(date) AS INTEGER) AS year, chart, artist, explicit, streams FROM chart_entries WHERE streams >= 0),
t AS (SELECT sum(streams) AS total FROM b),
g AS (SELECT region, year, chart, artist, explicit, count(*) AS entries, sum(streams) AS s,
             concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
                       CASE WHEN grouping(chart) = 0 THEN 'chart' END, CASE WHEN grouping(artist) = 0 THEN 'artist' END,
                       CASE WHEN grouping(explicit) = 0 THEN 'explicit' END) AS dimensions
      FROM b GROUP BY CUBE (region, year, chart, artist, explicit))
SELECT dimensions, region, year, chart, artist, explicit, entries, CAST(s AS BIGINT) AS streams, CAST(s AS DOUBLE) / total AS share
FROM g, t WHERE total > 0 AND 100 * s >= total"""
