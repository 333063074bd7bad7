"""Hit profiles: what a hit sounds like each year.

Per year and feature, the clusters of a title clustering are summarised by
their total streams and mean raw feature value. Among clusters whose mean
is exactly equal, only the ``n`` most-streamed are kept (``n`` comes from
the smallest cluster: 1000 if it has at least 1000 titles, else its size
minus one). Because the ranking is within equal means, nearly every
cluster has rank 1, so this mostly keeps every cluster; the band is the
median of the kept means plus or minus ``1.96 * stddev / sqrt(n)``, where
the standard deviation is over cluster means and ``n`` counts titles. It is
a descriptive band, not a true 95% confidence interval.

Years without entries still get a row (of nulls): the result is a left
join onto the (feature, year) grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.stats import Z_95, confidence_interval
from chartlens.plans.clusters import cluster_year_stats, interval_count
from chartlens.operators.frames import DUCKDB_FIXED_ASSIGNMENT, year_grid
from chartlens.schema import FIRST_YEAR, HIT_FEATURES, LAST_YEAR



def hit_profiles(
    charts: DataFrame,
    assignment: DataFrame,
    features: Sequence[str] = HIT_FEATURES,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """(feature, year, median, ci_lower, ci_upper) for a title assignment."""
    stats = cluster_year_stats(charts, assignment, features, (first, last))
    long = stats.unpivot(["year", "prediction", "streams"], list(features), "feature", "mean")
    n = interval_count(assignment).scalar()
    w = Window.partitionBy("feature", "year", "mean").orderBy(F.desc("streams"), F.asc("prediction"))
    kept = long.withColumn("_n", n).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.col("_n"))
    g = kept.groupBy("feature", "year").agg(
        F.median("mean").alias("median"),
        F.stddev_samp("mean").alias("_sd"),
        F.first("_n").alias("_n"),
    )
    lower, upper = confidence_interval(F.col("median"), F.col("_sd"), F.col("_n"), Z_95)
    banded = g.select("feature", "year", "median", lower.alias("ci_lower"), upper.alias("ci_upper"))
    grid = year_grid(charts, first, last, features)
    return grid.join(banded, ["feature", "year"], "left").select("feature", "year", "median", "ci_lower", "ci_upper")


def hit_interval_offsets(profiles: DataFrame) -> DataFrame:
    """Distances from the median to each bound, for error bars."""
    return profiles.select(
        "feature", "year", "median",
        F.abs(F.col("median") - F.col("ci_lower")).alias("minus"),
        F.abs(F.col("ci_upper") - F.col("median")).alias("plus"),
    )


def duckdb_hit_profiles(assignment_sql: str, features: Sequence[str] = HIT_FEATURES) -> str:
    """DuckDB: hit profiles for an assignment given as SQL over ``title``."""
    feats = ", ".join(features)
    grid = " UNION ALL ".join(f"SELECT '{f}' AS feature" for f in features)
    return f"""
WITH a AS (SELECT title, {assignment_sql} AS prediction FROM (SELECT DISTINCT title FROM chart_entries)),
nn AS (SELECT CASE WHEN min(c) >= 1000 THEN 1000 ELSE min(c) - 1 END AS n
       FROM (SELECT prediction, count(*) AS c FROM a GROUP BY prediction)),
g AS (SELECT CAST(year(e.date) AS INTEGER) AS year, a.prediction, sum(e.streams) AS streams,
             {', '.join(f'avg(e.{f}) AS {f}' for f in features)}
      FROM chart_entries e JOIN a ON e.title IS NOT DISTINCT FROM a.title
      WHERE e.date >= DATE '{FIRST_YEAR}-01-01' AND e.date < DATE '{LAST_YEAR + 1}-01-01' GROUP BY 1, 2),
l AS (SELECT * FROM g UNPIVOT INCLUDE NULLS (mean FOR feature IN ({feats}))),
k AS (SELECT *, row_number() OVER (PARTITION BY feature, year, mean ORDER BY streams DESC, prediction) AS rn FROM l),
s AS (SELECT feature, year, median(mean) AS median, stddev_samp(mean) AS sd FROM k, nn WHERE rn <= nn.n GROUP BY 1, 2),
grid AS (SELECT f.feature, CAST(y.range AS INTEGER) AS year FROM ({grid}) f, range({FIRST_YEAR}, {LAST_YEAR + 1}) y)
SELECT grid.feature, grid.year, s.median,
       s.median - CASE WHEN nn.n > 0 THEN CAST(1.96 AS DOUBLE) * s.sd / sqrt(nn.n) END AS ci_lower,
       s.median + CASE WHEN nn.n > 0 THEN CAST(1.96 AS DOUBLE) * s.sd / sqrt(nn.n) END AS ci_upper
FROM grid LEFT JOIN s ON grid.feature = s.feature AND grid.year = s.year, nn"""


# Reference SQL (DuckDB) of the hit profiles on the fixed title assignment.
HIT_PROFILES_GIVEN_ASSIGNMENT_SQL = duckdb_hit_profiles(DUCKDB_FIXED_ASSIGNMENT.format(x="title"))

HIT_INTERVAL_OFFSETS_SQL = f"""
SELECT feature, year, median, abs(median - ci_lower) AS minus, abs(ci_upper - median) AS plus
FROM ({HIT_PROFILES_GIVEN_ASSIGNMENT_SQL})"""
