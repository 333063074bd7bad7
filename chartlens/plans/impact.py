"""What late corrections of stream counts change in the published trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.plans.reports import FAMILIES
from chartlens.plans.trends import REGIONAL_TRENDS_SQL, regional_trends, regional_trends_sql
from chartlens.session import cut_lineage
from chartlens.sources import csv_files, tables
from chartlens.streaming.feed import FEED_LATEST_ROWS_SQL, latest_versions

#: Scores that differ by no more than this are the same.
TOLERANCE = 1e-9
_REPORT = ["feature", "year"]
_PLACE = [*_REPORT, "region", "country"]


def corrected_charts(charts: DataFrame, feed: DataFrame) -> DataFrame:
    """``charts`` with the streams of each entry's latest delivery, and ``less_published``: the negated streams before.

    Entries that the feed lacks or whose latest delivery has no streams stay as they are; entries corrected to 0 are
    dropped. All rows that share an id change. Id 0 stands for many unrelated entries and is never corrected; its rows
    stay out of the join, where they would all meet in one task.
    """
    latest = latest_versions(feed).filter(F.col("streams").isNotNull() & (F.col("entry_id") != 0))
    latest = latest.select(F.col("entry_id").alias("id"), F.col("streams").alias("_latest"))
    rows = charts.withColumn("less_published", -F.col("streams"))
    known = rows.filter("id <> 0").join(latest, "id", "left").filter("_latest IS NULL OR _latest <> 0")
    known = known.withColumn("streams", F.coalesce("_latest", "streams")).select(rows.columns)
    return known.unionByName(rows.filter("id = 0 OR id IS NULL"))


def score_changes(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """(feature, year, region, country, published, corrected, changed): two sets of trend scores side by side.

    A score that only one of them has is null in the other and counts as changed.
    """
    both = published.withColumn("_new", F.lit(False)).unionByName(corrected.withColumn("_new", F.lit(True)))
    sides = both.groupBy(*_PLACE).agg(
        F.max(F.when(~F.col("_new"), F.col("score"))).alias("published"), F.max(F.when(F.col("_new"), F.col("score"))).alias("corrected"))
    one_missing = F.col("published").isNull() != F.col("corrected").isNull()
    differ = F.coalesce(F.abs(F.col("published") - F.col("corrected")) > TOLERANCE, F.lit(False))
    return sides.withColumn("changed", one_missing | differ)


def renew_trend_reports(changes: DataFrame, path: str) -> list[tuple[str, int]]:
    """Write the trend reports below ``path`` with a changed score anew and leave the files of all others untouched.

    Returns the (feature, year) of the renewed reports. One that has no rows any more keeps its header alone.
    """
    outdated = changes.filter("changed").select(*_REPORT).distinct()
    rows = changes.join(F.broadcast(outdated), _REPORT, "left_semi").filter("corrected IS NOT NULL")
    rows = rows.select(*_PLACE, F.col("corrected").alias("score"))
    csv_files.write_report(rows, path, *FAMILIES["af_map"], keep_others=True)
    # One row for each report.
    renewed = {tuple(r) for r in outdated.collect()}
    empty = renewed - {tuple(r) for r in rows.select(*_REPORT).distinct().collect()}
    csv_files.write_empty_reports(
        changes.sparkSession, path, "region string, country string, score double", [dict(zip(_REPORT, k, strict=True)) for k in sorted(empty)])
    return sorted(renewed)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country trend scores before and after the feed's corrections; publishes the trend reports, then renews outdated ones."""
    from chartlens.jobs import output_dir

    charts, countries = tables.chart_entries(spark, data_dir), tables.countries(spark, data_dir)
    published = cut_lineage(regional_trends(charts, countries))
    reports = f"{output_dir(spark, data_dir, 'corrected-reports')}/af_map"
    csv_files.write_report(published, reports, *FAMILIES["af_map"])
    corrected = corrected_charts(charts, tables.chart_feed(spark, data_dir))
    changes = cut_lineage(score_changes(published, regional_trends(corrected, countries, tie_break=["less_published"], regions=charts)))
    renew_trend_reports(changes, reports)
    return changes


_CORRECTED = f"""(SELECT c.* REPLACE (coalesce(f.streams, c.streams) AS streams), -c.streams AS less_published
  FROM chart_entries c LEFT JOIN ({FEED_LATEST_ROWS_SQL}) f ON c.id = f.entry_id AND c.id <> 0
  WHERE f.streams IS NULL OR f.streams <> 0)"""

# Reference SQL (DuckDB, session time zone UTC).
CORRECTION_IMPACT_SQL = f"""
SELECT feature, year, region, country, p.score AS published, c.score AS corrected,
       (p.score IS NULL) <> (c.score IS NULL) OR coalesce(abs(p.score - c.score) > {TOLERANCE}, false) AS changed
FROM ({REGIONAL_TRENDS_SQL}) p FULL JOIN ({regional_trends_sql(_CORRECTED, ["less_published"])}) c USING (feature, year, region, country)"""
