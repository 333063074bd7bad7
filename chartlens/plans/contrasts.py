"""What sets the biggest songs of a year apart from all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.operators.frames import feature_long, in_years
from chartlens.operators.quantiles import exact_median
from chartlens.operators.ranking import top_n_per_group
from chartlens.plans.repairs import lacks_metadata
from chartlens.schema import AUDIO_FEATURES, FIRST_YEAR, HIT_FEATURES, LAST_YEAR
from chartlens.session import cut_lineage
from chartlens.sources import tables

HITS = 100
#: Decimals of the mean features, so that sums taken in another order compare equal.
DECIMALS = 6


def songs_by_year(charts: DataFrame, features: Sequence[str] = HIT_FEATURES, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(year, title, streams, one column per feature): each title's total streams and mean features in each year.

    Entries without a title or without metadata are left out.
    """
    rows = in_years(charts, first, last).filter(F.col("title").isNotNull() & ~lacks_metadata())
    means = [F.round(F.avg(f), DECIMALS).alias(f) for f in features]
    return rows.groupBy("year", "title").agg(F.sum("streams").alias("streams"), *means)


def hits_and_others(charts: DataFrame, features: Sequence[str] = HIT_FEATURES, n: int = HITS) -> DataFrame:
    """(feature, year, hits, others, hit_median, other_median, edge): each feature of a year's ``n`` most streamed songs
    against all other songs of that year.

    ``edge`` is the share of pairs of a hit and another song in which the hit has the greater value, equal values
    counting half: 0.5 where the feature tells nothing. Pairs are never formed. The at most ``n`` values of the hits
    travel to the songs, and each song counts those above and equal to its own.
    """
    songs = cut_lineage(songs_by_year(charts, features))
    top = top_n_per_group(songs, ["year"], [F.desc("streams"), F.asc("title")], n)
    # A year's last hit tells hits from other songs.
    last = Window.partitionBy("year").orderBy(F.desc("position"))
    limits = top.withColumn("_last", F.row_number().over(last)).filter("_last = 1").select(
        "year", F.col("streams").alias("_streams"), F.col("title").alias("_title"))
    hit = (F.col("streams") > F.col("_streams")) | ((F.col("streams") == F.col("_streams")) & (F.col("title") <= F.col("_title")))
    marked = songs.join(F.broadcast(limits), "year").withColumn("hit", hit)
    long = feature_long(marked, ["year", "hit"], features, "value")

    medians = exact_median(long, ["feature", "year", "hit"], "value").groupBy("feature", "year").agg(
        F.max(F.when(F.col("hit"), F.col("median"))).alias("hit_median"), F.max(F.when(~F.col("hit"), F.col("median"))).alias("other_median"))
    values = feature_long(top, ["year"], features, "value").groupBy("feature", "year").agg(F.collect_list("value").alias("_hits"))
    others = long.filter("NOT hit").groupBy("feature", "year", "value").agg(F.count(F.lit(1)).alias("_songs"))
    # Twice the hits above a song's value plus those equal to it keeps the sum in whole numbers.
    won = F.size(F.filter("_hits", lambda x: x > F.col("value"))) + F.size(F.filter("_hits", lambda x: x >= F.col("value")))
    wins = others.join(F.broadcast(values), ["feature", "year"]).groupBy("feature", "year").agg(
        F.sum(F.col("_songs") * won).alias("_won"), F.sum("_songs").alias("others"))
    counted = values.select("feature", "year", F.size("_hits").cast("long").alias("hits"))
    return counted.join(medians, ["feature", "year"]).join(wins, ["feature", "year"], "left").select(
        "feature", "year", "hits", F.coalesce("others", F.lit(0)).alias("others"), "hit_median", "other_median",
        (F.col("_won") / (2 * F.col("hits") * F.col("others"))).alias("edge"))


def hits_against_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audio feature of the year's 100 biggest songs compared with all other charted songs."""
    return hits_and_others(tables.chart_entries(spark, data_dir))


_LOST = " AND ".join(f"{f} = 0" for f in AUDIO_FEATURES)

# Reference SQL (DuckDB); it forms all pairs.
HITS_AGAINST_REST_SQL = f"""
WITH s AS (SELECT CAST(year(date) AS INTEGER) AS year, title, sum(streams) AS streams, {', '.join(f'round(avg({f}), {DECIMALS}) AS {f}' for f in HIT_FEATURES)}
           FROM chart_entries WHERE year(date) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND title IS NOT NULL AND NOT ({_LOST}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY streams DESC, title) <= {HITS} AS hit FROM s),
l AS (SELECT * FROM r UNPIVOT (value FOR feature IN ({', '.join(HIT_FEATURES)}))),
e AS (SELECT a.feature, a.year, avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END) AS edge
      FROM l a JOIN l b ON a.feature = b.feature AND a.year = b.year AND a.hit AND NOT b.hit GROUP BY 1, 2)
SELECT feature, year, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS others,
       median(value) FILTER (hit) AS hit_median, median(value) FILTER (NOT hit) AS other_median, any_value(edge) AS edge
FROM l LEFT JOIN e USING (feature, year) GROUP BY 1, 2"""
