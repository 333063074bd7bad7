"""Taste similarity between regions.

Exact overlaps come from each region's top entries: titles are joined on
(year, title), so only regions that actually share a title meet, and each
title's region list is bounded by the number of regions. Approximate
overlaps of whole catalogues use theta sketches: one sketch per
(year, region), combined pairwise with sketch set operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.operators.frames import in_years, with_year
from chartlens.operators.graph import connected_components
from chartlens.operators.ranking import duckdb_top_entries, top_entries
from chartlens.schema import FIRST_YEAR, LAST_YEAR, TOP_N

SIMILAR_JACCARD = 0.25


def _top(charts: DataFrame, n: int, first: int, last: int) -> DataFrame:
    base = in_years(charts.select("id", "title", "date", "region", "streams"), first, last)
    return top_entries(base, ["year", "region"], n, tie_break=["title"])


def _region_pairs(regions: DataFrame) -> DataFrame:
    """Every unordered pair of distinct regions of the same year, a < b."""
    a = regions.select("year", F.col("region").alias("region_a"))
    b = regions.select("year", F.col("region").alias("region_b"))
    return a.join(b, "year").filter(F.col("region_a") < F.col("region_b"))


def country_taste_similarity(
    charts: DataFrame, n: int = TOP_N, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """(year, region_a, region_b, shared, jaccard) over the distinct titles
    of each region's top ``n`` entries.

    Each region-year's title set has at most ``n`` members (it comes from
    the group-limited top list), so the sets are collected per region-year
    and compared pairwise with array intersections: only the output's
    region pairs are ever formed.
    """
    top = _top(charts, n, first, last).filter(F.col("region").isNotNull())
    sets = top.groupBy("year", "region").agg(
        F.collect_set(F.when(F.col("title").isNotNull(), F.col("title"))).alias("titles")
    )
    a = sets.select("year", F.col("region").alias("region_a"), F.col("titles").alias("ta"))
    b = sets.select("year", F.col("region").alias("region_b"), F.col("titles").alias("tb"))
    pairs = a.join(b, "year").filter(F.col("region_a") < F.col("region_b"))
    shared = F.size(F.array_intersect("ta", "tb")).cast("bigint")
    union = F.size("ta") + F.size("tb") - shared
    jac = F.when(union == 0, F.lit(None).cast("double")).otherwise(shared / union)
    return pairs.select("year", "region_a", "region_b", shared.alias("shared"), jac.alias("jaccard"))


def taste_components(
    charts: DataFrame, threshold: float = SIMILAR_JACCARD, n: int = TOP_N, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """(year, region, component, size): regions linked by top-title jaccard
    of at least ``threshold`` form components named by their smallest region."""
    sim = country_taste_similarity(charts, n, first, last)
    edges = sim.filter(F.col("jaccard") >= threshold).select(
        "year", F.col("region_a").alias("src"), F.col("region_b").alias("dst")
    )
    nodes = (
        in_years(charts.select("date", "region"), first, last)
        .filter(F.col("region").isNotNull()).select("year", "region").distinct()
    )
    return connected_components(nodes, edges, ["year"], "region")


def global_overlap(
    charts: DataFrame, n: int = TOP_N, first: int = FIRST_YEAR, last: int = LAST_YEAR, global_region: str = "Global"
) -> DataFrame:
    """(year, region, streams, global_streams, share, titles_shared): how much
    of each region's top-``n`` streams goes to titles in the global top ``n``.

    The global title set has at most ``n`` titles per year, a proven bound,
    so it is broadcast.
    """
    top = _top(charts, n, first, last)
    glob = (
        top.filter((F.col("region") == global_region) & F.col("title").isNotNull())
        .select("year", "title").distinct().withColumn("_in", F.lit(True))
    )
    others = top.filter(~F.col("region").eqNullSafe(F.lit(global_region)))
    # At most n titles per year (one region's top list): bounded by construction.
    j = others.join(F.broadcast(glob), ["year", "title"], "left")
    g = j.groupBy("year", "region").agg(
        F.sum("streams").alias("streams"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("streams"))), F.lit(0)).cast("bigint").alias("global_streams"),
        F.count_distinct(F.when(F.col("_in"), F.col("title"))).alias("titles_shared"),
    )
    share = F.when(F.col("streams") == 0, F.lit(None).cast("double")).otherwise(F.col("global_streams") / F.col("streams"))
    return g.select("year", "region", "streams", "global_streams", share.alias("share"), "titles_shared")


def taste_similarity_approx(charts: DataFrame) -> DataFrame:
    """(year, region_a, region_b, jaccard): estimated overlap of all tracks
    charted by two regions in a year, from theta sketches (exact while a
    region-year has at most 4096 distinct tracks)."""
    base = with_year(charts.filter(F.col("date").isNotNull() & F.col("track_id").isNotNull() & F.col("region").isNotNull()))
    sk = base.groupBy("year", "region").agg(F.theta_sketch_agg("track_id").alias("sk"))
    a = sk.select("year", F.col("region").alias("region_a"), F.col("sk").alias("ska"))
    b = sk.select("year", F.col("region").alias("region_b"), F.col("sk").alias("skb"))
    pairs = a.join(b, "year").filter(F.col("region_a") < F.col("region_b"))
    inter = F.theta_sketch_estimate(F.theta_intersection("ska", "skb"))
    union = F.theta_sketch_estimate(F.theta_union("ska", "skb"))
    jac = F.when(union == 0, F.lit(None).cast("double")).otherwise(inter.cast("double") / union)
    return pairs.select("year", "region_a", "region_b", jac.alias("jaccard"))


def distinct_tracks_approx(charts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(region, year, tracks, entries): HyperLogLog++ estimate of distinct
    tracks and the exact entry count."""
    base = with_year(charts.filter(F.col("date").isNotNull()))
    return base.groupBy("region", "year").agg(
        F.approx_count_distinct("track_id", rsd).alias("tracks"), F.count(F.lit(1)).alias("entries")
    )


def streams_quantiles_approx(charts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(region, year, entries, p50, p90, p99) from a mergeable quantile
    summary (rank error 1/accuracy); each value is one of the actual values."""
    base = with_year(charts.filter(F.col("date").isNotNull()))
    g = base.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("streams", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("region", "year", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_titles(charts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """(year, title, streams, share) for titles carrying at least
    ``min_share`` of a year's streams.

    Exact, in one pass over the entries: per-(year, title) sums are combined
    map-side before the shuffle, and the year totals are summed from those
    per-title sums rather than from a second scan.
    """
    base = with_year(charts.filter(F.col("date").isNotNull() & F.col("title").isNotNull()))
    per_title = base.groupBy("year", "title").agg(F.sum("streams").alias("streams"))
    totals = per_title.groupBy("year").agg(F.sum("streams").alias("_total"))
    # One row per calendar year: bounded by the calendar, not by the data.
    j = per_title.join(F.broadcast(totals), "year")
    share = F.col("streams") / F.col("_total")
    return j.select("year", "title", "streams", share.alias("share")).filter(F.col("share") >= min_share)


# Reference SQL (DuckDB) of the exact taste reports.
_TOP = duckdb_top_entries(TOP_N, FIRST_YEAR, LAST_YEAR, "id, title, region, streams, date")

COUNTRY_TASTE_SIMILARITY_SQL = f"""
WITH t AS {_TOP},
reg AS (SELECT DISTINCT year, region FROM t WHERE region IS NOT NULL),
s AS (SELECT DISTINCT year, region, title FROM t WHERE title IS NOT NULL AND region IS NOT NULL),
pairs AS (SELECT a.year, a.region AS region_a, b.region AS region_b FROM reg a JOIN reg b ON a.year = b.year AND a.region < b.region),
sh AS (SELECT a.year, a.region AS region_a, b.region AS region_b, count(*) AS shared
       FROM s a JOIN s b ON a.year = b.year AND a.title = b.title AND a.region < b.region GROUP BY 1, 2, 3),
sz AS (SELECT year, region, count(*) AS size FROM s GROUP BY 1, 2),
j AS (SELECT p.year, p.region_a, p.region_b, coalesce(sh.shared, 0) AS shared,
             coalesce(za.size, 0) + coalesce(zb.size, 0) - coalesce(sh.shared, 0) AS u
      FROM pairs p LEFT JOIN sh ON sh.year = p.year AND sh.region_a = p.region_a AND sh.region_b = p.region_b
      LEFT JOIN sz za ON za.year = p.year AND za.region = p.region_a
      LEFT JOIN sz zb ON zb.year = p.year AND zb.region = p.region_b)
SELECT year, region_a, region_b, shared, CASE WHEN u = 0 THEN NULL ELSE CAST(shared AS DOUBLE) / u END AS jaccard FROM j"""

TASTE_COMPONENTS_SQL = f"""
WITH RECURSIVE sim AS ({COUNTRY_TASTE_SIMILARITY_SQL}),
e AS (SELECT year, region_a AS s, region_b AS d FROM sim WHERE jaccard >= {SIMILAR_JACCARD}
      UNION SELECT year, region_b, region_a FROM sim WHERE jaccard >= {SIMILAR_JACCARD}),
nodes AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, region FROM chart_entries
          WHERE date >= DATE '{FIRST_YEAR}-01-01' AND date < DATE '{LAST_YEAR + 1}-01-01' AND region IS NOT NULL),
reach(year, s, d) AS (SELECT year, region, region FROM nodes
                      UNION SELECT r.year, r.s, e.d FROM reach r JOIN e ON r.year = e.year AND r.d = e.s),
comp AS (SELECT year, s AS region, min(d) AS component FROM reach GROUP BY 1, 2)
SELECT year, region, component, count(*) OVER (PARTITION BY year, component) AS size FROM comp"""

GLOBAL_OVERLAP_SQL = f"""
WITH t AS {_TOP},
g AS (SELECT DISTINCT year, title FROM t WHERE region = 'Global' AND title IS NOT NULL),
o AS (SELECT t.year, t.region, t.title, t.streams, g.title IS NOT NULL AS inn
      FROM t LEFT JOIN g ON t.year = g.year AND t.title = g.title WHERE t.region IS DISTINCT FROM 'Global'),
a AS (SELECT year, region, CAST(sum(streams) AS BIGINT) AS streams,
             CAST(coalesce(sum(streams) FILTER (WHERE inn), 0) AS BIGINT) AS global_streams,
             count(DISTINCT title) FILTER (WHERE inn) AS titles_shared FROM o GROUP BY 1, 2)
SELECT year, region, streams, global_streams,
       CASE WHEN streams = 0 THEN NULL ELSE CAST(global_streams AS DOUBLE) / streams END AS share, titles_shared FROM a"""

TASTE_SIMILARITY_EXACT_SQL = """
WITH s AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, region, track_id FROM chart_entries
           WHERE date IS NOT NULL AND track_id IS NOT NULL AND region IS NOT NULL),
reg AS (SELECT DISTINCT year, region FROM s),
pairs AS (SELECT a.year, a.region AS region_a, b.region AS region_b FROM reg a JOIN reg b ON a.year = b.year AND a.region < b.region),
sh AS (SELECT a.year, a.region AS region_a, b.region AS region_b, count(*) AS shared
       FROM s a JOIN s b ON a.year = b.year AND a.track_id = b.track_id AND a.region < b.region GROUP BY 1, 2, 3),
sz AS (SELECT year, region, count(*) AS size FROM s GROUP BY 1, 2)
SELECT p.year, p.region_a, p.region_b,
       CAST(coalesce(sh.shared, 0) AS DOUBLE) / (za.size + zb.size - coalesce(sh.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN sh ON sh.year = p.year AND sh.region_a = p.region_a AND sh.region_b = p.region_b
JOIN sz za ON za.year = p.year AND za.region = p.region_a JOIN sz zb ON zb.year = p.year AND zb.region = p.region_b"""

HEAVY_HITTER_TITLES_SQL = """
WITH b AS (SELECT CAST(year(date) AS INTEGER) AS year, title, streams FROM chart_entries WHERE date IS NOT NULL AND title IS NOT NULL),
t AS (SELECT year, title, sum(streams) AS streams FROM b GROUP BY 1, 2),
y AS (SELECT year, sum(streams) AS total FROM b GROUP BY 1)
SELECT t.year, t.title, CAST(t.streams AS BIGINT) AS streams, CAST(t.streams AS DOUBLE) / y.total AS share
FROM t JOIN y ON t.year = y.year WHERE CAST(t.streams AS DOUBLE) / y.total >= 0.001"""
