"""Descriptive statistics of the chart table.

Each report is one grouped aggregate (partial aggregation before the
shuffle, so a hot region only ships its per-task partial sums) or a window
over a bounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.credits import credited_names
from chartlens.functions.markets import market_codes
from chartlens.operators.frames import duckdb_unpivot as _unpivot
from chartlens.operators.frames import with_year
from chartlens.operators.quantiles import exact_median
from chartlens.operators.runs import consecutive_runs
from chartlens.session import broadcast_if_small
from chartlens.schema import AUDIO_FEATURES as _AUDIO
from chartlens.schema import FIRST_YEAR, LAST_YEAR
from chartlens.schema import HIT_FEATURES as _HIT


def streams_by_region_year(charts: DataFrame) -> DataFrame:
    """Per region, year and chart: entries, streams and distinct titles."""
    return with_year(charts).groupBy("region", "year", "chart").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").alias("streams"),
        F.count_distinct("title").alias("titles"),
    )


def streams_rollup(charts: DataFrame) -> DataFrame:
    """Stream totals at four levels: (region, year, chart), (region, year),
    (region) and all rows; ``level`` tells real nulls from subtotals."""
    g = with_year(charts).rollup("region", "year", "chart").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").alias("streams"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return g.select(level.cast("int").alias("level"), "region", "year", "chart", "entries", "streams")


def region_year_pivot(charts: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per region with its streams in each year as columns."""
    years = list(range(first, last + 1))
    base = with_year(charts.select("region", "date", "streams"))
    cols = [
        F.sum(F.when(F.col("year") == y, F.col("streams"))).alias(f"streams_{y}") for y in years
    ]
    g = base.groupBy("region").agg(*cols)
    parts = [F.col(f"streams_{y}") for y in years]
    total = F.when(F.coalesce(*parts).isNull(), F.lit(None).cast("bigint")).otherwise(
        sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    )
    return g.select("region", *parts, total.alias("total"))


def title_spread(charts: DataFrame) -> DataFrame:
    """Per title and year: distinct regions, entries, streams and days."""
    base = with_year(charts.filter(F.col("date").isNotNull() & F.col("title").isNotNull()))
    return base.groupBy("title", "year").agg(
        F.count_distinct("region").alias("regions"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").alias("streams"),
        F.count_distinct("date").alias("days"),
    )


def explicit_share(charts: DataFrame) -> DataFrame:
    """Per region and year: streams of explicit tracks and their share of
    the streams whose explicit flag is known."""
    base = with_year(charts.filter(F.col("date").isNotNull()))
    g = base.groupBy("region", "year").agg(
        F.coalesce(F.sum(F.when(F.col("explicit"), F.col("streams"))), F.lit(0)).alias("explicit_streams"),
        F.coalesce(F.sum(F.when(F.col("explicit").isNotNull(), F.col("streams"))), F.lit(0)).alias("known_streams"),
        F.count(F.when(F.col("explicit").isNull(), F.lit(1))).alias("unknown_entries"),
    )
    share = F.when(F.col("known_streams") == 0, F.lit(None).cast("double")).otherwise(
        F.col("explicit_streams") / F.col("known_streams")
    )
    return g.select("region", "year", "explicit_streams", "known_streams", share.alias("share"), "unknown_entries")


def artist_streams(charts: DataFrame) -> DataFrame:
    """Streams per credited artist and year. A credit ``A, B`` gives each
    artist the full streams of the row; a name credited twice counts once.

    Rows are first summed per (credit text, year, track), so each distinct
    credit is split once rather than once per entry.
    """
    base = with_year(charts.filter(F.col("date").isNotNull() & F.col("artist").isNotNull()))
    per_credit = base.groupBy("artist", "year", "track_id").agg(
        F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("entries")
    )
    exploded = per_credit.select("year", "track_id", "streams", "entries", F.explode(credited_names()).alias("name"))
    return exploded.groupBy(F.col("name").alias("artist"), "year").agg(
        F.sum("streams").alias("streams"),
        F.sum("entries").alias("entries"),
        F.count_distinct("track_id").alias("tracks"),
    )


def days_on_chart(charts: DataFrame) -> DataFrame:
    """Per (region, chart, track): days charted, first and last day, peak
    position (smallest nonzero rank) and the earliest day it was reached."""
    base = charts.filter(F.col("date").isNotNull() & F.col("track_id").isNotNull())
    ranked = F.when(F.col("rank") != 0, F.struct(F.col("rank"), F.col("date")))
    g = base.groupBy("region", "chart", "track_id").agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(ranked).alias("_peak"),
        F.sum("streams").alias("streams"),
    )
    return g.select(
        "region", "chart", "track_id", "days", "first_date", "last_date",
        F.col("_peak.rank").alias("peak"), F.col("_peak.date").alias("peak_date"), "streams",
    )


def longest_chart_run(charts: DataFrame) -> DataFrame:
    """Per (region, chart, track): the longest run of consecutive chart
    days, when it started, and how many runs there were."""
    days = (
        charts.filter(F.col("date").isNotNull() & F.col("track_id").isNotNull())
        .select("region", "chart", "track_id", "date")
        .distinct()
    )
    runs = consecutive_runs(days, ["region", "chart", "track_id"], "date")
    g = runs.groupBy("region", "chart", "track_id").agg(
        F.max(F.struct(F.col("run_days"), F.negative(F.unix_date("run_start")).alias("neg"))).alias("_best"),
        F.count(F.lit(1)).alias("runs"),
    )
    return g.select(
        "region", "chart", "track_id", F.col("_best.run_days").alias("run_days"),
        F.date_from_unix_date(F.negative(F.col("_best.neg"))).alias("run_start"), "runs",
    )


def debut_lag(charts: DataFrame) -> DataFrame:
    """Per track: earliest release date, first chart day, the lag in days,
    and how many regions charted it on its debut day.

    Two aggregates and no join: first per (track, day), then per track,
    keeping the earliest day together with its region count.
    """
    base = charts.filter(F.col("track_id").isNotNull())
    per_day = base.groupBy("track_id", "date").agg(
        F.min("release_date").alias("release_date"), F.count_distinct("region").alias("regions")
    )
    firsts = per_day.groupBy("track_id").agg(
        F.min("release_date").alias("release_date"),
        F.min(F.when(F.col("date").isNotNull(), F.struct("date", "regions"))).alias("_debut"),
    )
    return firsts.select(
        "track_id", "release_date", F.col("_debut.date").alias("debut_date"),
        F.datediff(F.col("_debut.date"), F.col("release_date")).cast("int").alias("lag_days"),
        F.coalesce(F.col("_debut.regions"), F.lit(0)).cast("bigint").alias("regions"),
    )


def market_counts(charts: DataFrame) -> DataFrame:
    """Per track: fewest and most distinct market codes over its rows and
    how many distinct list texts were seen. Each distinct (track, list)
    pair is parsed once."""
    base = charts.filter(F.col("track_id").isNotNull() & F.col("available_markets").isNotNull())
    lists = base.select("track_id", "available_markets").distinct()
    n = F.size(F.array_distinct(market_codes("available_markets")))
    return lists.select("track_id", n.alias("n")).groupBy("track_id").agg(
        F.min("n").cast("int").alias("min_markets"),
        F.max("n").cast("int").alias("max_markets"),
        F.count(F.lit(1)).alias("lists"),
    )


def market_reach(charts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per market code: distinct tracks listing it, entries and streams,
    and the iso3 of the country whose iso2 is the code.

    Rows are first reduced to distinct (list, track) pairs with their counts,
    so each market list is parsed once per distinct text, not once per row.
    """
    base = charts.filter(F.col("track_id").isNotNull() & F.col("available_markets").isNotNull())
    per_list = base.groupBy("available_markets", "track_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams")
    )
    exploded = per_list.select(
        F.explode(F.array_distinct(market_codes("available_markets"))).alias("code"),
        "track_id", "entries", "streams",
    )
    g = exploded.groupBy("code").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.sum("entries").alias("entries"),
        F.sum("streams").alias("streams"),
    )
    codes = countries.groupBy(F.col("iso2").alias("code")).agg(F.min("iso3").alias("iso3"))
    return g.join(broadcast_if_small(codes), "code", "left").select("code", "tracks", "entries", "streams", "iso3")


def title_collisions(charts: DataFrame) -> DataFrame:
    """Titles used by at least two distinct tracks."""
    base = charts.filter(F.col("title").isNotNull() & F.col("track_id").isNotNull())
    g = base.groupBy("title").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist").alias("artists"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").alias("streams"),
        (F.max("af_energy") - F.min("af_energy")).alias("energy_spread"),
    )
    return g.filter(F.col("tracks") >= 2)


def release_year_profiles(charts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per release year and feature: number of tracks, mean and exact median
    of the per-track mean features (each track at its earliest release).
    The median is computed with bounded memory per group."""
    base = charts.filter(F.col("track_id").isNotNull() & F.col("release_date").isNotNull())
    tracks = base.groupBy("track_id").agg(
        F.min("release_date").alias("release_date"), *[F.avg(f).alias(f) for f in features]
    )
    long = tracks.select(F.year("release_date").cast("int").alias("release_year"), *features).unpivot(
        ["release_year"], list(features), "feature", "value"
    )
    g = long.groupBy("release_year", "feature").agg(F.count(F.lit(1)).alias("tracks"), F.avg("value").alias("mean"))
    med = exact_median(long, ["release_year", "feature"], "value")
    return g.join(med, ["release_year", "feature"], "left").select("release_year", "feature", "tracks", "mean", "median")


def yearly_feature_medians(charts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per year and feature over all entries: exact median, sample standard
    deviation and entry count. A group is a whole year of entries, so the
    median brackets the middle ranks instead of holding every value."""
    base = with_year(charts.filter(F.col("date").isNotNull()).select("date", *features))
    long = base.select("year", *features).unpivot(["year"], list(features), "feature", "value")
    g = long.groupBy("year", "feature").agg(
        F.stddev_samp("value").alias("stddev"), F.count(F.lit(1)).alias("entries")
    )
    med = exact_median(long, ["year", "feature"], "value")
    return g.join(med, ["year", "feature"], "left").select("year", "feature", "median", "stddev", "entries")


def feature_stream_correlation(charts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per year and feature: Pearson correlation between the title-level mean
    feature and the log of the title's total streams that year."""
    base = with_year(charts.filter(F.col("date").isNotNull() & F.col("title").isNotNull()))
    titles = base.groupBy("year", "title").agg(
        F.sum("streams").alias("streams"), *[F.avg(f).alias(f) for f in features]
    ).filter(F.col("streams") > 0)
    long = titles.select("year", F.log(F.col("streams").cast("double")).alias("ls"), *features).unpivot(
        ["year", "ls"], list(features), "feature", "value"
    )
    g = long.groupBy("year", "feature").agg(
        F.count(F.lit(1)).alias("titles"),
        F.corr("value", "ls").alias("_r"),
    )
    r = F.when(F.col("_r").isNull() | F.isnan("_r"), F.lit(None).cast("double")).otherwise(F.col("_r"))
    return g.select("year", "feature", "titles", r.alias("correlation"))


def preview_rows(charts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by id, then date, region, chart, rank, title and
    track_id (nulls first). ``orderBy`` + ``limit`` runs as a distributed
    top-k: each task keeps its own ``n`` best rows."""
    order = [F.asc_nulls_first(c) for c in ("id", "date", "region", "chart", "rank", "title", "track_id")]
    return charts.orderBy(*order).limit(n)




# Reference SQL (DuckDB) of the chart statistics, over the chart_entries view.

STREAMS_BY_REGION_YEAR_SQL = """
SELECT region, CAST(year(date) AS INTEGER) AS year, chart, count(*) AS entries,
       CAST(sum(streams) AS BIGINT) AS streams, count(DISTINCT title) AS titles
FROM chart_entries GROUP BY 1, 2, 3"""

STREAMS_ROLLUP_SQL = """
SELECT CAST(CASE grouping(region, year, chart) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       region, year, chart, count(*) AS entries, CAST(sum(streams) AS BIGINT) AS streams
FROM (SELECT region, CAST(year(date) AS INTEGER) AS year, chart, streams FROM chart_entries)
GROUP BY ROLLUP (region, year, chart)"""

REGION_YEAR_PIVOT_SQL = (
    "SELECT region, "
    + ", ".join(f"CAST(sum(streams) FILTER (WHERE year(date) = {y}) AS BIGINT) AS streams_{y}" for y in range(2017, 2022))
    + ", CAST(sum(streams) FILTER (WHERE year(date) BETWEEN 2017 AND 2021) AS BIGINT) AS total FROM chart_entries GROUP BY region"
)

TITLE_SPREAD_SQL = """
SELECT title, CAST(year(date) AS INTEGER) AS year, count(DISTINCT region) AS regions, count(*) AS entries,
       CAST(sum(streams) AS BIGINT) AS streams, count(DISTINCT date) AS days
FROM chart_entries WHERE date IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2"""

EXPLICIT_SHARE_SQL = """
SELECT region, year, explicit_streams, known_streams,
       CASE WHEN known_streams = 0 THEN NULL ELSE CAST(explicit_streams AS DOUBLE) / known_streams END AS share,
       unknown_entries
FROM (SELECT region, CAST(year(date) AS INTEGER) AS year,
             CAST(coalesce(sum(streams) FILTER (WHERE explicit), 0) AS BIGINT) AS explicit_streams,
             CAST(coalesce(sum(streams) FILTER (WHERE explicit IS NOT NULL), 0) AS BIGINT) AS known_streams,
             count(*) FILTER (WHERE explicit IS NULL) AS unknown_entries
      FROM chart_entries WHERE date IS NOT NULL GROUP BY 1, 2)"""

ARTIST_STREAMS_SQL = r"""
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, streams, track_id,
         list_distinct(list_filter(list_transform(string_split(artist, ','),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS names
  FROM chart_entries WHERE date IS NOT NULL AND artist IS NOT NULL),
e AS (SELECT year, streams, track_id, unnest(names) AS artist FROM r)
SELECT artist, year, CAST(sum(streams) AS BIGINT) AS streams, count(*) AS entries, count(DISTINCT track_id) AS tracks
FROM e GROUP BY 1, 2"""

DAYS_ON_CHART_SQL = """
WITH b AS (SELECT * FROM chart_entries WHERE date IS NOT NULL AND track_id IS NOT NULL),
g AS (SELECT region, chart, track_id, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
             min(rank) FILTER (WHERE rank <> 0) AS peak, CAST(sum(streams) AS BIGINT) AS streams
      FROM b GROUP BY 1, 2, 3),
pd AS (SELECT b.region, b.chart, b.track_id, min(b.date) AS peak_date FROM b JOIN g
         ON b.region IS NOT DISTINCT FROM g.region AND b.chart IS NOT DISTINCT FROM g.chart
        AND b.track_id = g.track_id AND b.rank = g.peak GROUP BY 1, 2, 3)
SELECT g.region, g.chart, g.track_id, g.days, g.first_date, g.last_date, g.peak, pd.peak_date, g.streams
FROM g LEFT JOIN pd ON g.region IS NOT DISTINCT FROM pd.region AND g.chart IS NOT DISTINCT FROM pd.chart
  AND g.track_id = pd.track_id"""

LONGEST_CHART_RUN_SQL = """
WITH d AS (SELECT DISTINCT region, chart, track_id, date FROM chart_entries WHERE date IS NOT NULL AND track_id IS NOT NULL),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY region, chart, track_id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT region, chart, track_id, min(date) AS run_start, count(*) AS run_days FROM i GROUP BY region, chart, track_id, island),
k AS (SELECT *, row_number() OVER (PARTITION BY region, chart, track_id ORDER BY run_days DESC, run_start) AS rn,
             count(*) OVER (PARTITION BY region, chart, track_id) AS runs FROM r)
SELECT region, chart, track_id, run_days, run_start, runs FROM k WHERE rn = 1"""

DEBUT_LAG_SQL = """
WITH b AS (SELECT * FROM chart_entries WHERE track_id IS NOT NULL),
f AS (SELECT track_id, min(release_date) AS release_date, min(date) AS debut_date FROM b GROUP BY 1),
r AS (SELECT b.track_id, count(DISTINCT b.region) AS regions FROM b JOIN f ON b.track_id = f.track_id AND b.date = f.debut_date GROUP BY 1)
SELECT f.track_id, f.release_date, f.debut_date, CAST(f.debut_date - f.release_date AS INTEGER) AS lag_days,
       coalesce(r.regions, 0) AS regions
FROM f LEFT JOIN r ON f.track_id = r.track_id"""

MARKET_COUNTS_SQL = """
SELECT track_id, CAST(min(n) AS INTEGER) AS min_markets, CAST(max(n) AS INTEGER) AS max_markets,
       count(DISTINCT available_markets) AS lists
FROM (SELECT track_id, available_markets,
             len(list_distinct(regexp_extract_all(available_markets, '''([^'']*)''', 1))) AS n
      FROM chart_entries WHERE track_id IS NOT NULL AND available_markets IS NOT NULL)
GROUP BY 1"""

MARKET_REACH_SQL = """
WITH e AS (SELECT track_id, streams, unnest(list_distinct(regexp_extract_all(available_markets, '''([^'']*)''', 1))) AS code
           FROM chart_entries WHERE track_id IS NOT NULL AND available_markets IS NOT NULL),
g AS (SELECT code, count(DISTINCT track_id) AS tracks, count(*) AS entries, CAST(sum(streams) AS BIGINT) AS streams
      FROM e GROUP BY code),
c AS (SELECT iso2, min(iso3) AS iso3 FROM countries GROUP BY iso2)
SELECT g.code, g.tracks, g.entries, g.streams, c.iso3 FROM g LEFT JOIN c ON c.iso2 = g.code"""

TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT track_id) AS tracks, count(DISTINCT artist) AS artists, count(*) AS entries,
       CAST(sum(streams) AS BIGINT) AS streams, max(af_energy) - min(af_energy) AS energy_spread
FROM chart_entries WHERE title IS NOT NULL AND track_id IS NOT NULL
GROUP BY title HAVING count(DISTINCT track_id) >= 2"""

RELEASE_YEAR_PROFILES_SQL = f"""
WITH t AS (SELECT track_id, min(release_date) AS rd, {', '.join(f'avg({f}) AS {f}' for f in _AUDIO)}
           FROM chart_entries WHERE track_id IS NOT NULL AND release_date IS NOT NULL GROUP BY track_id),
l AS {_unpivot('(SELECT CAST(year(rd) AS INTEGER) AS release_year, ' + ', '.join(_AUDIO) + ' FROM t)', _AUDIO)}
SELECT release_year, feature, count(*) AS tracks, avg(value) AS mean, median(value) AS median
FROM l GROUP BY 1, 2"""

YEARLY_FEATURE_MEDIANS_SQL = f"""
WITH l AS {_unpivot('(SELECT CAST(year(date) AS INTEGER) AS year, ' + ', '.join(_HIT) + ' FROM chart_entries WHERE date IS NOT NULL)', _HIT)}
SELECT year, feature, median(value) AS median, stddev_samp(value) AS stddev, count(*) AS entries
FROM l GROUP BY 1, 2"""

FEATURE_STREAM_CORRELATION_SQL = f"""
WITH t AS (SELECT CAST(year(date) AS INTEGER) AS year, title, sum(streams) AS streams,
                  {', '.join(f'avg({f}) AS {f}' for f in _AUDIO)}
           FROM chart_entries WHERE date IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2 HAVING sum(streams) > 0),
l AS {_unpivot('(SELECT year, ln(CAST(streams AS DOUBLE)) AS ls, ' + ', '.join(_AUDIO) + ' FROM t)', _AUDIO)}
SELECT year, feature, count(*) AS titles,
       CASE WHEN isnan(corr(value, ls)) THEN NULL ELSE corr(value, ls) END AS correlation
FROM l GROUP BY 1, 2"""

PREVIEW_ROWS_SQL = """
SELECT * FROM chart_entries
ORDER BY id NULLS FIRST, date NULLS FIRST, region NULLS FIRST, chart NULLS FIRST, rank NULLS FIRST,
         title NULLS FIRST, track_id NULLS FIRST
LIMIT 5"""
