"""Taste clusters: k-means of songs by audio profile, and reports built on
a title-to-cluster assignment.

Every report takes the assignment as a (title, prediction) DataFrame, so
the same code serves a fitted clustering and a fixed one. The fact table is
always reduced before it meets the assignment: to each region's top entries
(a few hundred rows per region and year) or to per-(year, title) partial
sums, so the join never carries the raw entries and a hot title is combined
map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.operators import clustering
from chartlens.functions.folding import DUCKDB_FOLD
from chartlens.operators.frames import DUCKDB_FIXED_ASSIGNMENT, fixed_assignment, in_years
from chartlens.operators.lookup import join_countries
from chartlens.operators.profiles import attach_assignment, title_profiles
from chartlens.operators.ranking import argmax_per_group, duckdb_top_entries, top_entries
from chartlens.operators.scaling import minmax_scale_columns
from chartlens.plans.success import duckdb_scaled_profiles
from chartlens.session import broadcast_if_small, cut_lineage
from chartlens.schema import CLUSTER_FEATURES, FIRST_YEAR, HIT_FEATURES, LAST_YEAR, TOP_N


def fixed_title_assignment(charts: DataFrame, k: int = 5) -> DataFrame:
    """(title, prediction) for every distinct title: title length modulo k,
    0 for a null title. A deterministic stand-in for a fitted clustering."""
    return charts.select("title").distinct().select("title", fixed_assignment("title", k).alias("prediction"))


def scaled_profiles(charts: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """The scaled title profiles, checkpointed to the shared folder so that
    several fits reuse them without re-aggregating the entries."""
    return cut_lineage(title_profiles(charts, features))


def label_titles(
    charts: DataFrame, k: int, features: Sequence[str] = CLUSTER_FEATURES, seed: int = 1, profiles: DataFrame | None = None
) -> DataFrame:
    """Fit k-means on the scaled title profiles: one row per title with its
    features and prediction.

    The result is checkpointed to the shared folder so later reports never
    refit, even after losing executors. Pass ``profiles`` (from
    :func:`scaled_profiles`) to share one profile table between several fits.
    """
    if profiles is None:
        profiles = scaled_profiles(charts, features)
    model, vectors = clustering.fit_kmeans(profiles, features, k, seed=seed)
    labelled = cut_lineage(
        model.transform(vectors).select("title", *features, F.col("prediction").cast("int").alias("prediction"))
    )
    vectors.unpersist()
    return labelled


def cluster_titles(
    charts: DataFrame, k: int, features: Sequence[str] = CLUSTER_FEATURES, seed: int = 1,
    min_silhouette: float | None = None, profiles: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """:func:`label_titles` with its quality: (title, prediction) rows, and
    one row with the squared-Euclidean silhouette and cluster count. With
    ``min_silhouette`` the fit is rejected (ValueError) unless its
    silhouette exceeds that value."""
    labelled = label_titles(charts, k, features, seed, profiles)
    quality = clustering.silhouette(labelled, features)
    if min_silhouette is not None:
        score = quality.first()["silhouette"]
        if score is None or score <= min_silhouette:
            raise ValueError(f"k-means fit with k={k} has silhouette {score}, not above {min_silhouette}")
    return labelled.select("title", "prediction"), quality


def save_title_model(charts: DataFrame, k: int, path: str, features: Sequence[str] = CLUSTER_FEATURES) -> None:
    """Fit the titles of ``charts`` and save, in one row at ``path``, the
    cluster centres and the bounds that scale each feature."""
    means = cut_lineage(charts.groupBy("title").agg(*[F.avg(f).alias(f) for f in features]))
    model, vectors = clustering.fit_kmeans(minmax_scale_columns(means, features), features, k)
    vectors.unpersist()
    centres = F.array(*[
        F.struct(F.lit(i).alias("c"), F.array(*[F.lit(float(x)) for x in centre]).alias("m"))
        for i, centre in enumerate(model.clusterCenters())
    ])
    low, high = (F.array(*[f(x) for x in features]).alias(n) for f, n in ((F.min, "low"), (F.max, "high")))
    means.agg(low, high).withColumn("centres", centres).coalesce(1).write.mode("overwrite").parquet(path)


def label_new_titles(
    new: DataFrame, charts: DataFrame, path: str, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """(title, prediction, distance, known): the nearest centre of the model
    saved at ``path`` for every title of ``new``, and whether ``charts`` has
    the title. New titles may lie outside the saved bounds."""
    saved = new.sparkSession.read.parquet(path)
    bounds = saved.first()
    points = new.groupBy("title").agg(*[
        ((F.avg(f) - low) / (high - low if high > low else 1.0)).alias(f)
        for f, low, high in zip(features, bounds["low"], bounds["high"], strict=True)
    ])
    labelled = clustering.nearest_centre(points, saved.select("centres"), features)
    titles = charts.select(F.col("title").alias("_title"), F.lit(True).alias("known")).distinct()
    return labelled.join(titles, F.col("title").eqNullSafe(F.col("_title")), "left").select(
        "title", "prediction", "distance", F.coalesce("known", F.lit(False)).alias("known")
    )


def kmeans_k_sweep(
    charts: DataFrame,
    ks: Sequence[int] = range(2, 11),
    features: Sequence[str] = CLUSTER_FEATURES,
    parallel_fits: int = 4,
) -> DataFrame:
    """(k, clusters, silhouette) for k-means fits over a range of k.

    The scaled profiles are checkpointed once and shared by every fit. Each
    fit is a chain of small jobs coordinated by the driver, so up to
    ``parallel_fits`` fits run at the same time from a thread pool and keep
    the executors busy; every fit stays deterministic.
    """
    from concurrent.futures import ThreadPoolExecutor

    profiles = cut_lineage(title_profiles(charts, features))

    def fit(k: int) -> tuple:
        model, vectors = clustering.fit_kmeans(profiles, features, k)
        labelled = model.transform(vectors).select(*features, F.col("prediction").cast("int").alias("prediction"))
        row = clustering.silhouette(labelled, features).first()
        vectors.unpersist()
        return (int(k), int(row["clusters"]), row["silhouette"])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(list(ks))))) as pool:
        rows = list(pool.map(fit, list(ks)))
    return charts.sparkSession.createDataFrame(rows, "k int, clusters int, silhouette double")


def top_labelled(
    charts: DataFrame, assignment: DataFrame, n: int = TOP_N, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Each region's top ``n`` entries per year, labelled with their cluster."""
    base = in_years(charts.select("id", "title", "date", "region", "streams"), first, last)
    top = top_entries(base, ["year", "region"], n, tie_break=["title"])
    return attach_assignment(top, assignment)


def dominant_clusters(
    charts: DataFrame,
    countries: DataFrame,
    assignment: DataFrame,
    n: int = TOP_N,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """(year, region, country, prediction): per year and country, the cluster
    with the most streams among the region's top ``n`` entries (ties to the
    smaller cluster id)."""
    sums = top_labelled(charts, assignment, n, first, last).groupBy("year", "region", "prediction").agg(
        F.sum("streams").alias("streams")
    )
    best = argmax_per_group(sums, ["year", "region"], "streams", "prediction")
    return join_countries(best.select("year", "region", "prediction"), countries, regions=charts).select(
        "year", "region", "country", "prediction"
    )


def cluster_stream_shares(
    charts: DataFrame, assignment: DataFrame, n: int = TOP_N, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Per year, region and cluster: streams and entries among the region's
    top ``n`` entries and the cluster's share of their streams."""
    g = top_labelled(charts, assignment, n, first, last).groupBy("year", "region", "prediction").agg(
        F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("entries")
    )
    total = F.sum("streams").over(Window.partitionBy("year", "region"))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("streams") / total)
    return g.select("year", "region", "prediction", "streams", share.alias("share"), "entries")


def cluster_map_layer(dominant: DataFrame, countries: DataFrame) -> DataFrame:
    """Dominant clusters as a categorical map layer: one row per year and
    country code, the category from the region whose name sorts first."""
    names = countries.groupBy("iso3").agg(F.min("country_common").alias("name"))
    per_code = dominant.groupBy("year", F.col("country").alias("code")).agg(
        F.min(F.struct("region", "prediction")).alias("_first")
    )
    joined = per_code.join(broadcast_if_small(names), per_code.code == names.iso3, "left")
    return joined.select(
        "year", "code", "name", F.col("_first.prediction").cast("string").alias("category")
    )


def interval_count(assignment: DataFrame) -> DataFrame:
    """One row, column ``n``: with m the number of titles in the smallest
    cluster, 1000 if m >= 1000, else m - 1."""
    m = assignment.groupBy("prediction").agg(F.count(F.lit(1)).alias("titles")).agg(F.min("titles").alias("m"))
    return m.select(F.when(F.col("m") >= 1000, F.lit(1000)).otherwise(F.col("m") - 1).cast("bigint").alias("n"))


def cluster_size_summary(charts: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per cluster: titles, entries and streams, and the interval count n."""
    per_title = charts.groupBy("title").agg(F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams"))
    labelled = attach_assignment(per_title, assignment)
    g = labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("entries").alias("entries"), F.sum("streams").alias("streams")
    )
    return g.withColumn("n", interval_count(assignment).scalar()).select(
        F.col("prediction").cast("int").alias("prediction"), "titles", "entries", "streams", "n"
    )


def cluster_year_stats(
    charts: DataFrame, assignment: DataFrame, features: Sequence[str], years: tuple[int, int] | None = None
) -> DataFrame:
    """Per year and cluster: streams, entries and the mean raw value of each
    feature. Entries are first summed per (year, title)."""
    base = charts.select("title", "date", "streams", *features).filter(F.col("date").isNotNull())
    base = in_years(base, *years) if years else base.withColumn("year", F.year("date").cast("int"))
    per_title = base.groupBy("year", "title").agg(
        F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("entries"),
        *[F.sum(f).alias(f) for f in features],
    )
    labelled = attach_assignment(per_title, assignment)
    g = labelled.groupBy("year", "prediction").agg(
        F.sum("streams").alias("streams"), F.sum("entries").alias("entries"),
        *[F.sum(f).alias(f) for f in features],
    )
    return g.select(
        "year", F.col("prediction").cast("int").alias("prediction"), "streams", "entries",
        *[(F.col(f) / F.col("entries")).alias(f) for f in features],
    )


def cluster_year_profiles(charts: DataFrame, assignment: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long form of :func:`cluster_year_stats`: one row per year, cluster and
    feature with streams, mean and entries."""
    stats = cluster_year_stats(charts, assignment, features)
    long = stats.unpivot(["year", "prediction", "streams", "entries"], list(features), "feature", "mean")
    return long.select("year", "prediction", "feature", "streams", "mean", "entries")


def nearest_centroid_assign(
    charts: DataFrame, assignment: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Every title's nearest cluster centre in scaled feature space, where
    the centres are the mean points of the given assignment's clusters."""
    points = title_profiles(charts, features)
    labelled = attach_assignment(points, assignment)
    centre_row = clustering.centres(labelled, features)
    return clustering.nearest_centre(points, centre_row, features)


def silhouette_of_assignment(
    charts: DataFrame, assignment: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Silhouette (squared Euclidean) of an assignment of the scaled title
    profiles, and its cluster count."""
    labelled = attach_assignment(title_profiles(charts, features), assignment)
    return clustering.silhouette(labelled, features)


# Reference SQL (DuckDB) of the reports on the fixed title assignment
# (title length modulo 5, null title 0).
_FIXED = DUCKDB_FIXED_ASSIGNMENT


def _fold(x: str) -> str:
    return DUCKDB_FOLD.format(x=x)


_TOP = duckdb_top_entries(TOP_N, FIRST_YEAR, LAST_YEAR, "id, title, region, streams, date")

_TOP_SUMS = f"""(SELECT year, region, {_FIXED.format(x='title')} AS prediction, sum(streams) AS streams, count(*) AS entries
   FROM {_TOP} GROUP BY 1, 2, 3)"""

DOMINANT_CLUSTER_GIVEN_ASSIGNMENT_SQL = f"""
WITH s AS {_TOP_SUMS},
best AS (SELECT *, row_number() OVER (PARTITION BY year, region ORDER BY streams DESC, prediction) AS r2 FROM s)
SELECT best.year, best.region, c.iso3 AS country, best.prediction
FROM best JOIN countries c ON {_fold('best.region')} = {_fold('c.country_common')} WHERE r2 = 1"""

CLUSTER_STREAM_SHARES_SQL = f"""
WITH s AS {_TOP_SUMS}
SELECT year, region, prediction, CAST(streams AS BIGINT) AS streams,
       CASE WHEN sum(streams) OVER (PARTITION BY year, region) = 0 THEN NULL
            ELSE CAST(streams AS DOUBLE) / sum(streams) OVER (PARTITION BY year, region) END AS share,
       entries
FROM s"""

CLUSTER_MAP_LAYER_SQL = f"""
WITH d AS ({DOMINANT_CLUSTER_GIVEN_ASSIGNMENT_SQL}),
per AS (SELECT year, country AS code, arg_min(prediction, region) AS pred FROM d GROUP BY 1, 2),
n AS (SELECT iso3, min(country_common) AS name FROM countries GROUP BY iso3)
SELECT per.year, per.code, n.name, CAST(per.pred AS VARCHAR) AS category FROM per LEFT JOIN n ON n.iso3 = per.code"""

CLUSTER_SIZE_SUMMARY_SQL = f"""
WITH t AS (SELECT title, count(*) AS entries, sum(streams) AS streams FROM chart_entries GROUP BY title),
g AS (SELECT {_FIXED.format(x='title')} AS prediction, count(*) AS titles, CAST(sum(entries) AS BIGINT) AS entries,
             CAST(sum(streams) AS BIGINT) AS streams FROM t GROUP BY 1)
SELECT prediction, titles, entries, streams,
       CAST(CASE WHEN min(titles) OVER () >= 1000 THEN 1000 ELSE min(titles) OVER () - 1 END AS BIGINT) AS n
FROM g"""

CLUSTER_YEAR_PROFILES_SQL = f"""
WITH g AS (SELECT CAST(year(date) AS INTEGER) AS year, {_FIXED.format(x='title')} AS prediction,
                  CAST(sum(streams) AS BIGINT) AS streams, count(*) AS entries,
                  {', '.join(f'avg({f}) AS {f}' for f in HIT_FEATURES)}
           FROM chart_entries WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT year, prediction, feature, streams, mean, entries
FROM (SELECT * FROM g UNPIVOT INCLUDE NULLS (mean FOR feature IN ({', '.join(HIT_FEATURES)})))"""

_POINTS = f"""(SELECT *, {_FIXED.format(x='title')} AS c FROM {duckdb_scaled_profiles(CLUSTER_FEATURES)})"""


def _sq(a: str, b: str) -> str:
    return " + ".join(f"({a}.{f} - {b}.{f}) * ({a}.{f} - {b}.{f})" for f in CLUSTER_FEATURES)


SILHOUETTE_GIVEN_ASSIGNMENT_SQL = f"""
WITH p AS {_POINTS},
pairs AS (SELECT a.title AS t, a.c AS ca, b.c AS cb, {_sq('a', 'b')} AS d
          FROM p a JOIN p b ON a.title IS DISTINCT FROM b.title),
per AS (SELECT t, ca, cb, avg(d) AS md FROM pairs GROUP BY t, ca, cb),
ab AS (SELECT t, ca, max(md) FILTER (WHERE cb = ca) AS a, min(md) FILTER (WHERE cb <> ca) AS b FROM per GROUP BY t, ca),
pts AS (SELECT p.title, p.c, ab.a, ab.b FROM p LEFT JOIN ab ON p.title IS NOT DISTINCT FROM ab.t),
s AS (SELECT CASE WHEN a IS NULL OR b IS NULL OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM pts),
k AS (SELECT count(DISTINCT c) AS clusters FROM p)
SELECT CASE WHEN k.clusters >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette, k.clusters FROM k"""

NEAREST_CENTROID_ASSIGN_SQL = f"""
WITH p AS {_POINTS},
cen AS (SELECT c, {', '.join(f'avg({f}) AS {f}' for f in CLUSTER_FEATURES)} FROM p GROUP BY c),
d AS (SELECT p.title, cen.c AS prediction, {_sq('p', 'cen')} AS d2 FROM p, cen),
r AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY d2, prediction) AS rn FROM d)
SELECT title, prediction, sqrt(d2) AS distance FROM r WHERE rn = 1"""
