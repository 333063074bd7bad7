"""k-means clustering of feature profiles and its quality measures.

Fits of few clusters use MLlib; those of thousands, and the silhouette, compare
points with all clusters by matrix products. Nearest-centre assignment is written as
a DataFrame expression: the centres are packed into one array of k entries and
every point is compared with it, so no pairs of points are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.operators import many_clusters

#: From here on, a fit compares points with all centres at once.
MANY_CLUSTERS = 1000
#: Comparisons of a point with a centre that one task makes in a step of such a fit.
COMPARISONS_PER_TASK = 75_000_000


def _points(df: DataFrame, features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def fit_kmeans(
    profiles: DataFrame,
    features: Sequence[str],
    k: int,
    key: str = "title",
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    partitions: int | None = None,
    points_per_partition: int = 50_000,
) -> tuple[KMeansModel | many_clusters.NearestCentre, DataFrame]:
    """Fit k-means on ``profiles`` and return (model, vectors).

    k-means also depends on how points are split into partitions, so the
    points are hash-partitioned by ``key`` into ``partitions`` partitions
    and sorted within them: repeated fits with the same settings give the
    same clusters. By default the count follows the data alone, one
    partition per ``points_per_partition`` points: every Lloyd iteration is
    one job, and tiny tasks would cost more in scheduling than in distance
    computations. Thousands of clusters make partitions smaller, as each
    point costs more. The vectors are persisted (memory and disk) for the
    iterations; the caller unpersists them.
    """
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(profiles)
    points = profiles.count()
    many = MANY_CLUSTERS <= k < points
    if many:
        points_per_partition = min(points_per_partition, max(1, COMPARISONS_PER_TASK // k))
    if partitions is None:
        partitions = max(1, -(-points // points_per_partition))
    vec = vec.select(key, *features, "features").repartition(partitions, key).sortWithinPartitions(key)
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    if many:
        return many_clusters.fit(vec, features, k, seed, max_iter, tol, points_per_partition), vec
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="prediction")
    return km.fit(vec), vec


def assign(model: KMeansModel | many_clusters.NearestCentre, vectors: DataFrame, key: str = "title") -> DataFrame:
    """(key, prediction) for every point: its nearest centre."""
    return model.transform(vectors).select(key, F.col("prediction").cast("int").alias("prediction"))


def _attach(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row, one-column DataFrame to every
    row as a scalar subquery (evaluated once)."""
    return df.withColumn(name, one_row.scalar())


def silhouette(points: DataFrame, features: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Mean squared-Euclidean silhouette of a clustering, and the number of
    clusters; the silhouette is null with fewer than two clusters.

    A point alone in its cluster scores 0. Each point is compared with one
    summary per cluster, never with other points.
    """
    clusters = points.select(F.count_distinct(prediction)).first()[0]
    score = None
    if clusters >= 2:
        score = many_clusters.mean_silhouette(points, features, prediction)
    return points.sparkSession.createDataFrame([(score, clusters)], "silhouette double, clusters bigint")


def centres(points: DataFrame, features: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """One row holding the array of (id, mean point) of every cluster."""
    dims = len(features)
    per = points.groupBy(F.col(prediction).alias("c")).agg(
        F.array(*[F.avg(F.col(f).cast("double")) for f in features[:dims]]).alias("m")
    )
    return per.agg(F.collect_list(F.struct("c", "m")).alias("centres"))


def nearest_centre(
    points: DataFrame, centre_row: DataFrame, features: Sequence[str], key: str = "title"
) -> DataFrame:
    """(key, prediction, distance): the nearest centre by Euclidean distance,
    ties to the smaller centre id."""
    p = _attach(points.select(key, _points(points, features).alias("x")), centre_row, "centres")
    scored = F.transform(
        "centres",
        lambda c: F.struct(
            F.aggregate(
                F.zip_with(F.col("x"), c["m"], lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, t: acc + t
            ).alias("d2"),
            c["c"].alias("c"),
        ),
    )
    best = F.array_min(scored)
    return p.select(key, best["c"].cast("int").alias("prediction"), F.sqrt(best["d2"]).alias("distance"))
