"""k-means fits, silhouette and nearest-centre assignment on small inputs
built here, checked against brute-force numpy computations."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens.operators import clustering, many_clusters
from chartlens.operators.scaling import minmax_scale_columns

FEATS = ["x", "y"]


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for c, (cx, cy) in enumerate([(0, 0), (10, 10), (0, 10)]):
        for i in range(20):
            rows.append((f"t{c}_{i}", float(cx + rng.normal(0, 0.3)), float(cy + rng.normal(0, 0.3)), c))
    return spark.createDataFrame(rows, "title string, x double, y double, truth int")


def _brute_silhouette(points, labels):
    pts = np.array(points)
    lab = np.array(labels)
    if len(set(labels)) < 2:
        return None
    s = []
    for i in range(len(pts)):
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[lab == c].mean() for c in set(labels) if c != lab[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(s))


def test_blobs_are_recovered(spark):
    df = _blobs(spark)
    model, vectors = clustering.fit_kmeans(df, FEATS, 3)
    out = model.transform(vectors).select("title", F.col("prediction").cast("int")).join(df, "title").collect()
    vectors.unpersist()
    groups = {}
    for r in out:
        groups.setdefault(r.truth, set()).add(r.prediction)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_repeated_fit_is_stable(spark):
    df = _blobs(spark)
    runs = []
    for _ in range(2):
        model, vectors = clustering.fit_kmeans(df, FEATS, 3)
        runs.append(sorted((r.title, r.prediction) for r in clustering.assign(model, vectors).collect()))
        vectors.unpersist()
    assert runs[0] == runs[1]


def test_silhouette_matches_brute_force(spark):
    df = _blobs(spark).withColumn("prediction", (F.col("truth") + F.length("title")) % 3)
    rows = df.collect()
    expected = _brute_silhouette([(r.x, r.y) for r in rows], [r.prediction for r in rows])
    got = clustering.silhouette(df, FEATS).first()
    assert got.silhouette == pytest.approx(expected, rel=1e-9)
    assert got.clusters == 3


def test_silhouette_single_cluster_and_singletons(spark):
    one = spark.createDataFrame([(0.0, 1.0, 0), (1.0, 0.0, 0)], "x double, y double, prediction int")
    assert clustering.silhouette(one, FEATS).first().silhouette is None
    lone = spark.createDataFrame([(0.0, 0.0, 0), (5.0, 5.0, 1), (5.0, 6.0, 1)], "x double, y double, prediction int")
    rows = lone.collect()
    expected = _brute_silhouette([(r.x, r.y) for r in rows], [r.prediction for r in rows])
    assert clustering.silhouette(lone, FEATS).first().silhouette == pytest.approx(expected)


def test_nearest_centre_ties_to_smaller_id(spark):
    centres = spark.createDataFrame([(1, [0.0, 0.0]), (0, [2.0, 0.0])], "c int, m array<double>").agg(
        F.collect_list(F.struct("c", "m")).alias("centres")
    )
    pts = spark.createDataFrame([("mid", 1.0, 0.0), ("left", -1.0, 0.0)], "title string, x double, y double")
    got = {r.title: (r.prediction, r.distance) for r in clustering.nearest_centre(pts, centres, FEATS).collect()}
    assert got == {"mid": (0, 1.0), "left": (1, 1.0)}


def test_more_clusters_than_points(spark):
    df = spark.createDataFrame([(f"t{i}", float(i % 3), 0.0) for i in range(9)], "title string, x double, y double")
    model, vectors = clustering.fit_kmeans(df, FEATS, 50)
    preds = {r.prediction for r in clustering.assign(model, vectors).collect()}
    vectors.unpersist()
    assert len(preds) <= 3 and all(0 <= p < 50 for p in preds)


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (2.0, 5.0)], "x double, y double")
    rows = minmax_scale_columns(df, FEATS).collect()
    assert sorted(r.x for r in rows) == [0.0, 0.5, 1.0]
    assert all(r.y == 0.0 for r in rows)


def test_fixed_points_share_clusters(spark):
    df = spark.createDataFrame(
        [(f"t{i}", float(v), float(v)) for i, v in enumerate(itertools.chain([0] * 5, [1] * 5, [7] * 5))],
        "title string, x double, y double",
    )
    model, vectors = clustering.fit_kmeans(df, FEATS, 3)
    pairs = clustering.assign(model, vectors).join(df, "title").collect()
    vectors.unpersist()
    by_point = {}
    for r in pairs:
        by_point.setdefault((r.x, r.y), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_point.values())


def test_more_clusters_than_points_give_each_distinct_point_its_own(spark):
    df = spark.createDataFrame(
        [(f"t{i}", float(v), float(w)) for i, (v, w) in enumerate([(0, 0), (0, 0), (1, 5), (3, 3), (3, 3), (9, 1)])],
        "title string, x double, y double",
    )
    model, vectors = clustering.fit_kmeans(df, FEATS, 50)
    fitted = clustering.assign(model, vectors).collect()
    vectors.unpersist()

    def partition(rows):
        groups = {}
        for r in rows:
            groups.setdefault(r.prediction, set()).add(r.title)
        return sorted(sorted(g) for g in groups.values())

    assert partition(fitted) == [["t0", "t1"], ["t2"], ["t3", "t4"], ["t5"]]


def test_thousands_of_clusters(spark):
    rng = np.random.default_rng(5)
    spots = rng.random((1200, 2)) * 1000
    rows = [(f"t{i}", *map(float, spots[i % 1200] + (i // 1200) * 1e-4)) for i in range(3600)]
    df = spark.createDataFrame(rows, "title string, x double, y double")
    model, vectors = clustering.fit_kmeans(df, FEATS, 1200, points_per_partition=700)
    found = {r.title: r.prediction for r in clustering.assign(model, vectors).collect()}
    assert isinstance(model, clustering.many_clusters.NearestCentre) and vectors.rdd.getNumPartitions() == 6
    vectors.unpersist()
    centres = np.array(model.clusterCenters())
    for title, *point in rows[::50]:
        distance = ((centres - point) ** 2).sum(axis=1)
        assert distance[found[title]] == distance.min()
    assert len(set(found.values())) > 1150
    again, vectors = clustering.fit_kmeans(df, FEATS, 1200, points_per_partition=700)
    vectors.unpersist()
    assert np.array_equal(again.clusterCenters(), centres)


def test_copies_of_fewer_points_than_clusters_each_get_their_own(spark):
    df = spark.range(4000).selectExpr("cast(id as string) title", "id % 900 / 7.0D x", "0.1D y")
    model, vectors = clustering.fit_kmeans(df, FEATS, 1000)
    groups = clustering.assign(model, vectors).join(df, "title").groupBy("prediction").agg(F.count_distinct("x").alias("n")).collect()
    vectors.unpersist()
    assert len(groups) == 900 and {r.n for r in groups} == {1}


def test_nearest_of_many_centres_is_exact_in_blocks_that_fit_a_cache():
    rng = np.random.default_rng(8)
    centres = np.vstack([rng.random((3000, 3)), 5 + rng.random((3000, 3)) * 1e-5])
    centres = np.vstack([centres, centres[:500]])
    points = np.vstack([rng.random((200, 3)), 5 + rng.random((200, 3)) * 1e-5, centres[::50], (centres[:99] + centres[1:100]) / 2])
    found, distance = many_clusters.nearest(points, centres)
    apart = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert np.array_equal(found, apart.argmin(axis=1)) and np.array_equal(distance, apart.min(axis=1))
    blocks = many_clusters._blocks(points, np.ones((4, 6500)))
    assert max(product.nbytes for _, product in blocks) <= 4_000_000
