"""Report files, fitted clusterings, sketches and the feature model: laws
and brute-force checks where no fixed output exists."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens import jobs
from chartlens.plans import clusters, model
from chartlens.sources import tables


@pytest.fixture(scope="module")
def charts(spark, small_dir):
    return tables.chart_entries(spark, small_dir)


def test_table_by_year_keeps_all_rows_and_prunes(spark, odd_dir):
    from conftest import rows_of

    source = tables.chart_entries(spark, odd_dir)
    for _ in range(2):
        table = jobs.chart_table_by_year(spark, odd_dir)
    assert rows_of(table.drop("year")) == rows_of(source) and table.filter("not year <=> year(date)").isEmpty()
    assert all("year=2019" in f for f in table.filter("year = 2019").select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_saved_model_labels_known_titles_as_the_fit_does(spark, charts):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clusters.save_title_model(charts, 5, path)
    got = {r.title: r for r in clusters.label_new_titles(charts, charts.filter("title is not null"), path).collect()}
    fitted = {r.title: r.prediction for r in clusters.label_titles(charts, 5).collect()}
    assert {t: r.prediction for t, r in got.items()} == fitted
    assert all(r.known == (t is not None) and r.distance >= 0 for t, r in got.items())


def test_cluster_titles_laws(charts):
    assignment, quality = clusters.cluster_titles(charts, 5)
    rows = assignment.collect()
    assert len(rows) == charts.select("title").distinct().count()
    preds = {r.prediction for r in rows}
    assert preds <= set(range(5)) and len(preds) > 1
    q = quality.first()
    assert q.clusters == len(preds) and -1 <= q.silhouette <= 1


def test_regional_clusters_row_set_matches_fixed_assignment(spark, small_dir, charts):
    fitted = jobs.regional_clusters(spark, small_dir).select("year", "region", "country").collect()
    fixed = jobs.dominant_cluster_given_assignment(spark, small_dir).select("year", "region", "country").collect()
    assert sorted(map(tuple, fitted)) == sorted(map(tuple, fixed))


def test_hit_profiles_band_is_symmetric(spark, small_dir):
    rows = jobs.hit_profiles(spark, small_dir).collect()
    assert len(rows) == 50
    for r in rows:
        if r.ci_lower is not None:
            assert r.ci_lower <= r.median <= r.ci_upper
            assert (r.median - r.ci_lower) == pytest.approx(r.ci_upper - r.median)


def test_distinct_tracks_estimate_within_bounds(spark, small_dir):
    approx = {(r.region, r.year): r.tracks for r in jobs.distinct_tracks_approx(spark, small_dir).collect()}
    exact = (
        tables.chart_entries(spark, small_dir).filter(F.col("date").isNotNull())
        .groupBy("region", F.year("date").alias("year")).agg(F.count_distinct("track_id").alias("n")).collect()
    )
    errors = [abs(approx[(r.region, r.year)] - r.n) / max(r.n, 1) for r in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, small_dir, charts):
    got = jobs.streams_quantiles_approx(spark, small_dir).collect()
    groups = {}
    for r in charts.filter(F.col("date").isNotNull()).select("region", F.year("date").alias("y"), "streams").collect():
        groups.setdefault((r.region, r.y), []).append(r.streams)
    for r in got:
        values = sorted(groups[(r.region, r.year)])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values[max(0, int(np.ceil((q - 0.01) * n)) - 1)]
            hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)) - 1)]
            assert v in values and lo <= v <= hi


def test_taste_signatures_exact_on_equal_and_disjoint_sets(spark):
    from chartlens.plans import taste

    rows = [("A", "t1"), ("A", "t2"), ("B", "t1"), ("B", "t2"), ("C", "t9")]
    df = spark.createDataFrame(
        [(r, t, __import__("datetime").date(2019, 1, 1)) for r, t in rows], "region string, track_id string, date date"
    )
    got = {(r.region_a, r.region_b): r.jaccard for r in taste.taste_similarity_approx(df).collect()}
    assert got == {("A", "B"): 1.0, ("A", "C"): 0.0, ("B", "C"): 0.0}


def test_feature_model_matches_least_squares(charts):
    out = model.success_feature_model(charts)
    rows = out.collect()
    assert sorted(r.influence_rank for r in rows) == list(range(1, len(rows) + 1))
    ranked = sorted(rows, key=lambda r: r.influence_rank)
    assert all(abs(a.coefficient) >= abs(b.coefficient) for a, b in zip(ranked, ranked[1:]))
    assert rows[0].test_r2 is None or rows[0].test_r2 <= 1.0
    # Brute force: ordinary least squares on the same training split.
    train, _ = model.split_titles(model.title_training_rows(charts))
    pdf = train.toPandas()
    feats = [r.feature for r in rows]
    x = pdf[feats].to_numpy()
    std = x.std(axis=0, ddof=1)
    keep = std > 0
    xs = (x[:, keep] - x[:, keep].mean(axis=0)) / std[keep]
    design = np.column_stack([np.ones(len(xs)), xs])
    beta, *_ = np.linalg.lstsq(design, pdf["label"].to_numpy(), rcond=None)
    coef = {f: c for f, c in zip(np.array(feats)[keep], beta[1:])}
    for r in rows:
        if r.feature in coef:
            assert r.coefficient == pytest.approx(coef[r.feature], rel=1e-4, abs=1e-6)


def test_kmeans_k_sweep_laws(spark, small_dir):
    rows = sorted(jobs.kmeans_k_sweep(spark, small_dir).collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(2, 11))
    for r in rows:
        assert 1 <= r.clusters <= r.k
        assert r.silhouette is None or -1.0 <= r.silhouette <= 1.0


def test_fit_quality_matches_brute_force_silhouette(spark, small_dir, charts):
    from chartlens.operators import clustering
    from chartlens.operators.profiles import attach_assignment, title_profiles
    from chartlens.schema import CLUSTER_FEATURES

    assignment, quality = clusters.cluster_titles(charts, 5)
    points = attach_assignment(title_profiles(charts, CLUSTER_FEATURES), assignment).collect()
    x = np.array([[r[f] for f in CLUSTER_FEATURES] for r in points])
    lab = np.array([r.prediction for r in points])
    s = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    assert quality.first().silhouette == pytest.approx(float(np.mean(s)), rel=1e-9)
    assert clustering is not None


def test_feature_labels_cover_every_column(spark, small_dir):
    rows = {r.field: r for r in jobs.feature_labels(spark, small_dir).collect()}
    assert len(rows) == 29
    assert rows["streams"].label == "Listening count" and rows["title"].label == "Title"
    assert (rows["af_loudness"].lo, rows["af_loudness"].hi) == (-60.0, 3.0)
    assert (rows["af_mode"].lo, rows["af_mode"].hi) == (0.0, 1.0)
    assert rows["id"].lo is None and rows["id"].label == "Identifier"


def test_silhouette_gate(charts):
    with pytest.raises(ValueError):
        clusters.cluster_titles(charts, 5, min_silhouette=1.0)
    assignment, _ = clusters.cluster_titles(charts, 5, min_silhouette=-1.0)
    assert assignment.count() > 0
