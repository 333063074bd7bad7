"""Properties that hold on any chart table."""

import pytest
from pyspark.sql import functions as F

from chartlens import jobs
from chartlens.schema import CLUSTER_FEATURES, TREND_FEATURES
from chartlens.sources import tables
from chartlens.sources.ingest import quarantine, typed_charts


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scaled_profiles_span_unit_interval(spark, request, which):
    df = jobs.title_profiles_scaled(spark, request.getfixturevalue(which))
    row = df.agg(*[F.min(f).alias(f"lo_{f}") for f in CLUSTER_FEATURES], *[F.max(f).alias(f"hi_{f}") for f in CLUSTER_FEATURES]).first()
    for f in CLUSTER_FEATURES:
        assert row[f"lo_{f}"] == 0.0
        assert row[f"hi_{f}"] in (0.0, 1.0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_success_curve_sums_to_all_streams(spark, request, which):
    data = request.getfixturevalue(which)
    total = tables.chart_entries(spark, data).agg(F.sum("streams")).first()[0]
    sums = {r.feature: r.s for r in jobs.success_curves(spark, data).groupBy("feature").agg(F.sum("streams").alias("s")).collect()}
    assert set(sums) == set(TREND_FEATURES)
    assert all(v == total for v in sums.values())
    binned = {r.feature: r.s for r in jobs.success_curves_binned(spark, data).groupBy("feature").agg(F.sum("streams").alias("s")).collect()}
    assert all(v == total for v in binned.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ingest_does_not_depend_on_ansi_mode(spark, odd_dir, ansi):
    raw = tables.chart_raw(spark, odd_dir)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        kept = typed_charts(raw).count()
        dropped = quarantine(raw).count()
        total = raw.count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert kept + dropped == total


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_entries_are_ordered(spark, request, which):
    from pyspark.sql import Window

    df = jobs.top_entries_per_region_year(spark, request.getfixturevalue(which))
    w = Window.partitionBy("year", "region").orderBy("position")
    bad = df.withColumn("_prev", F.lag("streams").over(w)).filter(F.col("_prev") < F.col("streams")).count()
    assert bad == 0
    assert df.groupBy("year", "region").agg(F.max("position").alias("m")).filter(F.col("m") > 100).count() == 0


def test_hit_band_offsets_are_equal(spark, small_dir):
    for r in jobs.hit_interval_offsets(spark, small_dir).collect():
        if r.minus is not None:
            assert r.minus == pytest.approx(r.plus)


def test_connected_components_match_breadth_first_search(spark):
    import random

    from chartlens.operators.graph import connected_components

    rng = random.Random(5)
    nodes = [f"r{i:02d}" for i in range(40)]
    edges = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(30)}
    nd = spark.createDataFrame([(1, n) for n in nodes], "year int, region string")
    ed = spark.createDataFrame([(1, a, b) for a, b in edges], "year int, src string, dst string")
    got = {r.region: (r.component, r.size) for r in connected_components(nd, ed, ["year"], "region").collect()}
    adj = {n: set() for n in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        assert got[n] == (min(seen), len(seen))
