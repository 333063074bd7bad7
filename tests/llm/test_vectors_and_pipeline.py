"""Embedding operators against brute force, and the corpus pipeline on small invented documents."""

import io
from contextlib import redirect_stdout

import numpy as np
import pytest

import corpus_pipeline
from chartlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, groups of close ones, equal vectors, and vectors that take no part."""
    rng = np.random.default_rng(7)
    points = rng.normal(size=(300, 16))
    points[200:260] = points[0] + 0.05 * rng.normal(size=(60, 16))
    points[260:290] = 2 * points[5] + 0.6 * rng.normal(size=(30, 16))
    points[290:] = points[9]
    points = points.astype(np.float32)
    nothing = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(1000 + i, v, None) for i, v in enumerate(nothing)]
    return points.astype(np.float64), spark.createDataFrame([*rows, (None, points[0].tolist(), 1)], SCHEMA)


def test_nearest_equal_brute_force(vectors, spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    points, df = vectors
    rows = neighbours.nearest(df, df.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for query in range(0, len(points), 20):
        own = [r for r in rows if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(np.isclose(r.score, scores[query, r.vec_id], rtol=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores[query], kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 150
    few = df.filter("vec_id < 4")
    assert neighbours.nearest(few, few, 10).count() == 12
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), df).count() == 0


def test_parts_are_balanced():
    points = np.random.default_rng(1).normal(size=(600, 8))
    part = neighbours.balanced_parts(points, neighbours.neighbour_graph(points, 10), 6)
    assert np.bincount(part, minlength=6).max() <= 105


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    clean = docs.count()
    copies = docs.limit(20).withColumn("doc_id", docs["doc_id"] + 1_000_000)
    odd = spark.createDataFrame([(2_000_000, None, None, None, None), (2_000_001, "", None, None, None)], docs.schema)
    state = docs.unionByName(copies).unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = state.count()
        state = stage(spark, state, small_dir)
        assert state.columns == docs.columns, name
        assert state.count() <= before
    state = state.cache()
    assert state.count() >= 0.7 * clean
    assert state.filter("doc_id >= 1000000").count() <= 1
    packed = corpus_pipeline.STAGES[-1][1](spark, state, small_dir)
    assert packed.select("doc_id").distinct().count() == state.count()
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, small_dir).count() == 0


def test_pipeline_computes_fingerprints_again_only_for_shared_ids(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "four five six"), (2, "seven eight nine")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    with redirect_stdout(io.StringIO()) as plan:
        kept.explain("simple")
    assert plan.getvalue().count("ArrowEvalPython") == 1
    assert kept.count() == 3
