"""Exact search against comparing every query with every vector."""

import numpy as np
import pytest

from chartlens.llm import block_search

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, close groups, many equal vectors, zeros, and vectors that take no part."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 12)) / 3
    points[300:600] = points[0] + 0.02 * rng.normal(size=(300, 12))
    points[600:1000] = points[5]
    points[1000:1010] = 0
    points = points.astype(np.float32)
    nothing = [None, [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11]]
    ids = rng.permutation(3000)[:1500]
    rows = [(int(i), p.tolist(), 0) for i, p in zip(ids, points)] + [(20 * (500 + i), v, None) for i, v in enumerate(nothing)]
    return ids, np.floor(points.astype(np.float64) * 64).astype(np.int64), spark.createDataFrame([*rows, (None, points[0].tolist(), 1)], SCHEMA)


def expected(ids, points, n, every=20):
    out = []
    for i, q in zip(ids, points):
        if i % every == 0:
            best = sorted((-int(s), int(j)) for s, j in zip(points @ q, ids) if j != i)[:n]
            out += [(int(i), rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "span", "batch", "places", "n"), [(256, 8192, 512, 1024, 20), (16, 100, 7, 6, 20), (16, 60, 16, 1024, 5)])
def test_matches_equal_brute_force(vectors, monkeypatch, block, span, batch, places, n):
    for name, value in [("BLOCK_ROWS", block), ("RANGE_ROWS", span), ("BATCH_QUERIES", batch), ("MAX_PLACES", places), ("TASK_BATCHES", 8)]:
        monkeypatch.setattr(block_search, name, value)
    ids, points, df = vectors
    found = block_search.top_products(df, df.filter("vec_id % 20 = 0"), n)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(ids, points, n)


def test_few_candidates_and_large_values(spark):
    df = spark.createDataFrame([(0, [3e7, -1.5]), (20, [2e7, 0.25]), (3, [-1.0, -1.0])], "vec_id long, embedding array<double>")
    ids, points = np.array([0, 20, 3]), np.floor(np.array([[3e7, -1.5], [2e7, 0.25], [-1, -1]]) * 64).astype(np.int64)
    assert sorted(map(tuple, block_search.top_products(df, df.filter("vec_id % 20 = 0")).collect())) == expected(ids, points, 20)


def test_blocks_below_the_last_match_are_skipped():
    rng = np.random.default_rng(1)
    points = np.repeat(np.eye(8, dtype=np.int64) * 50, 256, axis=0) + rng.integers(0, 3, (2048, 8))
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(np.shape(other))
            return np.asarray(self) @ np.asarray(other)

    queries = (np.eye(8, dtype=np.int64)[:3] * 10).view(Counted)
    last = np.full(3, block_search.LOWEST), np.full(3, np.iinfo(np.int64).max)
    scores, found = block_search.search(np.array([-1, -2, -3]), queries, np.arange(2048), points, 20, last)
    assert [shape[1] for shape in scored].count(256) == 3
    assert (found // 256 == np.arange(3)[:, None]).all()


def test_empty_tables(vectors, spark):
    df = vectors[2]
    assert block_search.top_products(spark.createDataFrame([], SCHEMA), df).count() == 0
    assert block_search.top_products(df, df.filter("vec_id < 0")).count() == 0
