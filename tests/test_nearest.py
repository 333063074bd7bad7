"""Nearest points and similar songs against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens.operators import nearest
from chartlens.plans import similar
from chartlens.schema import CLUSTER_FEATURES
from conftest import duck

SCHEMA = "id long, point array<double>"


def check(rows, points, n):
    """Every point has its n nearest other points, in order, with exact distances."""
    away = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(away, np.inf)
    found = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        found.setdefault(r[0], []).append(r)
    most = min(n, len(points) - 1)
    assert len(found) == len(points)
    for i, own in found.items():
        assert [r[1] for r in own] == list(range(1, most + 1))
        assert len({r[2] for r in own}) == most and i not in {r[2] for r in own}
        assert np.allclose([r[3] for r in own], np.sort(away[i])[:most], atol=1e-11)
        assert np.allclose([r[3] for r in own], [away[i, r[2]] for r in own], atol=1e-15)


@pytest.mark.parametrize(("cell_rows", "visit_rows"), [(2048, 65536), (40, 100)])
def test_points_equal_brute_force(spark, monkeypatch, cell_rows, visit_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(nearest, "VISIT_ROWS", visit_rows)
    rng = np.random.default_rng(5)
    points = rng.random((900, 4))
    points[300:450] = points[0]
    points[450:460] = points[1]
    points[460:600, 0] = 0.5
    points[600:700] = points[2] + 1e-3 * rng.random((100, 4))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    check(nearest.nearest_points(df, 5).collect(), points, 5)


def test_few_points(spark):
    few = np.array([[0.0], [1.0], [3.0]])
    check(nearest.nearest_points(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(few)], SCHEMA), 5).collect(), few, 5)
    never_null = spark.range(3).select("id", F.array(F.lit(0.5), F.lit(1.0)).alias("point"))
    check(nearest.nearest_points(never_null, 1).collect(), np.array([[0.5, 1.0]] * 3), 1)
    assert nearest.nearest_points(spark.createDataFrame([(1, [0.5])], SCHEMA), 5).count() == 0
    assert nearest.nearest_points(spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_cells_hold_similar_numbers_of_points():
    points = np.random.default_rng(2).random((8000, 10))
    cuts = nearest.Cuts.learn(points[:512], 16)
    sizes = np.bincount(cuts.locate(points), minlength=16)
    assert len(sizes) == 16 and sizes.max() < 1200


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_similar_songs_equal_brute_force(spark, request, folder, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 100)
    folder = request.getfixturevalue(folder)
    means = ", ".join(f"avg({f})" for f in CLUSTER_FEATURES)
    _, songs = duck(f"SELECT title, {means} FROM chart_entries WHERE title IS NOT NULL AND NOT ({' AND '.join(f'{f} = 0' for f in CLUSTER_FEATURES)}) GROUP BY 1", folder)
    place = {s[0]: i for i, s in enumerate(songs)}
    points = np.array([s[1:] for s in songs], dtype=float)
    low, high = points.min(axis=0), points.max(axis=0)
    points = (points - low) / np.where(high == low, 1, high - low)
    rows = [(place[r.title], r.position, place[r.neighbour], r.distance) for r in similar.similar_songs(spark, folder).collect()]
    away = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)) if len(points) < 3000 else None
    assert len(rows) == len(points) * min(10, len(points) - 1)
    if away is not None:
        np.fill_diagonal(away, np.inf)
        tenth = np.sort(away, axis=1)[:, min(10, len(points) - 1) - 1]
        assert all(a != b and abs(d - away[a, b]) < 1e-9 and d <= tenth[a] + 1e-9 for a, _, b, d in rows)
