"""Level changes against trying every cut, nested exports, and the reports that the analyses write."""

import datetime as dt
import itertools
import json
import os

import numpy as np
import pytest

from chartlens.plans import levels
from chartlens.schema import CHART_SCHEMA
from chartlens.sources import day_export
from conftest import rows_of


def _cost(series, cuts):
    parts = np.split(series, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * series.var() * np.log(len(series)) * len(cuts)


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(2)
    cut = 0
    for n in [13, 14, 15, 20, 24, 28, 30] * 12:
        series = rng.normal(size=n) * rng.choice([1, 100]) + np.repeat(rng.choice([0, 2, 5, 500], 4), 10)[:n]
        tried = [c for k in range(4) for c in itertools.combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in itertools.pairwise([0, *c, n]))]
        found = levels.level_changes(series)
        assert tuple(found) in tried and np.isclose(_cost(series, found), min(_cost(series, list(c)) for c in tried), rtol=1e-9)
        assert levels.level_changes(series * 3) == found
        cut += len(found) > 0
    assert 20 < cut < 84
    assert levels.level_changes(np.full(50, 3.0)) == []


def test_changes_of_tracks(spark):
    day = dt.date(2020, 2, 1)
    rows = [("R", None, "t", day + dt.timedelta(days=2 * d), 10 if d < 9 else 40) for d in range(20)] + [("R", "c", "u", day, 5), ("R", "c", None, day, 5)]
    charts = spark.createDataFrame(rows * 2, "region string, chart string, track_id string, date date, streams long")
    assert [tuple(r) for r in levels.track_level_changes(charts).collect()] == [("R", None, "t", day + dt.timedelta(days=18), 10.0, 40.0)]


def test_damaged_records_are_kept_aside(spark, tmp_path):
    """Made-up entries with text and numbers that are easily changed on the way."""
    day, texts = dt.date(2020, 1, 1), ['"q" \\ \n\t\r é漢😀', "", None, "null", " x "]
    numbers = [0.1 + 0.2, float("nan"), -0.0, 1e300, None]
    rows = [tuple({"StringType()": texts[i], "LongType()": 2**63 - 1 - i, "DoubleType()": numbers[i], "BooleanType()": [True, None][i % 2],
                   "DateType()": day}[str(f.dataType)] for f in CHART_SCHEMA) for i in range(5)]
    charts = spark.createDataFrame([*rows, rows[0]], CHART_SCHEMA)
    day_export.write_days(charts, str(tmp_path / "days"))
    assert all(f.name.endswith(".json.gz") for f in (tmp_path / "days").glob("part-*"))
    back = day_export.read_days(spark, str(tmp_path / "days"), str(tmp_path / "none"))
    assert back.schema == CHART_SCHEMA and repr(rows_of(back)) == repr(rows_of(charts))
    lines = [r.value for r in spark.read.text(str(tmp_path / "days")).collect()]
    assert len(lines) == 5 and all(json.loads(x)["entries"] for x in lines)
    bad = [lines[0][:-1], lines[1][:40], "{}", "x", "[1]"]
    spark.createDataFrame([(x,) for x in [*bad, *lines[2:]]], "value string").write.text(str(tmp_path / "received"))
    kept = day_export.read_days(spark, str(tmp_path / "received"), str(tmp_path / "aside"))
    assert kept.count() == sum(len(json.loads(x)["entries"]) for x in lines[2:])
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "aside")).collect()) == sorted(bad)
