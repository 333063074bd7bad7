"""What was known when, and overlapping chart runs, on the chart tables and on small invented rows."""

import datetime as dt

import pytest

from chartlens.operators.asof import as_of_join
from chartlens.plans import history
from conftest import assert_same


@pytest.mark.parametrize("name", ["streams_as_known", "artist_run_overlaps"])
def test_reports_equal_reference_sql(spark, sf_dir, odd_dir, name):
    for folder in (sf_dir, odd_dir):
        assert_same(getattr(history, name)(spark, folder), getattr(history, f"{name.upper()}_SQL"), folder)


def test_each_moment_gets_the_last_earlier_state(spark):
    states = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), (None, 3, "z"), ("a", 7, None)], "k string, t int, s string")
    moments = spark.createDataFrame([("a", 0, 1), ("a", 5, 2), ("a", 6, 3), (None, 9, 4), ("b", 9, 5), ("a", 8, 6)], "k string, t int, n int")
    found = {r.n: r.s for r in as_of_join(moments, states, ["k"], "t").collect()}
    assert found == {1: None, 2: "y", 3: "y", 4: "z", 5: None, 6: None}
    assert {r.n: r.s for r in as_of_join(moments, states, ["k"], "t", same_time=False).collect()}[2] == "x"


def test_long_runs_meet_once(spark):
    """Runs of many weeks share several buckets of time but give one row; a day's gap starts a new run."""
    day = dt.date(2020, 1, 1)
    rows = [("R", a, t, day + dt.timedelta(days=d)) for a, t, days in [
        ("A, B", "t1", range(0, 200)), ("A", "t2", [*range(50, 120), *range(121, 130)]), ("B ,A", "t3", [199, 300]), ("A", "t3", [200])] for d in days]
    charts = spark.createDataFrame(rows * 2, "region string, artist string, track_id string, date date")
    found = sorted((r.artist, r.track_a, r.track_b, (r.overlap_start - day).days, r.days) for r in history.overlapping_runs(charts).collect())
    assert found == [("A", "t1", "t2", 50, 70), ("A", "t1", "t2", 121, 9), ("A", "t1", "t3", 199, 1), ("B", "t1", "t3", 199, 1)]
