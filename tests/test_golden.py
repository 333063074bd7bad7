"""A hand-computed case: ten chart entries whose results are worked out by
hand. Exercises repeated songs in a top list, ties broken by id, a lone
region scaling to 0, a non-country region setting a bound before it drops
out, title collisions, and years without entries. The rows are made up for
the test."""

import datetime as dt

import pytest

from chartlens.plans import clusters, hits

ROWS = [
    (1, "A", dt.date(2017, 1, 1), "France", 100, 0.75),
    (2, "A", dt.date(2017, 1, 2), "France", 90, 0.75),
    (3, "B", dt.date(2017, 1, 1), "France", 80, 0.25),
    (4, "B", dt.date(2017, 1, 1), "United States", 300, 0.25),
    (5, "C", dt.date(2017, 1, 1), "United States", 200, 0.5),
    (6, "D", dt.date(2017, 1, 2), "United States", 200, 1.0),
    (7, "D", dt.date(2017, 1, 1), "Global", 1000, 1.0),
    (8, "B", dt.date(2017, 1, 1), "Vietnam", 50, 0.25),
    (9, "C", dt.date(2018, 1, 1), "France", 70, 1.0),
    (10, "A", dt.date(2016, 12, 31), "France", 999, 0.75),
]


@pytest.fixture(scope="module")
def charts(spark):
    return spark.createDataFrame(
        ROWS, "id bigint, title string, date date, region string, streams bigint, af_energy double"
    )


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(
        [("FR", "FRA", "250", "France", "France"), ("US", "USA", "840", "United States", "United States"),
         ("VN", "VNM", "704", "Viet Nam", "Viet Nam")],
        "iso2 string, iso3 string, iso_num string, country string, country_common string",
    )


@pytest.fixture(scope="module")
def assignment(spark):
    return spark.createDataFrame([("A", 0), ("D", 0), ("B", 1), ("C", 1)], "title string, prediction int")


def test_dominant_clusters(charts, countries, assignment):
    out = clusters.dominant_clusters(charts, countries, assignment, n=2)
    got = {(r.year, r.country): r.prediction for r in out.collect()}
    assert got == {(2017, "FRA"): 0, (2017, "USA"): 1, (2017, "VNM"): 1, (2018, "FRA"): 1}


def test_hit_profiles(charts, assignment):
    out = hits.hit_profiles(charts, assignment, ["af_energy"])
    got = {r.year: (r.median, r.ci_lower, r.ci_upper) for r in out.collect()}
    assert set(got) == {2017, 2018, 2019, 2020, 2021}
    med, lo, hi = got[2017]
    assert med == pytest.approx(0.59375)
    assert lo == pytest.approx(-0.185835, abs=1e-6)
    assert hi == pytest.approx(1.373335, abs=1e-6)
    assert got[2018][0] == pytest.approx(1.0) and got[2018][1] is None and got[2018][2] is None
    for y in (2019, 2020, 2021):
        assert got[y] == (None, None, None)


def test_interval_count_rule(spark):
    def n_for(sizes):
        rows = [(f"t{c}_{i}", c) for c, m in enumerate(sizes) for i in range(m)]
        a = spark.createDataFrame(rows, "title string, prediction int")
        return clusters.interval_count(a).first()["n"]

    assert n_for([1, 5]) == 0
    assert n_for([999, 1200]) == 998
    assert n_for([1000, 1200]) == 1000
