"""Corrections, restored metadata and what sets hits apart, against reference SQL and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartlens.plans import contrasts, impact, repairs
from chartlens.schema import CHART_COLUMN_NAMES
from conftest import assert_same, rows_of

JOBS = {
    "impact": (impact.correction_impact, impact.CORRECTION_IMPACT_SQL),
    "repairs": (repairs.restore_track_metadata, repairs.RESTORE_TRACK_METADATA_SQL),
    "contrasts": (contrasts.hits_against_rest, contrasts.HITS_AGAINST_REST_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_equal_reference_sql(spark, request, folder, name):
    job, sql = JOBS[name]
    assert_same(job(spark, request.getfixturevalue(folder)), sql, request.getfixturevalue(folder))


def test_repairing_twice_changes_nothing_more(spark, odd_dir):
    charts = spark.read.parquet(f"{odd_dir}/chart_entries.parquet")
    once = repairs.restored_metadata(charts)
    twice = repairs.restored_metadata(once.select(CHART_COLUMN_NAMES))
    assert once.filter("restored").count() > 0
    assert rows_of(once.select(CHART_COLUMN_NAMES)) == rows_of(twice.select(CHART_COLUMN_NAMES))


def test_edge_counts_pairs_and_is_null_without_other_songs(spark, small_dir):
    one = spark.read.parquet(f"{small_dir}/chart_entries.parquet").filter("af_tempo > 0").limit(1)
    songs = [(2020, "a", 9, 3.0), (2020, "b", 8, 1.0), (2020, "c", 7, 1.0), (2020, "d", 6, 2.0), (2021, "a", 5, 1.0)]
    charts = one.drop("title", "date", "streams", "af_energy").crossJoin(F.broadcast(spark.createDataFrame(
        [(t, dt.date(y, 1, 1), s, e) for y, t, s, e in songs], "title string, date date, streams long, af_energy double")))
    found = {r.year: r for r in contrasts.hits_and_others(charts, ["af_energy"], n=2).collect()}
    assert (found[2020].hits, found[2020].others, found[2020].hit_median, found[2020].other_median) == (2, 2, 2.0, 1.5)
    assert found[2020].edge == (2 + 0.5) / 4
    assert (found[2021].hits, found[2021].others, found[2021].other_median, found[2021].edge) == (1, 0, None, None)
