"""Stored summaries, heavy segments and weighted samples against exact results."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chartlens.plans import draws, segments, summaries
from conftest import assert_same, duck, rows_of


def test_segments_equal_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same(segments.dominant_segments(spark, folder), segments.DOMINANT_SEGMENTS_SQL, folder)


def test_no_segments_without_streams(spark):
    rows = spark.createDataFrame([("a", None, 0), ("b", 1, 0)], "x string, y int, n long")
    assert segments.heavy_cells(rows, ["x", "y"], "n").count() == 0


def test_rolling_ranges_are_close_to_exact(spark, sf_dir):
    found = {(r.region, r.month): r for r in summaries.rolling_year_summaries(spark, sf_dir).collect()}
    _, exact = duck("""
        WITH e AS (SELECT region, CAST(date_trunc('month', date) AS DATE) AS m, track_id, streams FROM chart_entries WHERE date IS NOT NULL),
        k AS (SELECT DISTINCT region, m FROM e)
        SELECT k.region, k.m, count(*), count(DISTINCT track_id), list(streams ORDER BY streams)
        FROM k JOIN e ON e.region IS NOT DISTINCT FROM k.region AND e.m <= k.m AND e.m > k.m - INTERVAL 12 MONTH GROUP BY 1, 2""", sf_dir)
    assert found.keys() == {(r[0], r[1]) for r in exact}
    close = 0
    for region, month, entries, tracks, streams in exact:
        r = found[region, month]
        assert r.entries == entries and abs(r.tracks - tracks) <= 0.1 * tracks and r.p50 <= r.p90 <= r.p99
        close += abs(r.tracks - tracks) <= 0.05 * tracks
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            at = [max(0, min(entries - 1, int((q + d) * entries) - (d < 0))) for d in (-0.02, 0.02)]
            assert streams[at[0]] <= value <= streams[at[1]]
    assert close >= 0.95 * len(exact)


def test_days_are_added_without_the_older_entries(spark, small_dir, tmp_path):
    charts = spark.read.parquet(f"{small_dir}/chart_entries.parquet")
    summaries.add_days(charts, str(tmp_path / "once"))
    for part in ("date < '2019-06-11'", "date >= '2019-06-11'", "date >= '2019-12-24'"):
        summaries.add_days(charts.filter(part), str(tmp_path / "parts"))
    once, parts = (summaries.rolling_years(spark.read.parquet(str(tmp_path / p))).select("region", "month", "entries", "tracks") for p in ("once", "parts"))
    assert rows_of(once) == rows_of(parts)


def test_sample_is_the_same_however_rows_are_read(spark, odd_dir):
    charts = spark.read.parquet(f"{odd_dir}/chart_entries.parquet")
    first = rows_of(draws.weighted_sample(charts))
    assert first == rows_of(draws.weighted_sample(charts.union(charts).repartition(7, "title")))
    one = charts.filter("region = 'Global'")
    assert rows_of(draws.weighted_sample(one)) == [r for r in first if r[0] == "Global"]
    assert first != rows_of(draws.weighted_sample(charts, seed=2))


def test_entries_are_drawn_in_proportion_to_streams(spark):
    """1,500 invented regions with the same three entries, each an independent draw."""
    rows = spark.range(1500).select(F.concat(F.lit("r"), "id").alias("region"), F.explode(F.array(*[F.lit(x) for x in (1, 3, 6, 0)])).alias("streams"))
    charts = rows.select("region", "streams", F.col("streams").alias("id"), F.lit("t").alias("title"), F.lit("k").alias("track_id"),
                         F.lit(dt.date(2020, 5, 1)).alias("date"))
    found = draws.weighted_sample(charts, n=2).collect()
    order = {}
    for r in sorted(found, key=lambda r: r.position):
        order.setdefault(r.region, []).append(r.streams)
    assert len(found) == 3000 and all(r.year == 2020 for r in found)
    seen = Counter(map(tuple, order.values()))
    for (a, b), times in seen.items():
        chance = a / 10 * b / (10 - a)
        assert abs(times - 1500 * chance) < 5 * (1500 * chance) ** 0.5
    assert len(seen) == 6
