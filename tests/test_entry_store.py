"""The entry table after loads, repeated loads and loads that were stopped."""

import os

import pytest
from pyspark.sql import functions as F

from chartlens.schema import FEED_COLUMNS
from chartlens.sources.entry_store import EntryStore
from conftest import rows_of


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    """The rows of five months, with re-sends, corrections and ties."""
    return spark.read.parquet(f"{odd_dir}/chart_feed.parquet").filter("received_at >= '2019-03-01' and received_at < '2019-08-01'").cache()


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{path}/data") for f in names if f.endswith(".parquet")}


def test_a_load_rewrites_only_its_buckets(spark, feed, tmp_path):
    store = EntryStore(spark, str(tmp_path), buckets=8)
    store.load(feed, "all")
    before, folders = _files(tmp_path), {b: r["folder"] for b, r in store.state.items()}
    one = feed.filter(F.col("entry_id") == feed.agg(F.max("entry_id")).first()[0]).withColumn("streams", F.lit(5).cast("long"))
    store.load(one.withColumn("received_at", F.lit("2030-01-01").cast("timestamp")), "one")
    changed = [b for b, r in EntryStore(spark, str(tmp_path)).state.items() if r["folder"] != folders[b]]
    assert len(changed) == 1 and len(_files(tmp_path) - before) == 1 and before <= _files(tmp_path)
    assert store.read().filter("received_at >= '2030-01-01'").select("streams").distinct().collect() == [(5,)]


def test_an_empty_table(spark, feed, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    store.load(feed.limit(0), "nothing")
    assert store.read().columns == FEED_COLUMNS and store.read().count() == 0


def test_a_load_of_recent_charts_leaves_older_months_alone(spark, feed, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    store.load(feed.filter("chart_date < '2019-06-01'"), "early")
    folders = {b: r["folder"] for b, r in store.state.items() if r["folder"]}
    later = feed.withColumn("entry_id", F.col("entry_id") + 10**12).withColumn("chart_date", F.lit("2019-09-01").cast("date"))
    store.load(later, "later")
    assert len(folders) > 2 and folders.items() < {b: r["folder"] for b, r in store.state.items() if r["folder"]}.items()


def test_an_entry_that_moves_to_another_month_is_held_once(spark, feed, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    one = feed.filter("chart_date = '2019-05-01' or chart_date < '2019-05-01'").limit(1).localCheckpoint()
    store.load(one, "first")
    moved = one.withColumn("chart_date", F.lit("2018-01-01").cast("date")).withColumn("received_at", F.lit("2030-01-01").cast("timestamp"))
    store.load(moved, "moved")
    again = EntryStore(spark, str(tmp_path))
    assert rows_of(again.read()) == rows_of(moved.select(FEED_COLUMNS))
    last = again.log().filter("name = 'moved'").agg(*[F.sum(c) for c in ("rows", "added", "replaced", "entries")]).first()
    assert tuple(last) == (1, 0, 1, 1)
