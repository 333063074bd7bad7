"""Feed streams: restart from saved progress, any batch sizes, final result
equal to one uninterrupted run and to the batch definition."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from chartlens.streaming import alerts
from conftest import assert_same


def _split_feed(spark, data_dir, parts):
    """Copy the feed into ``parts`` files in arrival order (new folder)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.read.parquet(os.path.join(data_dir, "chart_feed.parquet"))
    ordered = src.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at", "delivery_id", "entry_id"))
    )
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    return folder, src


def _stage(folder, upto, staged):
    """Make the first ``upto`` feed files visible to the stream."""
    import shutil

    for p in range(1, upto + 1):
        name = f"part{p:02d}"
        target = os.path.join(staged, f"{name}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")][0]
            shutil.copy(os.path.join(folder, name, src), target)


def _arrivals(spark, minutes):
    """Made-up feed rows of one region, arriving at the given minutes of a day."""
    start = dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(m, "A", start + dt.timedelta(minutes=m), dt.date(2020, 1, 1)) for m in minutes]
    return spark.createDataFrame(rows, "delivery_id long, region string, received_at timestamp, chart_date date")


def test_each_missing_day_is_raised_once(spark, small_dir):
    """The alerts of a feed read in parts, with restarts, equal those of the whole feed."""
    folder, _ = _split_feed(spark, small_dir, 3)
    staged, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for upto in (1, 2, 3, 3):
        _stage(folder, upto, staged)
        alerts.raise_missing_days(spark, staged, f"{work}/log", f"{work}/checkpoint", max_files_per_trigger=1)
    log = spark.read.parquet(f"{work}/log")
    assert log.filter("raised").groupBy("region", "chart", "day").count().filter("count > 1").count() == 0
    assert_same(alerts.missing_days(log), alerts.MISSING_CHART_ALERTS_SQL, small_dir)


def test_alert_state_has_few_parts_for_a_small_feed(spark, small_dir, monkeypatch):
    """A large feed gets more parts than there are cores, a restart keeps the parts it finds."""
    session, path = spark.newSession(), os.path.join(small_dir, "chart_feed.parquet")
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 200)
    assert alerts.state_partitions(session, path) == cores
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for parts in (2, 3):
        monkeypatch.setattr(alerts, "state_partitions", lambda *_, parts=parts: parts)
        alerts.raise_missing_days(spark, path, f"{work}/log", f"{work}/checkpoint")
        assert sorted(d for d in os.listdir(f"{work}/checkpoint/state/0") if d.isdigit()) == ["0", "1"]
    monkeypatch.undo()
    monkeypatch.setattr(alerts, "TASK_ROWS", 1)
    assert alerts.state_partitions(session, path) == min(200, max(cores, spark.read.parquet(path).count()))
