"""Alerts for chart days that do not arrive.

A stream over the delivery feed remembers for each region and chart when every
chart day first arrived. A missing day gets a timer at its deadline, four days
after the chart day; when the feed has moved past it, the alert is raised. State,
timers and progress are stored together, so a restart raises no alert again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chartlens.streaming.feed import ON_TIME_DAYS, feed_stream, run_to_log

DAY_MS = 86_400_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Feed rows for each task of the stream when it first starts.
TASK_ROWS = 100_000
ALERT = "region string, chart string, day int, raised boolean, arrived long"


class MissingDays(StatefulProcessor):
    """Raises each late or missing chart day of one region and chart once.

    Expected are all days from the earliest to the latest that the feed has mentioned. An alert is a row with
    ``raised``; a day that arrives after its alert gives one more row, without it. ``arrived`` is in microseconds.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.arrived = handle.getMapState("arrived", "day int", "received long")
        self.alerted = handle.getMapState("alerted", "day int", "open boolean")
        self.span = handle.getValueState("span", "first int, last int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        firsts: dict[int, int] = {}
        for part in rows:
            for day, received in part.groupby("day")["received"].min().items():
                firsts[int(day)] = min(int(received), firsts.get(int(day), int(received)))
        late = []
        for day, received in firsts.items():
            if self.arrived.containsKey((day,)):
                continue
            self.arrived.updateValue((day,), (received,))
            if self.alerted.containsKey((day,)):
                late.append((*key, day, False, received))
        first, last = self.span.get() if self.span.exists() else (min(firsts), min(firsts) - 1)
        span = min(first, *firsts), max(last, *firsts)
        self.span.update(span)
        for day in [*range(span[0], first), *range(last + 1, span[1] + 1)]:
            if not self._on_time(day):
                self.handle.registerTimer(self._deadline(day))
        yield pd.DataFrame(late, columns=["region", "chart", "day", "raised", "arrived"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        day = expiredTimerInfo.getExpiryTimeInMs() // DAY_MS - ON_TIME_DAYS
        if timerValues.getCurrentWatermarkInMs() < self._deadline(day):
            self.handle.registerTimer(self._deadline(day))
        elif not self._on_time(day) and not self.alerted.containsKey((day,)):
            self.alerted.updateValue((day,), (True,))
            received = self.arrived.getValue((day,))
            yield pd.DataFrame([(*key, day, True, received and received[0])], columns=["region", "chart", "day", "raised", "arrived"])

    def _deadline(self, day: int) -> int:
        return (day + ON_TIME_DAYS) * DAY_MS

    def _on_time(self, day: int) -> bool:
        received = self.arrived.getValue((day,))
        return received is not None and received[0] < self._deadline(day) * 1000

    def close(self) -> None:
        pass


def state_partitions(session: SparkSession, path: str) -> int:
    """Number of parts to divide the state into: one for each core, more for a large feed, at most the session's shuffle partitions.

    Every part costs a store and a Python worker in each batch, also without rows, and markets are few.
    """
    needed = -(-session.read.parquet(path).count() // TASK_ROWS)
    return min(int(session.conf.get("spark.sql.shuffle.partitions")), max(session.sparkContext.defaultParallelism, needed))


def raise_missing_days(spark: SparkSession, path: str, log_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Raise alerts over what is available of the feed at ``path``, into the batch log at ``log_path``.

    Files must be read in the order of arrival; rows older than what was read in earlier batches are ignored. The
    stream runs in a session of its own, with the state store that timers need. The parts of its state are set when it
    first starts; a restart keeps them.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions(session, path))
    rows = feed_stream(session, path, max_files_per_trigger).withWatermark("received_at", "0 seconds")
    days = rows.select("region", "chart", F.unix_date("chart_date").alias("day"), F.unix_micros("received_at").alias("received"), "received_at")
    alerts = days.groupBy("region", "chart").transformWithStateInPandas(MissingDays(), ALERT, "update", "eventTime")
    run_to_log(alerts, log_path, checkpoint, "update")


def missing_days(log: DataFrame) -> DataFrame:
    """(region, chart, chart_date, deadline, arrived_at): one row for each alert in the log."""
    found = log.groupBy("region", "chart", "day").agg(F.min("arrived").alias("arrived"))
    deadline = (F.col("day") + ON_TIME_DAYS).cast("long") * DAY_MS
    return found.select("region", "chart", F.date_from_unix_date("day").alias("chart_date"), F.timestamp_millis(deadline).alias("deadline"),
                        F.timestamp_micros("arrived").alias("arrived_at"))


# Reference SQL (DuckDB, session time zone UTC).
MISSING_CHART_ALERTS_SQL = f"""
WITH s AS (SELECT region, chart, min(chart_date) AS a, max(chart_date) AS b FROM chart_feed GROUP BY 1, 2),
d AS (SELECT region, chart, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS chart_date FROM s),
f AS (SELECT region, chart, chart_date, min(received_at) AS arrived_at FROM chart_feed GROUP BY 1, 2, 3),
r AS (SELECT d.*, CAST(d.chart_date + INTERVAL {ON_TIME_DAYS} DAY AS TIMESTAMPTZ) AS deadline, f.arrived_at FROM d LEFT JOIN f USING (region, chart, chart_date))
SELECT region, chart, chart_date, deadline, arrived_at FROM r
WHERE (arrived_at IS NULL OR arrived_at >= deadline) AND deadline <= (SELECT max(received_at) FROM chart_feed)"""
