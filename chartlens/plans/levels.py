"""Days on which a track's daily streams move to a new level and stay there."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.distinct import distinct_rows
from chartlens.sources import tables

LEAST_DAYS = 7


def level_changes(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Places at which to cut a series into stretches of at least ``least`` points, each with its own mean.

    The cuts minimise the squared deviations from the means plus 2 v ln(n) per cut, with v the variance of all n
    points. A place from which no best last stretch can start any more is dropped, which keeps the search short.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return []
    centred = (values - values.mean()) / values.std()
    penalty = 2 * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    starts, until = np.zeros(0, dtype=int), np.full(n + 1, n)
    for end in range(least, n + 1):
        # A stretch may now start where the one before it has its least length.
        if end == least or end >= 2 * least:
            starts = np.append(starts, end - least)
        spread = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        costs = best[starts] + spread
        least_cost = np.argmin(costs)
        best[end], before[end] = costs[least_cost] + penalty, starts[least_cost]
        # A later start at this end is better from now on, once its stretch has the least length.
        worse = starts[costs > best[end] + 1e-9]
        until[worse] = np.minimum(until[worse], end + least - 1)
        starts = starts[until[starts] > end]
    cuts, at = [], before[n]
    while at:
        cuts.append(int(at))
        at = before[at]
    return cuts[::-1]


def _changes(dates: pa.Array, streams: pa.Array) -> pa.Array:
    """The level changes of each row's series."""
    found = []
    for days, values in zip(dates, streams, strict=True):
        series = values.values.to_numpy().astype(np.float64)
        cuts = level_changes(series)
        means = [part.mean() for part in np.split(series, cuts)]
        found.append([{"date": days[c].as_py(), "before": a, "after": b} for c, a, b in zip(cuts, means, means[1:], strict=False)])
    return pa.array(found, pa.list_(pa.struct([("date", pa.date32()), ("before", pa.float64()), ("after", pa.float64())])))


def track_level_changes(charts: DataFrame) -> DataFrame:
    """(region, chart, track_id, date, before, after): each lasting change of a track's daily streams on a region's chart,
    with the mean streams of the stretches before and after it.

    Days without an entry are no points. Exact repeated rows count once; rows without a date or track are left out.
    A series has at most one point a day, so it fits one row.
    """
    keys = ["region", "chart", "track_id"]
    rows = distinct_rows(charts.filter("date is not null and track_id is not null"), [*keys, "date", "streams"])
    daily = rows.groupBy(*keys, "date").agg(F.sum("streams").alias("streams"))
    series = daily.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("date", "streams"))).alias("points"))
    long = series.filter(F.size("points") >= 2 * LEAST_DAYS)
    changes = F.arrow_udf(_changes, "array<struct<date:date,before:double,after:double>>")
    return long.select(*keys, F.inline(changes("points.date", "points.streams")))


def stream_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a track's daily streams on a region's chart move to a new level and stay there."""
    return track_level_changes(tables.chart_entries(spark, data_dir))
