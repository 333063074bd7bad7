"""Repeatable weighted samples of chart entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.distinct import distinct_rows
from chartlens.operators.frames import with_year
from chartlens.operators.ranking import top_n_per_group
from chartlens.sources import tables

SAMPLE_ROWS = 100
SEED = 1


def weighted_sample(charts: DataFrame, n: int = SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """(region, year, position, id, title, track_id, date, streams): ``n`` different entries of each region and year, drawn
    one after another with chances in proportion to their streams; all of them if there are fewer.

    Each entry gets a waiting time: -ln(u) / streams, with u between 0 and 1 from a hash of the whole row and ``seed``.
    The entries with the shortest times, in their order, are such draws. So the sample does not depend on how rows are
    read or divided, and every task passes on ``n`` rows of a group at most. Exact repeated rows count once; entries
    without a date or with streams below 1 are left out.
    """
    rows = charts.filter(F.col("date").isNotNull() & (F.col("streams") >= 1))
    rows = with_year(distinct_rows(rows, ["region", "id", "title", "track_id", "date", "streams"]))
    draw = F.xxhash64(F.lit(seed), "_row.a", "_row.b")
    chance = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(2**53))
    timed = rows.withColumn("_time", -F.log(chance) / F.col("streams"))
    drawn = top_n_per_group(timed, ["region", "year"], [F.col("_time"), F.col("_row")], n)
    return drawn.select("region", "year", F.col("position").cast("int"), "id", "title", "track_id", "date", "streams")


def weighted_entry_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 100 chart entries per region and year, weighted by streams."""
    return weighted_sample(tables.chart_entries(spark, data_dir))
