"""Small daily summaries of the chart table that answer questions about any range of days.

A summary holds the number of entries, a sketch of the distinct tracks and a
sketch of the distribution of streams. Summaries of several days merge into one
for all of them, so a range is answered without reading the chart table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.jobs import output_dir
from chartlens.sources import tables

#: Sizes of the sketches: about 1% standard error of the distinct tracks, and 0.3% error of a quantile's rank.
TRACK_BITS = 13
QUANTILE_SIZE = 1024
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(charts: DataFrame) -> DataFrame:
    """(region, date, entries, tracks, streams): one summary per region and day; entries without a date are left out."""
    return charts.filter(F.col("date").isNotNull()).groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("entries"), F.hll_sketch_agg("track_id", F.lit(TRACK_BITS)).alias("tracks"),
        F.kll_sketch_agg_bigint("streams", F.lit(QUANTILE_SIZE)).alias("streams"))


def add_days(charts: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``charts`` at ``path``, beside those of other days.

    ``charts`` must hold all entries of its days. Each day is a folder of its own, so a new day neither reads nor
    rewrites older ones, and a repeated call changes nothing.
    """
    new = daily_summaries(charts).repartition("date")
    new.write.partitionBy("date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for each value of ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("entries").alias("entries"), F.hll_union_agg("tracks").alias("tracks"), F.kll_merge_agg_bigint("streams").alias("streams"))


def rolling_years(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(region, month, entries, tracks, p50, p90, p99) over the ``months`` calendar months up to each month in which the
    region has entries; ``tracks`` and the quantiles of streams are estimates."""
    monthly = merged(summaries.withColumn("month", F.trunc("date", "month").cast("date")), "region", "month")
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.add_months("month", m)))
    spread = monthly.withColumnRenamed("month", "own").withColumn("month", F.col("own")).withColumn("month", later)
    ranges = spread.groupBy("region", "month").agg(
        F.sum("entries").alias("entries"), F.hll_union_agg("tracks").alias("tracks"), F.kll_merge_agg_bigint("streams").alias("streams"),
        F.max(F.col("own") == F.col("month")).alias("filled")).filter("filled")
    return ranges.select("region", "month", "entries", F.hll_sketch_estimate("tracks").alias("tracks"),
                         *[F.kll_sketch_get_quantile_bigint("streams", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def rolling_year_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks and stream quantiles of every region over rolling twelve-month ranges, from stored summaries."""
    path = f"{output_dir(spark, data_dir, 'daily_summaries')}/summaries"
    add_days(tables.chart_entries(spark, data_dir), path)
    return rolling_years(spark.read.parquet(path))
