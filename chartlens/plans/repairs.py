"""Repair of chart entries whose track metadata was lost.

Where a track's metadata could not be fetched, ingest leaves 0 in all its
audio features, which pulls every mean down. Other entries of the same track
often have the values.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.membership import mark_possible
from chartlens.schema import AUDIO_FEATURES, CHART_COLUMN_NAMES
from chartlens.sources import tables

#: The columns that describe the track rather than its place in a chart, in table order.
METADATA = CHART_COLUMN_NAMES[CHART_COLUMN_NAMES.index("popularity"):]


def lacks_metadata() -> Column:
    """Whether the length and every audio feature of an entry are 0."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(f) == 0, F.lit(False)) for f in AUDIO_FEATURES])


def _age() -> Column:
    """Date and id of an entry as one number in the order of (date, id), null lowest; as a number, a hash map can hold its maximum."""
    day = F.coalesce(F.unix_date("date"), F.lit(-(10**9))).cast("decimal(10,0)")
    return day * F.lit(Decimal(2**65)) + F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))


def donors(charts: DataFrame) -> DataFrame:
    """(track_id, donor): the metadata of each track's latest entry that has any, for tracks that also have entries without.

    Ties go to the greater id, then to the greater value in the first metadata column that differs. The latest entries are found by date and id alone; only they bring their metadata.
    """
    needed = charts.filter(lacks_metadata() & F.col("track_id").isNotNull()).select("track_id").distinct()
    full = charts.filter(~lacks_metadata() & F.col("track_id").isNotNull()).withColumn("_age", _age())
    latest = full.groupBy("track_id").agg(F.max("_age").alias("_age")).join(needed, "track_id", "left_semi")
    found = mark_possible(full, ["track_id", "_age"], latest, "_latest").filter("_latest").join(latest, ["track_id", "_age"], "left_semi")
    return found.groupBy("track_id").agg(F.max(F.struct("date", "id", *METADATA)).alias("donor"))


def restored_metadata(charts: DataFrame) -> DataFrame:
    """``charts`` with ``restored``: entries that lack metadata take all of it, nulls too, from their track's donor.

    Entries without a donor stay as they are. Only the entries to repair are shuffled; all others pass straight through.
    """
    lost = charts.filter(lacks_metadata()).join(donors(charts), "track_id", "left")
    has = F.col("donor").isNotNull()
    taken = {c: F.when(has, F.col(f"donor.{c}")).otherwise(F.col(c)) for c in METADATA}
    repaired = lost.select(*[taken.get(c, F.col(c)).alias(c) for c in charts.columns], has.alias("restored"))
    return charts.filter(~lacks_metadata()).withColumn("restored", F.lit(False)).unionByName(repaired)


def restore_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart table with lost metadata restored from other entries of the same track, and read it back."""
    from chartlens.jobs import output_dir

    path = output_dir(spark, data_dir, "restored-charts")
    restored_metadata(tables.chart_entries(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LOST = " AND ".join(f"{f} = 0" for f in AUDIO_FEATURES)
_BEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["date", "id", *METADATA])

# Reference SQL (DuckDB).
RESTORE_TRACK_METADATA_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY {_BEST}) AS rn
                          FROM chart_entries WHERE track_id IS NOT NULL AND NOT ({_LOST})) WHERE rn = 1),
e AS (SELECT *, {_LOST} AS lost FROM chart_entries)
SELECT {', '.join(f'CASE WHEN d.rn = 1 THEN d.{c} ELSE e.{c} END AS {c}' if c in METADATA else f'e.{c}' for c in CHART_COLUMN_NAMES)},
       d.rn IS NOT NULL AS restored
FROM e LEFT JOIN d ON e.lost AND e.track_id = d.track_id"""
