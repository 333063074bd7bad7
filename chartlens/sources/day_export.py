"""The chart table as nested JSON, one record for each chart day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.schema import CHART_COLUMN_NAMES, CHART_SCHEMA

DAY = ["region", "chart", "date"]
_ENTRY = T.StructType([f for f in CHART_SCHEMA if f.name not in DAY])
_RECORD = T.StructType([*(CHART_SCHEMA[c] for c in DAY), T.StructField("entries", T.ArrayType(_ENTRY))])


def write_days(charts: DataFrame, path: str) -> None:
    """Write one JSON record per line and (region, chart, date): these three and ``entries``, a list of objects with all
    other columns. Nulls are left out of the objects, and null keys have records of their own. Files are compressed, as
    column names and repeated values take most of the text."""
    entries = F.collect_list(F.struct(*_ENTRY.names)).alias("entries")
    charts.groupBy(*DAY).agg(entries).write.mode("overwrite").json(path, compression="gzip")


def read_days(spark: SparkSession, path: str, damaged_path: str) -> DataFrame:
    """The chart entries of an export, in the columns of the chart table.

    Lines that are not whole records are written to ``damaged_path`` as they are, and none of their entries is returned.
    """
    lines = spark.read.text(path)
    kept = T.StructType([*_RECORD, T.StructField("_damaged", T.StringType())])
    records = lines.select("value", F.from_json("value", kept, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}).alias("day"))
    whole = F.col("day").isNotNull() & F.col("day._damaged").isNull() & F.col("day.entries").isNotNull()
    records.filter(~whole).select("value").write.mode("overwrite").text(damaged_path, compression="gzip")
    days = records.filter(whole).select("day.region", "day.chart", "day.date", F.inline("day.entries"))
    return days.select(*CHART_COLUMN_NAMES)
