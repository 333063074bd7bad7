"""What was known when, and which chart runs of an artist overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.functions.credits import credited_names
from chartlens.operators.asof import as_of_join
from chartlens.operators.intervals import overlapping_pairs
from chartlens.operators.runs import consecutive_runs
from chartlens.schema import FEED_COLUMNS
from chartlens.sources import tables

KNOWN_AFTER_DAYS = (3, 7, 30)
_DAY = ["chart_date", "region", "chart"]
_MICROS_PER_DAY = 86_400_000_000


def chart_day_totals(feed: DataFrame) -> DataFrame:
    """(chart_date, region, chart, received_at, streams): a chart day's total streams after each arrival that touched it.

    The total counts the latest version of every entry received so far, and is null while none of them has streams.
    Each version adds what it has more than the one before it, so all totals follow from one pass over the versions.
    """
    order = ["received_at", "delivery_id", *[c for c in FEED_COLUMNS if c not in ("entry_id", "received_at", "delivery_id", *_DAY)]]
    versions = Window.partitionBy("entry_id", *_DAY).orderBy(*order)
    before = feed.withColumn("_before", F.lag("streams").over(versions))
    known = F.col("streams").isNotNull().cast("int") - F.col("_before").isNotNull().cast("int")
    more = F.coalesce("streams", F.lit(0)) - F.coalesce("_before", F.lit(0))
    changes = before.groupBy(*_DAY, "received_at").agg(F.sum(more).alias("more"), F.sum(known).alias("known"))
    so_far = Window.partitionBy(*_DAY).orderBy("received_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.sum("known").over(so_far) > 0, F.sum("more").over(so_far))
    return changes.select(*_DAY, "received_at", total.alias("streams"))


def streams_known_after(feed: DataFrame, days: tuple[int, ...] = KNOWN_AFTER_DAYS) -> DataFrame:
    """(chart_date, region, chart, streams_<d> for each of ``days``, streams_final): every chart day's total streams as
    the feed showed them d days after the chart day (midnight UTC), and as it shows them now."""
    totals = chart_day_totals(feed)
    ends = {f"streams_{d}": F.timestamp_micros((F.unix_date("chart_date") + d).cast("long") * _MICROS_PER_DAY) for d in days}
    ends["streams_final"] = F.lit("9999-12-31 00:00:00").cast("timestamp")
    moments = F.array(*[F.struct(F.lit(name).alias("name"), end.alias("received_at")) for name, end in ends.items()])
    asked = feed.select(*_DAY).distinct().select(*_DAY, F.inline(moments))
    known = as_of_join(asked, totals, _DAY, "received_at", same_time=False)
    return known.groupBy(*_DAY).agg(*[F.max(F.when(F.col("name") == name, F.col("streams"))).alias(name) for name in ends])


def streams_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total streams of each chart day as the feed showed them 3, 7 and 30 days later, and today's total."""
    return streams_known_after(tables.chart_feed(spark, data_dir))


def overlapping_runs(charts: DataFrame) -> DataFrame:
    """(region, artist, track_a, track_b, start_a, start_b, overlap_start, overlap_end, days): chart runs of two tracks
    of one artist in a region that share at least one day.

    A run is a longest stretch of consecutive days on any chart of the region. A track with several artists counts for
    each of them. Rows without date, region, artist or track are left out, and repeated rows change nothing.
    """
    credits = charts.select("region", "artist", "track_id", "date").dropna().distinct()
    days = credits.select("region", F.explode(credited_names()).alias("artist"), "track_id", "date").distinct()
    runs = consecutive_runs(days, ["region", "artist", "track_id"], "date")
    intervals = runs.select("region", "artist", F.col("track_id").alias("track"), F.col("run_start").alias("start"),
                            F.date_add("run_start", F.col("run_days").cast("int") - 1).alias("end"))
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return overlapping_pairs(intervals, ["region", "artist"], "track").select(
        "region", "artist", "track_a", "track_b", "start_a", "start_b", start.alias("overlap_start"), end.alias("overlap_end"),
        (F.datediff(end, start) + 1).cast("long").alias("days"))


def artist_run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of one artist whose chart runs overlap in a region, with the days they share."""
    return overlapping_runs(tables.chart_entries(spark, data_dir))


_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["received_at", "delivery_id", *[c for c in FEED_COLUMNS if c not in ("received_at", "delivery_id")]])

# Reference SQL (DuckDB, session time zone UTC).
STREAMS_AS_KNOWN_SQL = f"""
WITH v AS (SELECT f.*, k.d, row_number() OVER (PARTITION BY k.d, entry_id, chart_date, region, chart ORDER BY {_NEWEST}) AS rn
           FROM chart_feed f, (VALUES (3), (7), (30), (1000000)) k(d)
           WHERE epoch_us(received_at) < (CAST(chart_date - DATE '1970-01-01' AS BIGINT) + k.d) * {_MICROS_PER_DAY})
SELECT chart_date, region, chart, CAST(sum(streams) FILTER (d = 3) AS BIGINT) AS streams_3,
       CAST(sum(streams) FILTER (d = 7) AS BIGINT) AS streams_7, CAST(sum(streams) FILTER (d = 30) AS BIGINT) AS streams_30,
       CAST(sum(streams) FILTER (d = 1000000) AS BIGINT) AS streams_final
FROM v WHERE rn = 1 GROUP BY 1, 2, 3"""

ARTIST_RUN_OVERLAPS_SQL = r"""
WITH e AS (SELECT region, track_id, date, unnest(list_filter(list_transform(string_split(artist, ','),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS artist
           FROM chart_entries WHERE region IS NOT NULL AND track_id IS NOT NULL AND date IS NOT NULL AND artist IS NOT NULL),
d AS (SELECT DISTINCT region, artist, track_id, date FROM e),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY region, artist, track_id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT region, artist, track_id, min(date) AS s, max(date) AS e FROM i GROUP BY region, artist, track_id, island)
SELECT a.region, a.artist, a.track_id AS track_a, b.track_id AS track_b, a.s AS start_a, b.s AS start_b,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) + 1 AS BIGINT) AS days
FROM r a JOIN r b ON a.region = b.region AND a.artist = b.artist AND a.track_id < b.track_id AND a.s <= b.e AND b.s <= a.e"""
