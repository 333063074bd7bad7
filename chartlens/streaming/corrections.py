"""How long published numbers stay wrong.

A stream keeps the distinct versions of each entry in its batch log, and the
first correction is found over the whole log. State that expires with time would
not do: once an entry is forgotten, its next delivery would pass for its first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.schema import FEED_COLUMNS

WITHIN_DAYS = 60
#: Tells which of several versions of one moment and delivery comes first.
_ORDER = ["received_at", "delivery_id", *[c for c in FEED_COLUMNS if c not in ("entry_id", "received_at", "delivery_id")]]


def distinct_versions(feed: DataFrame) -> DataFrame:
    """All versions of the entries with a readable id, identical re-sends once."""
    return feed.filter("entry_id <> 0").select(*FEED_COLUMNS).distinct()


def first_corrections(versions: DataFrame, days: int = WITHIN_DAYS) -> DataFrame:
    """(entry_id, region, chart, delivered_at, corrected_at, hours, before, after): for each entry whose streams were
    corrected within ``days`` of its first delivery, that delivery and the first version with other streams.

    Versions without streams correct nothing. Region and chart are those of the first delivery.
    """
    order = Window.partitionBy("entry_id").orderBy(*_ORDER)
    first = F.first(F.struct("region", "chart", "received_at", "streams")).over(order)
    since = F.unix_micros("received_at") - F.unix_micros("first.received_at")
    later = versions.withColumn("first", first).withColumn("since", since).filter(
        (F.col("since") > 0) & (F.col("since") <= days * 86_400_000_000)
        & F.col("streams").isNotNull() & ~F.col("streams").eqNullSafe(F.col("first.streams")))
    found = later.groupBy("entry_id").agg(F.min(F.struct(*_ORDER, "since")).alias("v"), F.first("first").alias("first"))
    return found.select(
        "entry_id", "first.region", "first.chart", F.col("first.received_at").alias("delivered_at"), F.col("v.received_at").alias("corrected_at"),
        (F.col("v.since") / 3.6e9).alias("hours"), F.col("first.streams").alias("before"), F.col("v.streams").alias("after"))


_OLDEST = ", ".join(f"{c} NULLS FIRST" for c in _ORDER)

# Reference SQL (DuckDB, session time zone UTC).
FIRST_CORRECTION_LAG_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY {_OLDEST}) AS rn FROM chart_feed WHERE entry_id <> 0) WHERE rn = 1),
c AS (SELECT c.*, f.region AS r, f.chart AS k, f.received_at AS d, f.streams AS b,
             row_number() OVER (PARTITION BY c.entry_id ORDER BY {", ".join(f"c.{c} NULLS FIRST" for c in _ORDER)}) AS n
      FROM chart_feed c JOIN f ON c.entry_id = f.entry_id AND c.received_at > f.received_at
        AND epoch_us(c.received_at) - epoch_us(f.received_at) <= {WITHIN_DAYS * 86_400_000_000}
        AND c.streams IS NOT NULL AND c.streams IS DISTINCT FROM f.streams)
SELECT entry_id, r AS region, k AS chart, d AS delivered_at, received_at AS corrected_at,
       (epoch_us(received_at) - epoch_us(d)) / 3.6e9 AS hours, b AS before, streams AS after
FROM c WHERE n = 1"""
