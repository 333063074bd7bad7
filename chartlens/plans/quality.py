"""Data-quality reports on the chart table: completeness, duplicates,
rank consistency, value ranges and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.labels import label_of, range_of
from chartlens.operators.distinct import row_fingerprint


def chart_day_sizes(charts: DataFrame) -> DataFrame:
    """Per chart day (region, chart, date): entries, distinct nonzero ranks,
    their bounds, the expected size and whether the chart is complete."""
    nz = F.when(F.col("rank") != 0, F.col("rank"))
    g = charts.groupBy("region", "chart", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(nz).alias("distinct_ranks"),
        F.min(nz).alias("min_rank"),
        F.max(nz).alias("max_rank"),
    )
    expected = F.when(F.col("chart") == "top200", F.lit(200)).when(F.col("chart") == "viral50", F.lit(50))
    g = g.withColumn("expected", expected.cast("int"))
    complete = F.when(F.col("expected").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("entries") == F.col("expected")) & (F.col("distinct_ranks") == F.col("expected"))
    )
    return g.select(
        "region", "chart", "date", "entries", "distinct_ranks", "min_rank", "max_rank", "expected",
        complete.alias("complete"),
    )


def chart_gaps(charts: DataFrame) -> DataFrame:
    """Per (region, chart): first and last chart day, days with a chart and
    the calendar days in between without one."""
    g = charts.filter(F.col("date").isNotNull()).groupBy("region", "chart").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return g.select("region", "chart", "first_date", "last_date", "days", (span - F.col("days")).cast("bigint").alias("missing"))


def duplicate_entry_ids(charts: DataFrame) -> DataFrame:
    """Ids with more than one row: copies and distinct full rows among them.

    Rows are told apart by a 128-bit fingerprint of all columns, so no task
    holds whole rows. They are first reduced to (id, fingerprint) counts, so
    the distinct count per id is an aggregate over already-combined rows.
    """
    per_row = charts.groupBy("id", row_fingerprint(charts).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    g = per_row.groupBy("id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.filter(F.col("copies") > 1)


def dedupe_entries(charts: DataFrame) -> DataFrame:
    """The chart table without exact repeated rows (nulls equal nulls).

    Rows are dealt to tasks before they are compared, so a task holds its
    share of the table and not every row of the file part it reads.
    """
    return charts.repartition(*charts.columns).dropDuplicates()


def rank_consistency(charts: DataFrame) -> DataFrame:
    """Entries whose rank differs from 1 + the number of rows of the same
    chart day with strictly more streams.

    Rows are first counted per (chart day, streams) with map-side
    combining, and the running count runs over those distinct values, so a
    chart day holding many repeated rows never ranks its raw rows in one
    task; the expected rank is joined back to the entries.
    """
    day = ["region", "chart", "date"]
    base = charts.filter(F.col("date").isNotNull())
    counts = base.groupBy(*day, "streams").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*day).orderBy(F.desc("streams")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*day, "streams", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias("expected"))
    b = base.alias("b")
    r = ranks.alias("r")
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*day, "streams")]
    joined = b.join(r, cond, "inner")
    out = joined.select(
        *[F.col(f"b.{c}").alias(c) for c in ("id", "region", "chart", "date", "track_id", "streams", "rank")],
        F.col("r.expected").alias("expected"),
    )
    return out.filter(~F.col("rank").eqNullSafe(F.col("expected")))


def trend_recompute(charts: DataFrame) -> DataFrame:
    """Each entry's movement recomputed from the previous calendar day's
    chart (same track, region and chart), next to the given trend."""
    base = charts.filter(F.col("date").isNotNull() & F.col("track_id").isNotNull())
    prev = (
        base.filter(F.col("rank") != 0)
        .groupBy("region", "chart", "track_id", F.date_add("date", 1).alias("date"))
        .agg(F.min("rank").alias("prev_rank"))
    )
    computed = (
        F.when(F.col("p.prev_rank").isNull(), "NEW_ENTRY")
        .when(F.col("b.rank") < F.col("p.prev_rank"), "MOVE_UP")
        .when(F.col("b.rank") > F.col("p.prev_rank"), "MOVE_DOWN")
        .otherwise("SAME_POSITION")
    )
    keys = ["region", "chart", "track_id", "date"]
    b = base.alias("b")
    p = prev.alias("p")
    joined = b.join(p, [F.col(f"b.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys], "left")
    out = joined.select(
        *[F.col(f"b.{c}").alias(c) for c in ("id", "region", "chart", "date", "track_id", "rank")],
        F.col("p.prev_rank").alias("prev_rank"), computed.alias("computed"), F.col("b.trend").alias("given"),
    )
    agrees = F.when(F.col("given").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("computed") == F.col("given"))
    return out.withColumn("agrees", agrees)


BOUND_COLUMNS = [
    "streams", "popularity", "duration_ms", "af_key", "af_loudness", "af_speechiness",
    "af_acousticness", "af_instrumentalness", "af_liveness", "af_valence", "af_tempo",
    "af_time_signature", "af_danceability", "af_energy",
]


def feature_bounds(charts: DataFrame, columns: Sequence[str] = BOUND_COLUMNS) -> DataFrame:
    """Global minimum, maximum and zero count of each numeric column, in one
    aggregate over the table."""
    aggs = []
    for c in columns:
        aggs += [
            F.min(c).cast("double").alias(f"lo_{c}"),
            F.max(c).cast("double").alias(f"hi_{c}"),
            F.count(F.when(F.col(c) == 0, F.lit(1))).alias(f"z_{c}"),
        ]
    one = charts.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"), F.col(f"z_{c}").alias("zeros"))
                for c in columns
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


RANGE_FEATURES = [
    "duration_ms", "af_key", "af_loudness", "af_tempo", "af_time_signature", "af_danceability",
    "af_energy", "af_speechiness", "af_acousticness", "af_instrumentalness", "af_liveness", "af_valence",
]


def feature_range_violations(charts: DataFrame, features: Sequence[str] = RANGE_FEATURES) -> DataFrame:
    """Per feature: its documented range and the rows below it, above it and
    exactly 0 (often filled missing values)."""
    aggs = []
    for f in features:
        lo, hi = range_of(f)
        aggs += [
            F.count(F.when(F.col(f) < lo, F.lit(1))).alias(f"b_{f}"),
            F.count(F.when(F.col(f) > hi, F.lit(1))).alias(f"a_{f}"),
            F.count(F.when(F.col(f) == 0, F.lit(1))).alias(f"z_{f}"),
        ]
    one = charts.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"), F.lit(range_of(f)[0]).cast("double").alias("lo"),
                    F.lit(range_of(f)[1]).cast("double").alias("hi"), F.col(f"b_{f}").alias("below"),
                    F.col(f"a_{f}").alias("above"), F.col(f"z_{f}").alias("zeros"),
                )
                for f in features
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


def feature_labels(charts: DataFrame) -> DataFrame:
    """Label and display range of every column of the chart table, taken
    from the table's own schema."""
    spark = charts.sparkSession
    rows = [(c, label_of(c), *range_of(c)) for c in charts.columns]
    return spark.createDataFrame(rows, "field string, label string, lo double, hi double")




# Reference SQL (DuckDB) of the quality reports, over the chart_entries view.

CHART_DAY_SIZES_SQL = """
SELECT region, chart, date, count(*) AS entries,
       count(DISTINCT rank) FILTER (WHERE rank <> 0) AS distinct_ranks,
       min(rank) FILTER (WHERE rank <> 0) AS min_rank, max(rank) FILTER (WHERE rank <> 0) AS max_rank,
       CAST(CASE chart WHEN 'top200' THEN 200 WHEN 'viral50' THEN 50 END AS INTEGER) AS expected,
       CASE WHEN chart IN ('top200', 'viral50')
            THEN count(*) = CASE chart WHEN 'top200' THEN 200 ELSE 50 END
             AND count(DISTINCT rank) FILTER (WHERE rank <> 0) = CASE chart WHEN 'top200' THEN 200 ELSE 50 END
       END AS complete
FROM chart_entries GROUP BY region, chart, date"""

CHART_GAPS_SQL = """
SELECT region, chart, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing
FROM chart_entries WHERE date IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_ENTRY_IDS_SQL = """
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM chart_entries GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1"""

DEDUPE_ENTRIES_SQL = "SELECT DISTINCT * FROM chart_entries"

RANK_CONSISTENCY_SQL = """
SELECT id, region, chart, date, track_id, streams, rank, expected
FROM (SELECT *, CAST(rank() OVER (PARTITION BY region, chart, date ORDER BY streams DESC) AS BIGINT) AS expected
      FROM chart_entries WHERE date IS NOT NULL)
WHERE rank IS DISTINCT FROM expected"""

TREND_RECOMPUTE_SQL = """
WITH b AS (SELECT * FROM chart_entries WHERE date IS NOT NULL AND track_id IS NOT NULL),
p AS (SELECT region, chart, track_id, date + 1 AS date, min(rank) AS prev_rank FROM b WHERE rank <> 0
      GROUP BY region, chart, track_id, date),
j AS (SELECT b.id, b.region, b.chart, b.date, b.track_id, b.rank, p.prev_rank,
             CASE WHEN p.prev_rank IS NULL THEN 'NEW_ENTRY' WHEN b.rank < p.prev_rank THEN 'MOVE_UP'
                  WHEN b.rank > p.prev_rank THEN 'MOVE_DOWN' ELSE 'SAME_POSITION' END AS computed,
             b.trend AS given
      FROM b LEFT JOIN p ON b.region IS NOT DISTINCT FROM p.region AND b.chart IS NOT DISTINCT FROM p.chart
       AND b.track_id = p.track_id AND b.date = p.date)
SELECT *, CASE WHEN given IS NULL THEN NULL ELSE computed = given END AS agrees FROM j"""


def _bounds_sql() -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in BOUND_COLUMNS)
    return f"""
SELECT feature, min(value) AS lo, max(value) AS hi, count(*) FILTER (WHERE value = 0) AS zeros
FROM (SELECT * FROM (SELECT {cols} FROM chart_entries) UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(BOUND_COLUMNS)})))
GROUP BY feature"""


def _violations_sql() -> str:
    ranges = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({range_of(f)[0]} AS DOUBLE) AS lo, CAST({range_of(f)[1]} AS DOUBLE) AS hi"
        for f in RANGE_FEATURES
    )
    return f"""
WITH r AS ({ranges}),
l AS (SELECT * FROM (SELECT {', '.join(RANGE_FEATURES)} FROM chart_entries)
      UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(RANGE_FEATURES)})))
SELECT r.feature, r.lo, r.hi, count(*) FILTER (WHERE l.value < r.lo) AS below,
       count(*) FILTER (WHERE l.value > r.hi) AS above, count(*) FILTER (WHERE l.value = 0) AS zeros
FROM r JOIN l ON l.feature = r.feature GROUP BY r.feature, r.lo, r.hi"""


FEATURE_BOUNDS_SQL = _bounds_sql()
FEATURE_RANGE_VIOLATIONS_SQL = _violations_sql()
