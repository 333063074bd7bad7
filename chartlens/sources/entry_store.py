"""An entry table that is kept up to date by loads of new versions.

The table is divided into buckets by the month of ``chart_date``, as deliveries
are mostly about recent charts. A load writes new files for the buckets that hold
its entries, before or after it, and leaves all others alone.
What the table consists of stands in its log: each load ends by adding one small
file that names the current folder of every bucket. Readers follow the last
complete log file, so they see the table before a load or after it, never in
between, and a load that was stopped is simply run again.

    <path>/log/load=<n>/          bucket, folder and counts of every bucket
    <path>/data/<load>/bucket=<b>/  the entries of a bucket as of a load
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.schema import FEED_COLUMNS
from chartlens.session import broadcast_if_small

BUCKETS = 240
_ORDERED = ["received_at", "delivery_id", *[c for c in FEED_COLUMNS if c not in ("entry_id", "received_at", "delivery_id")]]
_LOG = """load long, name string, bucket int, folder string, rows long, added long, replaced long, revised long,
          entries long, streams long"""


class EntryStore:
    """The entry table at ``path``: the latest version of every entry of the feed rows loaded so far.

    ``buckets`` counts when the table is created and stays as it is from then on. Months that many apart share a bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path = spark, path.rstrip("/")
        log = self.log()
        last = log.agg(F.max("load")).first()[0]
        # One row for each bucket.
        self.state = {r["bucket"]: r.asDict() for r in log.filter(F.col("load") == (-1 if last is None else last)).collect()}
        self.next = 0 if last is None else last + 1
        self.buckets = len(self.state) or buckets

    def log(self) -> DataFrame:
        """One row for each bucket and complete load."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def names(self) -> set[str]:
        """Names of the complete loads."""
        return {r["name"] for r in self.log().select("name").distinct().collect()}

    def read(self) -> DataFrame:
        """The table: one row for each entry, with all feed columns."""
        return self._entries([b for b, r in self.state.items() if r["folder"]]).select(*FEED_COLUMNS)

    def load(self, rows: DataFrame, name: str) -> None:
        """Merge feed rows into the table.

        Repeated rows and older versions change nothing, so the same rows may be loaded again.
        """
        rows = rows.select(*FEED_COLUMNS, self._bucket().alias("bucket"))
        filled = [b for b, r in self.state.items() if r["folder"]]
        # An entry may come back with another chart date, so its old version is looked for in all buckets.
        ids = broadcast_if_small(rows.select("entry_id").distinct(), 1_000_000)
        replaced = self._entries(filled).join(ids, "entry_id", "left_semi").select("bucket")
        touched = {r["bucket"] for r in rows.select("bucket").union(replaced).distinct().collect()}
        if not touched:
            return
        known = [b for b in filled if b in touched]
        both = rows.withColumn("_new", F.lit(True)).unionByName(self._entries(known).withColumn("_new", F.lit(False)))
        old = F.max(F.when(~F.col("_new"), F.struct("streams"))).alias("_old")
        merged = both.groupBy("entry_id").agg(F.max(F.struct(*_ORDERED)).alias("_v"), old, F.count_if("_new").alias("_rows"))
        folder = f"data/{self.next}-{uuid.uuid4().hex[:12]}"
        merged = merged.select("entry_id", "_v.*", "_old", "_rows").withColumn("bucket", self._bucket())
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")

        held, sent = F.col("_old").isNotNull(), F.col("_rows") > 0
        written = self.spark.read.parquet(f"{self.path}/{folder}").groupBy("bucket").agg(
            F.sum("_rows").alias("rows"), F.count_if(sent & ~held).alias("added"), F.count_if(sent & held).alias("replaced"),
            F.count_if(sent & held & ~F.col("streams").eqNullSafe(F.col("_old.streams"))).alias("revised"),
            F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams"))
        empty = dict.fromkeys(["rows", "added", "replaced", "revised", "entries"], 0) | {"folder": None, "streams": None}
        left = {b: r for b, r in self.state.items() if b not in touched}
        state = {b: empty | left.get(b, {}) | {"rows": 0, "added": 0, "replaced": 0, "revised": 0} for b in range(self.buckets)}
        state |= {r["bucket"]: r.asDict() | {"folder": folder} for r in written.collect()}
        state = {b: r | {"load": self.next, "name": name, "bucket": b} for b, r in state.items()}
        log = self.spark.createDataFrame(list(state.values()), _LOG).drop("load").coalesce(1)
        log.write.mode("overwrite").parquet(f"{self.path}/log/load={self.next}")
        self.state, self.next = state, self.next + 1

    def _bucket(self) -> Column:
        month = F.year("chart_date") * 12 + F.month("chart_date")
        return F.coalesce(F.pmod(month, F.lit(self.buckets)), F.lit(0)).cast("int")

    def _entries(self, buckets: list[int]) -> DataFrame:
        paths = [f"{self.path}/{self.state[b]['folder']}/bucket={b}" for b in buckets]
        schema = "entry_id long, delivery_id long, received_at timestamp, chart_date date, region string, chart string, rank long, " \
                 "title string, artist string, track_id string, streams long, af_danceability double, af_energy double, " \
                 "af_valence double, af_tempo double"
        found = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return found.withColumn("bucket", self._bucket())


def load_by_month(store: EntryStore, feed: DataFrame) -> DataFrame:
    """Load the feed one calendar month (UTC) of ``received_at`` at a time, oldest first, and return the log of the loads.

    Months that are loaded already are skipped, so a stopped run goes on where it was. The result has (month, rows,
    added, replaced, revised, entries, streams): what each load brought, and the size of the table after it.
    """
    arrived = F.unix_micros("received_at")
    month = F.date_format(F.date_from_unix_date(F.floor(arrived / 86_400_000_000).cast("int")), "yyyy-MM-01")
    done = store.names()
    spans = feed.groupBy(month.alias("month")).agg(F.min(arrived).alias("first"), F.max(arrived).alias("last"))
    # One row for each calendar month.
    for name, first, last in sorted(map(tuple, spans.collect())):
        if name not in done:
            store.load(feed.filter(F.col("received_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))), name)
    loads = store.log().groupBy("load", "name").agg(*[F.sum(c).alias(c) for c in ["rows", "added", "replaced", "revised", "entries", "streams"]])
    return loads.select(F.col("name").cast("date").alias("month"), "rows", "added", "replaced", "revised", "entries", "streams")
