"""Helpers that read the caller's session settings; they never change them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need to cut lineage or keep state write under this folder, so
    that a lost executor never takes data with it. It comes from
    ``spark.checkpoint.dir`` (or a checkpoint directory set on the
    context); without either, a ``chartlens-work`` folder below the
    session's warehouse directory, which is shared storage as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/chartlens-work"
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run's output."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike cached or locally checkpointed data.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Meant for stored dimension tables (a scan, no shuffle): counts at most
    ``max_rows + 1`` rows and returns ``F.broadcast(df)`` under the bound;
    above it the plain DataFrame is returned and the planner picks a
    shuffle join. Derived sides (aggregates) are left to adaptive
    execution, which measures them at runtime instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
