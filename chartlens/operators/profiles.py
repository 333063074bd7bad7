"""Title-level roll-ups and feature profiles.

A song is keyed by its title (null titles form one song). Roll-ups are one
grouped aggregate with partial aggregation, so a title that carries a third
of all rows is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.operators.scaling import minmax_scale_columns
from chartlens.schema import AUDIO_FEATURES, CLUSTER_FEATURES


def title_rollup(charts: DataFrame, features: Sequence[str] = AUDIO_FEATURES, key: str = "title") -> DataFrame:
    """Per title: entries, total streams and the plain mean of each feature."""
    return charts.groupBy(key).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").alias("streams"),
        *[F.avg(f).alias(f) for f in features],
    )


def title_profiles(charts: DataFrame, features: Sequence[str] = CLUSTER_FEATURES, key: str = "title") -> DataFrame:
    """Per title: the mean of each feature, min-max scaled across titles
    (0 when a feature is constant). Every title weighs one."""
    means = charts.groupBy(key).agg(*[F.avg(f).alias(f) for f in features])
    return minmax_scale_columns(means, list(features))


def key_equals(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Null-safe equality on ``key``: null titles join each other."""
    return left[key].eqNullSafe(right[key])


def attach_assignment(df: DataFrame, assignment: DataFrame, key: str = "title") -> DataFrame:
    """Inner join ``df`` to a (key, prediction) assignment, null-safe on the key."""
    a = assignment.select(F.col(key).alias("_akey"), F.col("prediction"))
    return df.join(a, df[key].eqNullSafe(a["_akey"]), "inner").drop("_akey")
