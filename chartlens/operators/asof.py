"""As-of join: each moment with the state that was current then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(moments: DataFrame, states: DataFrame, keys: Sequence[str], time: str, *, same_time: bool = True) -> DataFrame:
    """``moments`` with the other columns of the latest row of ``states`` that has the same ``keys`` and an earlier ``time``.

    States of the very same time count unless ``same_time`` is false. Moments before the first state get nulls. Null
    keys match each other. Both sides are sorted together once per key and the last state is carried along, so a
    moment never meets more than one state; all rows of one key must fit one task. ``states`` should have one row per
    key and time; of several, any may be taken.
    """
    seen = [c for c in states.columns if c not in (*keys, time)]
    own = [c for c in moments.columns if c not in (*keys, time)]
    left = moments.select(*keys, time, F.lit(same_time).alias("_last"), F.struct(F.lit(1), *own).alias("_own"))
    right = states.select(*keys, time, F.lit(not same_time).alias("_last"), F.struct(F.lit(1), *seen).alias("_seen"))
    both = left.unionByName(right, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy(time, "_last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_seen", F.last("_seen", ignorenulls=True).over(order)).filter(F.col("_own").isNotNull())
    return carried.select(*keys, time, *[F.col("_own")[c].alias(c) for c in own], *[F.col("_seen")[c].alias(c) for c in seen])
