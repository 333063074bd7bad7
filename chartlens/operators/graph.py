"""Connected components of a small-degree graph with DataFrames.

Min-label propagation: every node starts with its own name as label and
repeatedly takes the smallest label among itself and its neighbours. Each
round is one join and one aggregate; rounds stop when no label changes
(at most the component diameter). Labels are checkpointed to the shared
folder every round so the lineage stays short and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.session import cut_lineage


def connected_components(
    nodes: DataFrame, edges: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """(group_cols, node, component, size): the component of every node is
    the smallest node name reachable from it, within each group.

    ``nodes`` has (group_cols, node_col); ``edges`` has (group_cols, src, dst)
    and is treated as undirected.
    """
    g = list(group_cols)
    both = edges.select(*g, "src", "dst").unionByName(
        edges.select(*g, F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = cut_lineage(both.distinct())
    labels = cut_lineage(nodes.select(*g, F.col(node_col).alias("node"), F.col(node_col).alias("label")))
    while True:
        offers = (
            both.join(labels.select(*g, F.col("node").alias("src"), F.col("label").alias("offer")), [*g, "src"])
            .groupBy(*g, F.col("dst").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        updated = labels.join(offers, [*g, "node"], "left").select(
            *g, "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        )
        updated = cut_lineage(updated)
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy(*g, "label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, [*g, "label"])
    return out.select(*g, F.col("node").alias(node_col), F.col("label").alias("component"), "size")
