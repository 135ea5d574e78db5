"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component): the smallest node reachable over the edges.

    Each step gives a node the smallest label among its neighbours and itself,
    then follows that label one hop further, so the steps grow with the
    logarithm of a component's length, not with its size. A step is two
    aggregations by node with partial sums first, so a node with very many
    neighbours costs one row per task. Nodes without edges are not returned;
    null ends are ignored; an empty table gives an empty result.
    """
    both = (edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
            .unionByName(edges.select(F.col(b).alias("node"), F.col(a).alias("other")))
            .where("node is not null and other is not null").distinct())
    both = stored(both, "component-edges")
    labels = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("component"))
    labels = stored(labels, "component-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        hop = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = stored(lower.join(hop, "via", "left").select(
            "node", "old", F.least("via", "next").alias("component")), "component-labels")
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
