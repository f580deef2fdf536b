"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunette.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round gives a node the smallest label among itself and its
    neighbours, then the label of its label. The labels, one row per node,
    are stored after every round; it ends when no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("component").alias("up"))
        after = stored(moved.join(up, "label", "left").select(
            "node", "before", F.least("label", F.coalesce("up", "label")).alias("component")), "labels")
        if after.where("component != before").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
