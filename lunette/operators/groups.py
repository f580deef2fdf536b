"""Groups of related rows: connected components, and splits that keep each group together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.functions.hashing import uniform
from lunette.session import new_run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, group)`` for every ``id`` in ``nodes``: the smallest id that the links ``a, b`` lead to.

    Every round replaces each link by links to the smallest neighbour, so
    chains halve and hubs stay small; it ends when all links are stars around
    their smallest id. Links to ids outside ``nodes`` connect too.
    """
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours of an id move to its smallest neighbour, then smaller ones meet at the smallest.
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*").where("a != b").distinct()
        after = _stored(small)
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    groups = edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return nodes.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"))


def split_groups(grouped: DataFrame, ratios=(0.7, 0.15, 0.15), seed: int = 42, group_col: str = "group",
                 label_col: str = "label", buckets: int = 64) -> DataFrame:
    """``(group, split)``: whole groups drawn into train, val and test, by the rows of each label.

    ``grouped`` has one row per image with its group and the label that the
    group counts for. Groups are lined up in a seeded random order; each goes
    where its first row falls, so a split's size is off by less than its largest
    group. A label's line is cut into ``buckets``, so no task orders a large label alone.
    """
    if abs(sum(ratios) - 1.0) > 1e-9:
        raise ValueError("split ratios must total 1")
    sizes = grouped.groupBy(label_col, group_col).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_u", uniform(seed, "group-split", F.col(group_col))).withColumn("_bucket", F.floor(F.col("_u") * buckets))
    before = Window.partitionBy(label_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.groupBy(label_col, "_bucket").agg(F.sum("_n").alias("_rows")).select(
        label_col, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(label_col)).cast("double").alias("_total"))
    inside = Window.partitionBy(label_col, "_bucket").orderBy("_u", group_col).rowsBetween(Window.unboundedPreceding, -1)
    lined = sizes.join(offsets, [label_col, "_bucket"]).withColumn(
        "_first", F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    train, val = (F.floor(F.col("_total") * float(ratio)) for ratio in ratios[:2])
    split = F.when(F.col("_first") < train, "train").when(F.col("_first") < train + val, "val").otherwise("test")
    return lined.select(group_col, split.alias("split"))
