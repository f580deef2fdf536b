"""Surrogate keys without a single-partition sort.

Rows are cut into ranges of their first ordering key at its approximate
quantiles; each range is ranked on its own and shifted by the row count of
the ranges before it. Only the range counts (one row per range) meet in one
place.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, order_by: list[str], id_col: str = "id", start: int = 1,
               buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start`` in ascending ``order_by``.

    The first ordering column must be numeric. Its approximate quantiles cut
    the rows into ``buckets`` ranges of similar size whatever the key
    distribution; ranks inside a range plus the counts of earlier ranges give
    a dense, gap-free numbering.
    """
    spark = df.sparkSession
    first = order_by[0]
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_id_key", F.col(first).cast("double"))
    bounds = keyed.where(F.col("_id_key").isNotNull()).approxQuantile(
        "_id_key", [i / n for i in range(1, n)], 1.0 / (4 * n)) if n > 1 else []
    if not bounds and keyed.where(F.col("_id_key").isNotNull()).limit(1).count() == 0:
        # Empty input, or only null keys: nothing to spread out.
        return df.withColumn(id_col, (F.row_number().over(Window.orderBy(*order_by)) + (start - 1)).cast("long"))
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_id_key", outputCol="_id_bucket",
                          handleInvalid="keep").transform(keyed.fillna({"_id_key": float("-inf")}))
    keyed = bucketed.withColumn("_id_bucket", F.col("_id_bucket").cast("long")).drop("_id_key")
    counts = keyed.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_id_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # At most `n` rows: safe to broadcast.
    ranked = keyed.join(F.broadcast(offsets), "_id_bucket").withColumn(
        id_col,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_id_bucket").orderBy(*order_by))
         + F.lit(start - 1)).cast("long"))
    return ranked.drop("_id_bucket", "_offset")


def rank_in_groups(df: DataFrame, group_cols: list[str], unit_col: str, tie_col: str, rank_col: str = "rank",
                   buckets: int = 64) -> DataFrame:
    """Zero-based rank of each row inside its group, ordered by ``unit_col`` then ``tie_col``.

    ``unit_col`` must be uniform in [0, 1) (a seeded hash). Groups are cut into
    ``buckets`` ranges of it, so a group holding a large share of the rows is
    ranked by many tasks; only per-range counts are combined.
    """
    keyed = df.withColumn("_rb", F.least(F.floor(F.col(unit_col) * buckets), F.lit(buckets - 1)).cast("int"))
    counts = keyed.groupBy(*group_cols, "_rb").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *group_cols, "_rb",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_rb")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = keyed.join(offsets, [*group_cols, "_rb"]).withColumn(
        rank_col,
        (F.col("_off") + F.row_number().over(Window.partitionBy(*group_cols, "_rb").orderBy(unit_col, tie_col))
         - 1).cast("long"))
    return ranked.drop("_rb", "_off")
