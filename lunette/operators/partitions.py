"""Partitioning before Python group stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def clustered(df: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` into ``spark.sql.shuffle.partitions`` parts, or ``least`` if that is more.

    Adaptive execution merges a small shuffle into few tasks, which suits JVM
    operators but would run every group of a Python stage in one worker. An
    explicit partition count is kept as it is, and a following ``groupBy`` or
    ``cogroup`` on the same keys reuses this partitioning without another
    shuffle. At scale the count is the one the cluster configures anyway.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, least), *keys)
