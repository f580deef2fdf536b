"""Projected Parquet scans of the catalogue and service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunette.session import new_run_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, keeping only ``columns`` so the reader prunes the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return the stored table.

    The path must not be one the plan of ``df`` reads. An empty input leaves an
    empty table with the same schema.
    """
    write_table(df, path, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def spread_for_cpu(df: DataFrame, share: int = 4) -> DataFrame:
    """The rows spread over every core when they would keep fewer than 1/``share`` of the cores busy.

    A small table stored as one file is read as one partition, so CPU-heavy
    text work on it would run in a single task. Inputs with more partitions
    (any large table) are returned unchanged: shuffling them would cost more
    than the parallelism it could add.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * share > cores:
        return df
    return df.repartition(cores)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back, for results that are read repeatedly."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
