"""Tables that grow batch by batch, each batch stored exactly once.

The rows of a batch are written to a fresh folder first. A small file named after
the batch then makes them part of the tables, all at once. A batch that was
interrupted leaves nothing that readers see, and one that is finished is not
stored again, so a job can be stopped and repeated at any point.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from lunette.session import new_run_name
from lunette.sources.catalog_store import path_exists
from lunette.sources.versions import write_new


def finished_batches(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """The finished batches in order of their names, each with the path of every table that it stored."""
    if not path_exists(spark, f"{root}/batches"):
        return {}
    # One small row per batch.
    files = spark.read.text(f"{root}/batches/*.json", wholetext=True).collect() if _named(spark, root) else []
    found = [json.loads(row[0]) for row in files]
    return {batch["name"]: batch["tables"] for batch in sorted(found, key=lambda batch: batch["name"])}


def _named(spark: SparkSession, root: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batches/*.json")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return bool(found)


def is_finished(spark: SparkSession, root: str, name: str) -> bool:
    return path_exists(spark, f"{root}/batches/{name}.json")


def store_batch(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> bool:
    """Store the rows that batch ``name`` adds to each table; False, with nothing added, when it was stored before."""
    if is_finished(spark, root, name):
        return False
    paths = {table: f"{root}/data/{new_run_name()}/{table}" for table in tables}
    for table, df in tables.items():
        df.write.parquet(paths[table])
    return write_new(spark, f"{root}/batches/{name}.json", json.dumps({"name": name, "tables": paths}))


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of ``table`` from all finished batches, or None before the first one."""
    paths = [tables[table] for tables in finished_batches(spark, root).values() if table in tables]
    return spark.read.parquet(*paths) if paths else None
