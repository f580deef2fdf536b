"""Readers and writers of the service's file formats: tag manifests, prediction history, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.functions.numbers import parse_long
from lunette.sources.catalog_store import path_exists

HISTORY_SCHEMA = ("timestamp timestamp, predicted_label string, confidence double, processing_time double, "
                  "original_prediction string, embedding array<float>")


def read_tag_manifest(spark: SparkSession, path: str) -> DataFrame:
    """``(image_id, verre_id, tags, batch)`` from manifest files, each one JSON object ``{image id: [tags]}``.

    The lens id is the key's text before its first '_', read as an integer;
    a key that is not one gives a null lens id instead of stopping the import.
    """
    raw = spark.read.option("wholetext", True).text(path).withColumn("batch", F.element_at(
        F.split(F.input_file_name(), "/"), -1))
    parsed = raw.select("batch", F.explode(F.from_json("value", "map<string, array<string>>")).alias(
        "image_id", "tags"))
    return parsed.select("image_id", parse_long(F.substring_index(F.col("image_id"), "_", 1)).alias("verre_id"),
                         "tags", "batch")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Validated predictions stored as a JSON array; a missing path gives an empty history."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).option("multiLine", True).json(path)


def write_history(history: DataFrame, path: str) -> None:
    """Append validated predictions to a Parquet history partitioned by day."""
    history.withColumn("date", F.to_date("timestamp")).write.mode("append").partitionBy("date").parquet(path)


def time_keys(ts) -> dict:
    """Date keys used in output names: ``yyyy/MM`` folder, ``yyyyMMdd_HHmmss`` stamp, ISO text."""
    return {"folder": F.date_format(ts, "yyyy/MM"), "stamp": F.date_format(ts, "yyyyMMdd_HHmmss"),
            "iso": F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")}


def write_reports(reports: DataFrame, root: str) -> None:
    """One JSON report per row, in a folder named by its report time to the second."""
    keys = time_keys(F.col("report_time"))
    reports.withColumn("stamp", F.concat(F.lit("metrics_"), keys["stamp"])).write.mode("append").partitionBy(
        "stamp").json(root)


def export_counts_csv(counts: DataFrame, path: str) -> None:
    """One CSV file with a header, rows in the given ``rank`` order."""
    counts.orderBy("rank").drop("rank").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of several extractors' or folders' rows, tagged with a ``source`` column; duplicates kept."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
