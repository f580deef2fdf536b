"""Edited copies of stored texts, to measure how well fingerprints recognise them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.llm.lcp import fingerprint_texts

RUNS_PER_TASK = 8


def ordered_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Cut the rows into runs of descending ``key`` and close each run with a copy of the next run's first row.

    Adds ``_place`` to sort by, ``_run`` and ``_guest`` (true for the copy); the
    last run is closed by the very first row. Each row thus finds its successor
    inside its run, and no task has to sort the whole table. Rows with null keys
    come last, in the order of a hash of their text, so many of them make many runs.
    """
    runs = RUNS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = F.pmod(F.xxhash64(text), F.lit(1 << 50)) / float(1 << 50)
    placed = docs.withColumn("_place", F.coalesce(-F.col(key).cast("double"), (hashed + 1) * 1e300))
    bounds = sorted(set(placed.approxQuantile("_place", [i / runs for i in range(1, runs)], 1 / (4 * runs))))
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        cut = Bucketizer(splits=splits, inputCol="_place", outputCol="_run").transform(placed)
    else:
        cut = placed.withColumn("_run", F.lit(0.0))
    # One row per run, at most the number of bounds plus one.
    firsts = cut.groupBy("_run").agg(F.min("_place").alias("_first")).orderBy("_run").collect()
    closes = [(row["_run"], row["_first"], firsts[i - 1]["_run"]) for i, row in enumerate(firsts)]
    edges = docs.sparkSession.createDataFrame(closes, "_run double, _first double, _closes double")
    own = F.struct(F.col("_run").alias("run"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_closes").alias("run"), F.lit(True).alias("guest"))
    in_runs = F.explode(F.when(F.col("_place") == F.col("_first"), F.array(own, guest)).otherwise(F.array(own)))
    return cut.join(F.broadcast(edges), "_run").withColumn("_in", in_runs).withColumns(
        {"_run": F.col("_in.run"), "_guest": F.col("_in.guest")}).drop("_in", "_first", "_closes")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited copy of it and of the next text by descending ``key``.

    The copy ends in the start of the next text: its last third is replaced by
    as many characters, or by all where the next text is shorter. Rows with
    equal keys follow each other by text, and rows without a key come last. Returns ``key, edited_text,
    fingerprint, edited_fingerprint, next_fingerprint`` and ``text``.
    """
    rows = ordered_runs(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")), key, "text")
    following = F.lead("text").over(Window.partitionBy("_run").orderBy("_guest", "_place", F.desc(key), "text"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("_next", F.lit(1), third))
    rows = rows.withColumn("_next", following).select(
        key, "text", F.coalesce(edited, F.lit("")).alias("edited_text"), "_guest")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs arrive in order, so a row's successor is the next row; the last row always is a run's copy."""
        waiting = None
        for batch in batches:
            prints = fingerprint_texts(batch.column(1))
            edits = fingerprint_texts(batch.column(2))
            names = [*batch.schema.names[:3], "fingerprint", "edited_fingerprint", "_guest"]
            part = pa.Table.from_arrays([*batch.columns[:3], prints, edits, batch.column(3)], names)
            part = pa.concat_tables([waiting, part]).combine_chunks() if waiting is not None else part
            waiting = part.slice(part.num_rows - 1)
            done = part.slice(0, part.num_rows - 1).append_column("next_fingerprint", part["fingerprint"].slice(1))
            done = done.filter(pa.compute.invert(done["_guest"])).drop_columns(["_guest"])
            yield from done.combine_chunks().to_batches()

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(add, f"{key} {kind}, text string, edited_text string, fingerprint string, "
                                "edited_fingerprint string, next_fingerprint string")
