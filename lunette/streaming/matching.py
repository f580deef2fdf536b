"""The matching service as a stream: each request is matched with the reference vectors and logged once.

A second stream pairs validations with the latest prediction of their client.
Both write every micro-batch through ``sources.batches``, so a query that stops
between storing its rows and noting its progress repeats none of them.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lunette.operators import monitoring, vectors
from lunette.sources.batches import finished_batches, is_finished, store_batch


def batch_name(number: int) -> str:
    """The name under which a micro-batch is stored; names sort like their numbers."""
    return f"{number:012d}"


def match_requests(requests: DataFrame, gallery: DataFrame) -> DataFrame:
    """Label and cosine of each request's most similar gallery vector of the same model.

    ``requests`` has ``request_id, model, embedding``; ``gallery`` has ``ref_id,
    label, model, embedding``. Ties go to the smaller ref_id. Without a gallery
    vector the label is ``unknown`` with confidence 0.
    """
    best = vectors.cosine_top_k(requests.withColumnRenamed("request_id", "query_id"), gallery, 1).select(
        F.col("query_id").alias("request_id"), "label", "score")
    return requests.join(best, "request_id", "left").select(
        "request_id", F.coalesce("label", F.lit("unknown")).alias("predicted_label"),
        F.coalesce("score", F.lit(0.0)).alias("confidence"), "embedding")


def start_match_stream(requests: DataFrame, gallery: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Match the requests that have arrived and append one prediction event each to the batches under ``log``.

    Events carry the time of matching and the seconds that it took for their
    micro-batch, which is what a caller waits for.
    """
    def match(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if is_finished(spark, log, batch_name(number)):
            return
        started = time.monotonic()
        matched = match_requests(batch, gallery).persist(StorageLevel.MEMORY_AND_DISK)
        matched.count()
        took = time.monotonic() - started
        store_batch(spark, log, batch_name(number), {"events": matched.select(
            "request_id", F.current_timestamp().alias("ts"), "predicted_label", "confidence",
            F.lit(took).alias("processing_time"), "embedding")})
        matched.unpersist()

    return requests.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_asof_stream(log_stream: DataFrame, history: str, checkpoint: str) -> StreamingQuery:
    """Append each validation with its client's latest earlier prediction to the ``pairs`` under ``history``.

    The log arrives in ascending ``seq``. Each micro-batch stores the latest
    prediction of every client beside its pairs, and the next one starts from
    it. Records at or below the highest ``seq`` taken before are re-sent copies
    or came too late to be paired in order; they are stored as ``late``.
    """
    def pair(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        name = batch_name(number)
        earlier = {key: tables for key, tables in finished_batches(spark, history).items() if key < name}
        if is_finished(spark, history, name):
            return
        events, late, reached = batch, None, None
        if earlier:
            before = earlier[max(earlier)]
            reached = spark.read.parquet(before["reached"]).first()["seq"]
            late = batch.where(F.col("seq") <= F.lit(reached))
            events = batch.where(F.col("seq") > F.lit(reached)) if reached is not None else batch
        counting = monitoring.counting_events(events)
        if earlier:
            counting = counting.unionByName(spark.read.parquet(before["latest"]))
        counting = counting.persist(StorageLevel.MEMORY_AND_DISK)
        latest = counting.where("kind = 'prediction'").groupBy("client").agg(F.max_by(F.struct(
            *[c for c in counting.columns if c != "client"]), "seq").alias("_row")).select("_row.*", "client")
        tables = {"pairs": monitoring.pair_as_of(counting), "latest": latest.select(*counting.columns),
                  "reached": batch.agg(F.greatest(F.max("seq"), F.lit(reached).cast("long")).alias("seq"))}
        store_batch(spark, history, name, tables | ({"late": late} if late is not None else {}))
        counting.unpersist()

    return log_stream.writeStream.foreachBatch(pair).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
