"""Structured Streaming over the prediction log: validated history and a rolling monitor.

Both jobs keep their progress in a checkpoint folder, so a stopped query
resumes where it left off without losing or repeating rows.

The monitor keeps per-client state: the last seq applied, the stack of
pending predictions (at most ``depth``) and the last ``n`` validated rows. It
expects each client's records in ascending seq, as the log is written; a
record that was re-sent or comes later than that changes no report and is
stored apart.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lunette.operators.monitoring import STACK_DEPTH, WINDOW_ROWS, check_records
from lunette.sources.batches import store_batch
from lunette.sources.catalog_store import path_exists

LOG_SCHEMA = ("seq bigint, ts timestamp, client string, kind string, predicted_label string, confidence string, "
              "processing_time string, original_prediction string")
HISTORY_COLUMNS = ["seq", "ts", "client", "kind", "predicted_label", "confidence", "processing_time",
                   "original_prediction"]
REPORT_SCHEMA = ("client string, validation_seq long, n_predictions long, avg_confidence double, "
                 "avg_processing_time double, prediction_accuracy double, late boolean")
#: Rows of a micro-batch for which each day gets one more file.
FILE_ROWS = 4_000_000
STATE_SCHEMA = "last_seq long, stack string, recent string"


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The prediction log files arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _history_batch(history: str, quarantine: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        checked = check_records(batch.dropDuplicates(["seq"]))
        seq_range = batch.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("rows")).first()
        if seq_range is None or seq_range["lo"] is None:
            return
        in_range = (F.col("seq") >= seq_range["lo"]) & (F.col("seq") <= seq_range["hi"])
        seen = [spark.read.parquet(path).where(in_range).select("seq")
                for path in (history, quarantine) if path_exists(spark, path)]
        fresh = checked
        for s in seen:
            fresh = fresh.join(s, "seq", "left_anti")
        fresh = fresh.persist()
        valid = fresh.where(F.col("status") == "valid").select(
            "seq", "ts", "client", "kind", "predicted_label", F.col("_conf").alias("confidence"),
            F.col("_latency").alias("processing_time"), "original_prediction", F.to_date("ts").alias("date"))
        # One file per day unless the batch is large: later batches and readers open every file.
        slices = math.ceil(seq_range["rows"] / FILE_ROWS)
        valid.repartition("date", F.pmod(F.xxhash64("seq"), F.lit(slices))).write.mode("append").partitionBy("date").parquet(history)
        fresh.where(F.col("status") == "rejected").select(*HISTORY_COLUMNS, "reason").write.mode("append").parquet(
            quarantine)
        fresh.unpersist()
    return write


def start_history_stream(log_stream: DataFrame, history: str, quarantine: str, checkpoint: str,
                         available_now: bool = True):
    """Append valid records (once per seq, partitioned by date) to ``history`` and rejected ones to ``quarantine``.

    Each micro-batch skips seqs already stored, so a batch replayed after a
    failure writes nothing twice.
    """
    writer = log_stream.writeStream.foreachBatch(_history_batch(history, quarantine)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _nan_mean(values: list[float]) -> float:
    kept = [v for v in values if not math.isnan(v)]
    return sum(kept) / len(kept) if kept else float("nan")


def _monitor(depth: int, n: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        client = key[0]
        if state.exists:
            last_seq, stack_text, recent_text = state.get
            stack, recent = json.loads(stack_text), json.loads(recent_text)
        else:
            last_seq, stack, recent = -1, [], []
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        out = []
        for r in rows.drop_duplicates("seq").itertuples(index=False):
            if r.seq <= last_seq:
                out.append((client, int(r.seq), None, None, None, None, True))
                continue
            last_seq = int(r.seq)
            if r.kind == "prediction":
                stack.append([float(r.confidence), float(r.processing_time), r.predicted_label])
                stack = stack[-depth:]
            elif stack:
                conf, latency, label = stack.pop()
                recent.append([conf, latency, 1.0 if label == r.predicted_label else 0.0])
                recent = recent[-n:]
                out.append((client, int(r.seq), len(recent), _nan_mean([x[0] for x in recent]),
                            _nan_mean([x[1] for x in recent]), sum(x[2] for x in recent) / len(recent), False))
        state.update((last_seq, json.dumps(stack), json.dumps(recent)))
        yield pd.DataFrame(out, columns=["client", "validation_seq", "n_predictions", "avg_confidence",
                                         "avg_processing_time", "prediction_accuracy", "late"])
    return step


def monitor_reports(log_stream: DataFrame, depth: int = STACK_DEPTH, n: int = WINDOW_ROWS) -> DataFrame:
    """Streaming rolling reports: one row per validation paired through the client's stack.

    A record at or below the highest ``seq`` taken from its client in earlier
    micro-batches is a re-sent copy or came too late to be paired in order. It
    changes no report and gives a row of its own with ``late`` set.
    """
    checked = check_records(log_stream)
    counting = checked.where(((F.col("kind") == "prediction") & (F.col("status") == "valid"))
                             | ((F.col("kind") == "validation") & F.col("predicted_label").isNotNull()))
    events = counting.select("client", "seq", "kind", "predicted_label", F.col("_conf").alias("confidence"),
                             F.col("_latency").alias("processing_time"))
    return events.groupBy("client").applyInPandasWithState(
        _monitor(depth, n), REPORT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_monitor_stream(log_stream: DataFrame, reports: str, checkpoint: str, available_now: bool = True,
                         depth: int = STACK_DEPTH, n: int = WINDOW_ROWS):
    """Append the monitor's ``reports``, and the ``late`` records, to the batches under ``reports``.

    State lives in ``checkpoint``; a micro-batch that is repeated after a stop is stored once.
    """
    def store(batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        store_batch(batch.sparkSession, reports, f"{number:012d}", {
            "reports": batch.where("not late").drop("late"),
            "late": batch.where("late").select("client", F.col("validation_seq").alias("seq"))})
        batch.unpersist()

    writer = monitor_reports(log_stream, depth, n).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
