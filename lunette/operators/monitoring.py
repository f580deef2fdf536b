"""Prediction monitoring: record checks, pairing validations with predictions, reports.

The matching service logs predictions and, later, human validations. A
validation is paired with a pending prediction of the same client, either by
popping a bounded stack (the service's behaviour) or by looking back to the
latest prediction (an as-of join). Reports summarise the last validated rows.

Per-client order matters, and one client may send a large share of the log.
Sequential work is therefore done on chunks of the log (a seq range of one
client) in parallel; only small per-chunk summaries are folded in order.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunette.functions.numbers import parse_float
from lunette.operators.partitions import clustered
from lunette.session import new_run_dir

CHUNK_SEQS = 100_000
FOLD_GROUP = 1000
STACK_DEPTH = 10
WINDOW_ROWS = 1000


def check_records(log: DataFrame) -> DataFrame:
    """Each logged row with ``status`` (valid / rejected), the first failed check as ``reason``, and parsed numbers."""
    conf = parse_float(F.col("confidence"))
    latency = parse_float(F.col("processing_time"))
    reason = (F.when(F.col("ts").isNull(), F.lit("missing_ts"))
              .when(F.col("predicted_label").isNull(), F.lit("missing_label"))
              .when(conf.isNull(), F.lit("bad_confidence"))
              .when(latency.isNull(), F.lit("bad_processing_time")))
    return log.select("*", reason.alias("reason")).select(
        "*", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), conf).alias("_conf"),
        F.when(F.col("reason").isNull(), latency).alias("_latency"))


def validate_records(log: DataFrame) -> DataFrame:
    """``(seq, kind, status, reason, confidence, processing_time)`` for every logged row."""
    return check_records(log).select("seq", "kind", "status", "reason", F.col("_conf").alias("confidence"),
                                     F.col("_latency").alias("processing_time"))


def dedupe_history(log: DataFrame) -> DataFrame:
    """Valid records, keeping the smallest seq for each (client, ts)."""
    valid = check_records(log).where(F.col("status") == "valid")
    kept = valid.groupBy("client", "ts").agg(F.min_by(F.struct(
        "seq", "kind", "predicted_label", F.col("_conf").alias("confidence"),
        F.col("_latency").alias("processing_time"), "original_prediction"), "seq").alias("r"))
    return kept.select("r.seq", "client", "ts", "r.kind", "r.predicted_label", "r.confidence", "r.processing_time",
                       "r.original_prediction")


def counting_events(log: DataFrame) -> DataFrame:
    """One row per seq that takes part in pairing: valid predictions and labelled validations."""
    once = log.dropDuplicates(["seq"])
    checked = check_records(once)
    counts = (((F.col("kind") == "prediction") & (F.col("status") == "valid"))
              | ((F.col("kind") == "validation") & F.col("predicted_label").isNotNull()))
    return checked.where(counts).select("seq", "client", "kind", "ts", "predicted_label",
                                        F.col("_conf").alias("confidence"),
                                        F.col("_latency").alias("processing_time"))


_STACK_SCHEMA = ("row_type string, client string, chunk long, ord long, v_seq long, v_label string, m long, "
                 "p_seq long, p_us long, p_conf double, p_pt double, p_label string")
_ARROW = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
_STACK_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (f.split() for f in _STACK_SCHEMA.split(", "))])
_PREDICTION = ("p_seq", "p_us", "p_conf", "p_pt", "p_label")
_NONE = (None,) * len(_PREDICTION)


def _stack_table(rows: list[tuple]) -> pa.Table:
    """Rows in the stack format. Arrow keeps NaN and null apart, which pandas would not."""
    return pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), _STACK_ARROW.types, strict=True)],
                    schema=_STACK_ARROW)


def _stack_chunk(depth: int):
    """Stack pairing inside one chunk, assuming an empty incoming stack.

    Emits local pairs, the first ``2 * depth`` validations that found the
    local stack empty (with the largest local stack size before each), the
    largest size since the last such validation, and the final local stack.
    Up to ``depth`` of those validations may be served by a group's own
    carried stack when groups of chunks are folded, so twice as many are kept.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("seq").to_pylist()
        client, chunk = rows[0]["client"], rows[0]["_chunk"]
        out, stack, m, under = [], [], 0, 0
        for r in rows:
            if r["kind"] == "prediction":
                stack.append((r["seq"], r["_us"], r["confidence"], r["processing_time"], r["predicted_label"]))
                if len(stack) > depth:
                    stack.pop(0)
                m = max(m, len(stack))
            elif stack:
                out.append(("pair", client, chunk, 0, r["seq"], r["predicted_label"], None, *stack.pop()))
            else:
                if under < 2 * depth:
                    out.append(("under", client, chunk, under, r["seq"], r["predicted_label"], m, *_NONE))
                under += 1
                m = 0
        out.append(("end", client, chunk, 0, None, None, m, *_NONE))
        out += [("stack", client, chunk, i, None, None, None, *p) for i, p in enumerate(stack)]
        return _stack_table(out)
    return run


def _trimmed(carried: list, depth: int, m: int) -> list:
    """The carried stack after local pushes reached ``m``: only its newest ``depth - m`` items survive."""
    return carried[max(0, len(carried) - (depth - m)):]


def _fold_group(depth: int):
    """Fold the summaries of a group of consecutive chunks as if the group began with an empty stack.

    Emits the pairs it resolves and a summary of the whole group in the chunk
    summary format (its validations that found the group's stack empty, the
    largest combined stack size since the previous one, and the final
    stack), so groups fold again like chunks.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("chunk", "ascending"), ("ord", "ascending")]).to_pylist()
        client, group = rows[0]["client"], rows[0]["_group"]
        out, carried, peak, under = [], [], 0, 0
        for _, part in groupby(rows, key=itemgetter("chunk")):
            kinds = {"under": [], "end": [], "stack": []}
            for r in part:
                kinds[r["row_type"]].append(r)
            for r in kinds["under"]:
                peak = max(peak, min(depth, len(carried) + r["m"]))
                carried = _trimmed(carried, depth, r["m"])
                if carried:
                    out.append(("pair", client, group, 0, r["v_seq"], r["v_label"], None, *carried.pop()))
                    continue
                if under < 2 * depth:
                    out.append(("under", client, group, under, r["v_seq"], r["v_label"], peak, *_NONE))
                under += 1
                peak = 0
            m = kinds["end"][0]["m"]
            peak = max(peak, min(depth, len(carried) + m))
            local = [tuple(r[name] for name in _PREDICTION) for r in kinds["stack"]]
            carried = (_trimmed(carried, depth, m) + local)[-depth:]
        out.append(("end", client, group, 0, None, None, peak, *_NONE))
        out += [("stack", client, group, i, None, None, None, *p) for i, p in enumerate(carried)]
        return _stack_table(out)
    return run


def _pairs(rows: DataFrame) -> DataFrame:
    """The pairs among rows in the stack format, with the values of the prediction and the human label."""
    return rows.where(F.col("row_type") == "pair").select(
        F.col("v_seq").alias("validation_seq"), F.col("p_seq").alias("prediction_seq"), "client",
        F.timestamp_micros("p_us").alias("ts"), F.col("p_label").alias("original_prediction"),
        F.col("v_label").alias("predicted_label"), F.col("p_conf").alias("confidence"),
        F.col("p_pt").alias("processing_time"))


def _stored(df: DataFrame, job: str) -> DataFrame:
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_stacks(events: DataFrame, depth: int = STACK_DEPTH, chunk_seqs: int = CHUNK_SEQS,
               fold_group: int = FOLD_GROUP) -> tuple[DataFrame, DataFrame]:
    """Pair validations with predictions through a per-client stack of at most ``depth``.

    A prediction is pushed (the oldest dropped past ``depth``); a validation
    pops the newest and gives one row, none on an empty stack. Returns the pairs
    and the predictions still pending at the end, as events that a later run
    can start from. Chunks are paired in parallel; their summaries are folded in
    groups of ``fold_group`` consecutive chunks, level after level, so no Python
    group grows with the log.
    """
    if fold_group < 2:
        raise ValueError("fold_group must be at least 2")
    chunked = events.select("seq", "client", "kind", F.unix_micros("ts").alias("_us"), "predicted_label", "confidence",
                            "processing_time", F.floor(F.col("seq") / chunk_seqs).cast("long").alias("_chunk"))
    # Both the local pairs and the chunk summaries come from this stage: store it once.
    level = _stored(clustered(chunked, "client", "_chunk").groupBy("client", "_chunk").applyInArrow(
        _stack_chunk(depth), _STACK_SCHEMA), "stack_chunks")
    pairs = _pairs(level)
    bounds = level.agg(F.min("chunk").alias("lo"), F.max("chunk").alias("hi")).first()
    lo, hi = (0, 0) if bounds["lo"] is None else (bounds["lo"], bounds["hi"])
    while hi > lo:
        size = fold_group if hi - lo + 1 > fold_group else hi + 1
        grouped = clustered(level.where(F.col("row_type") != "pair").withColumn(
            "_group", F.floor(F.col("chunk") / size).cast("long")), "client", "_group")
        level = _stored(grouped.groupBy("client", "_group").applyInArrow(_fold_group(depth), _STACK_SCHEMA), "stack_groups")
        pairs = pairs.unionByName(_pairs(level))
        lo, hi = lo // size, hi // size
    pending = level.where(F.col("row_type") == "stack").select(
        F.col("p_seq").alias("seq"), "client", F.lit("prediction").alias("kind"), F.timestamp_micros("p_us").alias("ts"),
        F.col("p_label").alias("predicted_label"), F.col("p_conf").alias("confidence"), F.col("p_pt").alias("processing_time"))
    return pairs, pending


def pair_with_stack(events: DataFrame, depth: int = STACK_DEPTH, chunk_seqs: int = CHUNK_SEQS,
                    fold_group: int = FOLD_GROUP) -> DataFrame:
    """The pairs of ``run_stacks`` alone."""
    return run_stacks(events, depth, chunk_seqs, fold_group)[0]


def pair_as_of(events: DataFrame, chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Pair each validation with the client's latest earlier prediction, which may be reused."""
    chunked = events.withColumn("_chunk", F.floor(F.col("seq") / chunk_seqs).cast("long"))
    pred = F.when(F.col("kind") == "prediction", F.struct(
        F.col("seq").alias("p_seq"), F.col("ts").alias("p_ts"), F.col("predicted_label").alias("p_label"),
        F.col("confidence").alias("p_conf"), F.col("processing_time").alias("p_pt")))
    before = Window.partitionBy("client", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_p", F.last(pred, ignorenulls=True).over(before))
    # Last prediction of each chunk, carried forward over the client's chunks (one row per chunk).
    chunk_last = chunked.where(F.col("kind") == "prediction").groupBy("client", "_chunk").agg(
        F.max_by(pred, F.col("seq")).alias("_last"))
    carry_window = Window.partitionBy("client").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunked.select("client", "_chunk").distinct().join(chunk_last, ["client", "_chunk"], "left")
    chunks = chunks.withColumn("_carry", F.last("_last", ignorenulls=True).over(carry_window)).select(
        "client", "_chunk", "_carry")
    validations = local.where(F.col("kind") == "validation").join(chunks, ["client", "_chunk"], "left")
    p = F.coalesce(F.col("_p"), F.col("_carry"))
    return validations.where(p.isNotNull()).select(
        F.col("seq").alias("validation_seq"), p["p_seq"].alias("prediction_seq"), "client", p["p_ts"].alias("ts"),
        p["p_label"].alias("original_prediction"), F.col("predicted_label"), p["p_conf"].alias("confidence"),
        p["p_pt"].alias("processing_time"))


def _mean_skipping_nan(c: Column) -> Column:
    value = F.when(~F.isnan(c), c)
    return F.coalesce(F.avg(value), F.lit(float("nan")))


def _agree(pairs_col_a: str = "original_prediction", b: str = "predicted_label") -> Column:
    return F.coalesce(F.col(pairs_col_a) == F.col(b), F.lit(False)).cast("double")


def last_n(pairs: DataFrame, n: int = WINDOW_ROWS, key: str = "client", order: str = "validation_seq") -> DataFrame:
    """The ``n`` most recently validated rows per key (Spark limits each key before the shuffle)."""
    w = Window.partitionBy(key).orderBy(F.desc(order))
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def client_report(pairs: DataFrame) -> DataFrame:
    """Per client: rows, mean confidence and latency (NaN skipped, null when nothing is left), and agreement."""
    return pairs.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg(F.when(~F.isnan("confidence"), F.col("confidence"))).alias("avg_confidence"),
        F.avg(F.when(~F.isnan("processing_time"), F.col("processing_time"))).alias("avg_processing_time"),
        F.avg(_agree()).alias("prediction_accuracy"))


def monitoring_report(pairs: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Per client, over its last ``n`` validated rows: count, mean confidence and latency, agreement, class counts.

    One pass: sums per (client, label) give both the class counts and, added
    up, the client's means (NaN values skipped, infinities kept).
    """
    recent = last_n(pairs, n)
    conf = F.when(~F.isnan("confidence"), F.col("confidence"))
    latency = F.when(~F.isnan("processing_time"), F.col("processing_time"))
    per_label = recent.groupBy("client", "predicted_label").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(conf).alias("_cs"), F.count(conf).alias("_cn"),
        F.sum(latency).alias("_ls"), F.count(latency).alias("_ln"), F.sum(_agree()).alias("_ok"))
    per_client = per_label.groupBy("client").agg(
        F.sum("_n").alias("n_predictions"), F.sum("_cs").alias("_cs"), F.sum("_cn").alias("_cn"),
        F.sum("_ls").alias("_ls"), F.sum("_ln").alias("_ln"), F.sum("_ok").alias("_ok"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("predicted_label", "_n")))).alias(
            "predictions_per_class"))
    nan = F.lit(float("nan"))
    return per_client.select(
        "client", F.col("n_predictions").cast("long").alias("n_predictions"),
        F.when(F.col("_cn") > 0, F.col("_cs") / F.col("_cn")).otherwise(nan).alias("avg_confidence"),
        F.when(F.col("_ln") > 0, F.col("_ls") / F.col("_ln")).otherwise(nan).alias("avg_processing_time"),
        (F.col("_ok") / F.col("n_predictions")).alias("prediction_accuracy"), "predictions_per_class")


def rolling_reports(pairs: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """After every validated row, the report over that client's last ``n`` validated rows.

    Each client's rows are numbered and cut into blocks of ``n``. A window
    then is the end of one block and the start of the next, so its sums are
    one running sum from the back and one from the front: every row costs the
    same however long the window is, and a large client is spread over tasks.
    """
    counts = pairs.groupBy("client", F.floor(F.col("validation_seq") / CHUNK_SEQS).alias("_c")).agg(
        F.count(F.lit(1)).alias("_k"))
    offsets = counts.select("client", "_c", F.coalesce(F.sum("_k").over(
        Window.partitionBy("client").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    keyed = pairs.withColumn("_c", F.floor(F.col("validation_seq") / CHUNK_SEQS)).join(offsets, ["client", "_c"])
    numbered = keyed.withColumn("_pos", F.col("_o") + F.row_number().over(
        Window.partitionBy("client", "_c").orderBy("validation_seq")) - 1).withColumn("_b", F.floor(F.col("_pos") / n))

    conf = F.when(~F.isnan("confidence"), F.col("confidence"))
    latency = F.when(~F.isnan("processing_time"), F.col("processing_time"))
    totals = {"_cs": F.sum(conf), "_cn": F.count(conf), "_ls": F.sum(latency), "_ln": F.count(latency), "_ok": F.sum(_agree())}

    def running(order: Column) -> list[Column]:
        block = Window.partitionBy("client", "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return [F.coalesce(total.over(block), F.lit(0)).alias(name) for name, total in totals.items()]

    # The sum from a row to the end of its block belongs to the window that starts at that row.
    ends = numbered.select("client", (F.col("_pos") + n - 1).alias("_pos"), *running(F.desc("_pos"))).where(
        F.pmod(F.col("_pos") + 1, F.lit(n)) != 0).withColumnsRenamed({name: f"{name}_end" for name in totals})
    both = numbered.select("client", "validation_seq", "_pos", *running(F.asc("_pos"))).join(ends, ["client", "_pos"], "left")
    whole = {name: F.col(name) + F.coalesce(f"{name}_end", F.lit(0)) for name in totals}
    rows = F.least(F.col("_pos") + 1, F.lit(n))
    nan = F.lit(float("nan"))
    return both.select(
        "client", "validation_seq", rows.cast("long").alias("n_predictions"),
        F.when(whole["_cn"] > 0, whole["_cs"] / whole["_cn"]).otherwise(nan).alias("avg_confidence"),
        F.when(whole["_ln"] > 0, whole["_ls"] / whole["_ln"]).otherwise(nan).alias("avg_processing_time"),
        (whole["_ok"] / rows).alias("prediction_accuracy"))
