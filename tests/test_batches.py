"""Batches that are stored once, the monthly monitor and the matching streams built on them."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lunette.operators import monitoring
from lunette.plans import monitoring as jobs
from lunette.sources import batches
from lunette.streaming import matching, predictions


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_batch_is_stored_once(spark, root):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    assert batches.finished_batches(spark, root) == {} and batches.read_batches(spark, root, "t") is None
    assert batches.store_batch(spark, root, "b", {"t": rows})
    assert not batches.store_batch(spark, root, "b", {"t": rows})
    assert batches.store_batch(spark, root, "a", {"t": rows, "u": rows})
    assert list(batches.finished_batches(spark, root)) == ["a", "b"]
    assert batches.read_batches(spark, root, "t").count() == 4 and batches.read_batches(spark, root, "u").count() == 2


def expected_months(log):
    """Reports per month and client, from one walk over the whole log."""
    rows = {r["seq"]: r for r in monitoring.counting_events(log).collect()}
    times = {}
    for r in log.select("seq", F.date_format("ts", "yyyy-MM").alias("month")).collect():
        times[r["seq"]] = max(r["month"], times.get(r["seq"], ""))
    stacks, history, added, month, out = {}, {}, {}, "", {}
    for seq in sorted(times):
        month = max(month, times[seq])
        r = rows.get(seq)
        if r is None:
            continue
        stack = stacks.setdefault(r["client"], [])
        if r["kind"] == "prediction":
            stack.append(r)
            del stack[:-10]
        elif stack:
            p = stack.pop()
            kept = history.setdefault(r["client"], [])
            kept.append((p["confidence"], p["processing_time"], p["predicted_label"] == r["predicted_label"]))
            del kept[:-1000]
            key = month, r["client"]
            added[key] = added.get(key, 0) + 1
            numbers = [[x[i] for x in kept if not math.isnan(x[i])] for i in (0, 1)]
            means = [sum(x) / len(x) if x else None for x in numbers]
            out[key] = (added[key], len(kept), *means, sum(x[2] for x in kept) / len(kept))
    return out


def test_months_build_on_stored_history(spark, odd_tables, root):
    found = {(r["month"], r["client"]): tuple(r)[2:] for r in jobs.monthly_monitoring(spark, odd_tables, root).collect()}
    want = expected_months(spark.read.parquet(f"{odd_tables}/prediction_log.parquet"))
    assert len({month for month, _ in want}) > 2 and set(found) == set(want)
    for key, row in want.items():
        assert found[key][:2] == row[:2]
        for a, b in zip(found[key][2:], row[2:], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b)
    stored = sorted(os.listdir(f"{root}/data"))
    assert jobs.monthly_monitoring(spark, odd_tables, root).count() == len(want)
    assert sorted(os.listdir(f"{root}/data")) == stored


def test_requests_are_logged_once_over_restarts(spark, root):
    gallery = spark.createDataFrame([(5, "b", "m", [1.0, 0.0]), (3, "a", "m", [2.0, 0.0]), (7, "c", "m", [0.0, 1.0])],
                                    "ref_id long, label string, model string, embedding array<float>")
    requests = [(1, "m", [3.0, 0.0]), (2, "m", [0.0, 0.0]), (3, "other", [1.0, 1.0]), (4, "m", [1.0, 3.0])]
    schema = "request_id long, model string, embedding array<float>"

    def run(rows, checkpoint="checkpoint"):
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/in")
        query = matching.start_match_stream(spark.readStream.schema(schema).parquet(f"{root}/in"), gallery, f"{root}/log",
                                            f"{root}/{checkpoint}")
        query.awaitTermination()
        return {r["request_id"]: r for r in batches.read_batches(spark, f"{root}/log", "events").collect()}, batches.read_batches(
            spark, f"{root}/log", "events").count()

    assert run(requests[:2])[1] == 2
    run(requests[2:])
    found, count = run([])
    assert count == 4
    assert [(found[i]["predicted_label"], round(found[i]["confidence"], 4)) for i in (1, 2, 3, 4)] == [
        ("a", 1.0), ("a", 0.0), ("unknown", 0.0), ("c", 0.9487)]
    assert all(r["processing_time"] >= 0 and r["ts"] is not None for r in found.values()) and found[4]["embedding"] == [1.0, 3.0]
    # Progress lost after the rows were stored: the first batch comes again and is not stored twice.
    assert run([], "lost")[1] == 4


def test_asof_stream_equals_the_batch_job(spark, odd_tables, root):
    log = spark.read.parquet(f"{odd_tables}/prediction_log.parquet").select(*predictions.HISTORY_COLUMNS)
    top = log.agg(F.max("seq")).first()[0]
    cuts = [0, top // 3, top // 2, top + 1]
    resent = log.where(F.col("seq") < 20)
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = log.where((F.col("seq") >= low) & (F.col("seq") < high))
        (part.union(resent) if low else part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = matching.start_asof_stream(predictions.read_log_stream(spark, f"{root}/in"), f"{root}/history", f"{root}/checkpoint")
        query.awaitTermination()
    found = sorted(map(str, batches.read_batches(spark, f"{root}/history", "pairs").collect()))
    assert found == sorted(map(str, jobs.pair_validations_asof(spark, odd_tables).collect()))
    assert batches.read_batches(spark, f"{root}/history", "late").count() == 2 * resent.count()


def test_validated_history_is_extended_once(spark, odd_tables, root):
    first = jobs.pair_validations(spark, odd_tables, root)
    assert first.count() == first.select("validation_seq").distinct().count() > 0
    assert jobs.pair_validations(spark, odd_tables, root).count() == first.count()


def test_monitor_stream_stores_late_records_apart(spark, root):
    # Made-up log records: the prediction numbered 2 arrives after number 4.
    at = "timestamp'2025-02-01 10:00:00'"
    parts = [[(1, "prediction", "a"), (3, "validation", "a"), (4, "prediction", "b")],
             [(2, "prediction", "c"), (5, "validation", "c")]]
    for rows in parts:
        values = ", ".join(f"({seq}L, {at}, 'desk', '{kind}', '{label}', '0.5', '0.1', null)" for seq, kind, label in rows)
        log = spark.sql(f"select * from values {values} as log({', '.join(predictions.HISTORY_COLUMNS)})")
        log.select([F.col(c).cast("string") if c == "original_prediction" else c for c in log.columns]).coalesce(1).write.mode(
            "append").parquet(f"{root}/in")
        query = predictions.start_monitor_stream(predictions.read_log_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/state")
        query.awaitTermination()
    reports = batches.read_batches(spark, f"{root}/out", "reports").orderBy("validation_seq").collect()
    assert [(r["validation_seq"], r["n_predictions"], r["prediction_accuracy"]) for r in reports] == [(3, 1, 1.0), (5, 2, 0.5)]
    assert [tuple(r) for r in batches.read_batches(spark, f"{root}/out", "late").collect()] == [("desk", 2)]
