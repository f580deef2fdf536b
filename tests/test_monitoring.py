"""Pairing and reports checked against straightforward sequential Python over the whole log."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lunette.operators import monitoring


def _events(spark, tables):
    log = spark.read.parquet(os.path.join(tables, "prediction_log.parquet"))
    return monitoring.counting_events(log)


def _sequential_stack(events: pd.DataFrame, depth=10):
    out = {}
    for client, rows in events.sort_values("seq").groupby("client"):
        stack = []
        for r in rows.itertuples(index=False):
            if r.kind == "prediction":
                stack.append(r)
                stack = stack[-depth:]
            elif stack:
                p = stack.pop()
                out[r.seq] = (p.seq, p.predicted_label, r.predicted_label)
    return out


def _sequential_asof(events: pd.DataFrame):
    out = {}
    for client, rows in events.sort_values("seq").groupby("client"):
        last = None
        for r in rows.itertuples(index=False):
            if r.kind == "prediction":
                last = r
            elif last is not None:
                out[r.seq] = (last.seq, last.predicted_label, r.predicted_label)
    return out


@pytest.mark.parametrize("chunk", [7, 100, 100_000])
def test_stack_pairing_matches_sequential(spark, tables, chunk):
    events = _events(spark, tables)
    want = _sequential_stack(events.toPandas())
    got = {r.validation_seq: (r.prediction_seq, r.original_prediction, r.predicted_label)
           for r in monitoring.pair_with_stack(events, chunk_seqs=chunk).collect()}
    assert got == want


@pytest.mark.parametrize("chunk,group", [(7, 5), (50, 3)])
def test_folded_stack_pairing_matches_sequential(spark, tables, chunk, group):
    """Chunk summaries folded in groups, over several levels, give the same pairs."""
    events = _events(spark, tables)
    want = _sequential_stack(events.toPandas())
    got = {r.validation_seq: (r.prediction_seq, r.original_prediction, r.predicted_label)
           for r in monitoring.pair_with_stack(events, chunk_seqs=chunk, fold_group=group).collect()}
    assert got == want


def test_folded_stack_with_long_runs(spark):
    """Long runs of predictions and of validations across many small chunks, one client and another."""
    kinds = (["prediction"] * 25 + ["validation"] * 30 + ["prediction"] * 4 + ["validation"] * 2
             + ["prediction"] * 13 + ["validation"] * 12) * 3
    rows = [(i, "c1" if i % 5 else "c2", k, f"l{i}") for i, k in enumerate(kinds)]
    df = spark.createDataFrame(rows, "seq long, client string, kind string, predicted_label string").select(
        "seq", "client", "kind", F.current_timestamp().alias("ts"), "predicted_label",
        F.lit(0.5).alias("confidence"), F.lit(0.1).alias("processing_time"))
    want = _sequential_stack(df.toPandas())
    for chunk, group in [(2, 2), (3, 4), (1000, 2)]:
        got = {r.validation_seq: (r.prediction_seq, r.original_prediction, r.predicted_label)
               for r in monitoring.pair_with_stack(df, chunk_seqs=chunk, fold_group=group).collect()}
        assert got == want


def test_stack_example(spark):
    rows = [(1, "c", "prediction", "a"), (2, "c", "prediction", "b"), (3, "c", "validation", "x"),
            (4, "c", "validation", "y"), (5, "c", "validation", "z")]
    df = spark.createDataFrame(rows, "seq long, client string, kind string, predicted_label string").select(
        "seq", "client", "kind", F.current_timestamp().alias("ts"), "predicted_label",
        F.lit(0.5).alias("confidence"), F.lit(0.1).alias("processing_time"))
    got = sorted((r.validation_seq, r.original_prediction) for r in monitoring.pair_with_stack(df, chunk_seqs=2).collect())
    assert got == [(3, "b"), (4, "a")]
    asof = sorted((r.validation_seq, r.original_prediction) for r in monitoring.pair_as_of(df, chunk_seqs=2).collect())
    assert asof == [(3, "b"), (4, "b"), (5, "b")]


def test_eleven_pushes_keep_ten(spark):
    rows = [(i, "c", "prediction", f"p{i}") for i in range(11)] + [(11 + i, "c", "validation", "v") for i in range(11)]
    df = spark.createDataFrame(rows, "seq long, client string, kind string, predicted_label string").select(
        "seq", "client", "kind", F.current_timestamp().alias("ts"), "predicted_label",
        F.lit(0.5).alias("confidence"), F.lit(0.1).alias("processing_time"))
    assert monitoring.pair_with_stack(df, chunk_seqs=5).count() == 10


@pytest.mark.parametrize("chunk", [13, 100_000])
def test_asof_matches_sequential(spark, tables, chunk):
    events = _events(spark, tables)
    want = _sequential_asof(events.toPandas())
    got = {r.validation_seq: (r.prediction_seq, r.original_prediction, r.predicted_label)
           for r in monitoring.pair_as_of(events, chunk_seqs=chunk).collect()}
    assert got == want


@pytest.mark.parametrize("n", [1, 5])
def test_rolling_reports_match_direct_windows(spark, tables, n):
    pairs = monitoring.pair_with_stack(_events(spark, tables))
    got = {r.validation_seq: r for r in monitoring.rolling_reports(pairs, n=n).collect()}
    pdf = pairs.toPandas().sort_values("validation_seq")
    for client, rows in pdf.groupby("client"):
        rows = rows.reset_index(drop=True)
        for i in range(len(rows)):
            window = rows.iloc[max(0, i - n + 1): i + 1]
            r = got[int(rows.validation_seq[i])]
            assert r.n_predictions == len(window)
            conf = window.confidence[~window.confidence.isna()]
            want = conf.mean() if len(conf) else float("nan")
            assert (math.isnan(want) and math.isnan(r.avg_confidence)) or math.isclose(
                r.avg_confidence, want, rel_tol=1e-9) or want == r.avg_confidence
            agree = (window.original_prediction == window.predicted_label).mean()
            assert math.isclose(r.prediction_accuracy, agree, rel_tol=1e-12)


def test_report_has_one_row_per_client_with_pairs(spark, tables):
    pairs = monitoring.pair_with_stack(_events(spark, tables))
    report = monitoring.monitoring_report(pairs)
    assert report.count() == pairs.select("client").distinct().count()
    assert report.where(F.col("n_predictions") > 1000).count() == 0


def test_pairs_keep_nan_apart_from_null(spark):
    kinds = ["prediction", "prediction", "prediction", "validation", "validation", "prediction"]
    rows = [(i, "c", kind, "l", confidence, 0.5) for i, (kind, confidence) in enumerate(
        zip(kinds, [math.nan, math.inf, None, None, None, 0.25], strict=True))]
    events = spark.createDataFrame(rows, "seq long, client string, kind string, predicted_label string, confidence double, "
                                         "processing_time double").withColumn("ts", F.current_timestamp())
    for chunk in (2, 100):
        pairs, pending = monitoring.run_stacks(events, chunk_seqs=chunk, fold_group=2)
        got = {r["validation_seq"]: (r["prediction_seq"], r["confidence"]) for r in pairs.collect()}
        assert got == {3: (2, None), 4: (1, math.inf)}
        left = {r["seq"]: r["confidence"] for r in pending.collect()}
        assert set(left) == {0, 5} and math.isnan(left[0]) and left[5] == 0.25
        assert pending.columns == ["seq", "client", "kind", "ts", "predicted_label", "confidence", "processing_time"]
