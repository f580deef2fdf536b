"""Monitoring jobs over the ``prediction_log`` table of the matching service."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.functions.text import WS
from lunette.operators import monitoring
from lunette.session import new_run_dir, new_run_name
from lunette.sources.batches import finished_batches, read_batches, store_batch
from lunette.sources.tables import read_table

LOG_COLUMNS = ["seq", "ts", "client", "kind", "predicted_label", "confidence", "processing_time",
               "original_prediction"]
MONTHLY_SCHEMA = "month string, client string, added long, n_predictions long, avg_confidence double, " \
                 "avg_processing_time double, prediction_accuracy double"


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prediction_log", LOG_COLUMNS)


def validate_prediction_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged record with its status, first failed check and parsed numbers."""
    return monitoring.validate_records(_log(spark, tables))


def quarantined_prediction_records(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected records with their reason, kept apart from the valid history."""
    return validate_prediction_records(spark, tables).where(F.col("status") == "rejected")


def dedupe_prediction_history(spark: SparkSession, tables: str) -> DataFrame:
    """Valid history with the first record for each client and timestamp."""
    return monitoring.dedupe_history(_log(spark, tables))


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.counting_events(_log(spark, tables))


def pair_validations(spark: SparkSession, tables: str, history: str | None = None) -> DataFrame:
    """Validations paired with the newest pending prediction of a bounded stack, appended to the validated history.

    Validations that the history under ``history`` holds already are not
    appended again. Returns the whole history.
    """
    target = (history or new_run_dir(spark, "validated_history")).rstrip("/")
    pairs = monitoring.pair_with_stack(_events(spark, tables))
    held = read_batches(spark, target, "pairs")
    new = pairs if held is None else pairs.join(held.select("validation_seq"), "validation_seq", "left_anti")
    store_batch(spark, target, new_run_name(), {"pairs": new})
    return read_batches(spark, target, "pairs")


def pair_validations_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Validations paired with the latest earlier prediction of the same client."""
    return monitoring.pair_as_of(_events(spark, tables))


def _paired(spark: SparkSession, tables: str) -> DataFrame:
    path = new_run_dir(spark, "validated_history")
    monitoring.pair_with_stack(_events(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monitoring_report(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Per-client report over the last 1,000 validated predictions, written as JSON by report time."""
    report = monitoring.monitoring_report(_paired(spark, tables))
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    target = f"{root or new_run_dir(spark, 'reports')}/metrics_{stamp}"
    report.withColumn("report_time", F.current_timestamp()).write.mode("overwrite").partitionBy("client").json(target)
    return report


def rolling_reports(spark: SparkSession, tables: str) -> DataFrame:
    """A report after every validation over that client's last 1,000 validated predictions."""
    return monitoring.rolling_reports(_paired(spark, tables))


def _months(log: DataFrame) -> list[tuple[str, int, int | None]]:
    """``(month, first seq, first seq of the next)`` of the log's monthly batches, in order.

    A row belongs to the latest month seen up to its seq, so a clock that runs
    backwards moves no row into a closed month.
    """
    # One row per month.
    firsts = log.groupBy(F.date_format("ts", "yyyy-MM").alias("month")).agg(F.min("seq").alias("seq")).where(
        "month is not null").orderBy(F.desc("month")).collect()
    months, end = [], None
    for row in firsts:
        if end is None or row["seq"] < end:
            months.append((row["month"], row["seq"], end))
            end = row["seq"]
    return months[::-1]


def monthly_monitoring(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Pair and report on the log month by month, each month building on the history that the one before stored.

    A month stores its new pairs, every client's last validated predictions, the
    predictions still pending and its reports as one batch under ``root``. Months
    that are stored already are left as they are, so only new ones cost anything.
    Returns one report per month and client with new validations.
    """
    target = (root or new_run_dir(spark, "monthly_monitoring")).rstrip("/")
    log = _log(spark, tables)
    done = finished_batches(spark, target)
    before = None
    for month, first, end in _months(log):
        if month not in done:
            inside = log.where(F.col("seq") >= first) if before else log
            events = monitoring.counting_events(inside.where(F.col("seq") < end) if end is not None else inside)
            if before:
                events = events.unionByName(spark.read.parquet(before["pending"]))
            pairs, pending = monitoring.run_stacks(events)
            history = pairs.unionByName(spark.read.parquet(before["history"])) if before else pairs
            history = history.persist()
            added = pairs.groupBy("client").agg(F.count(F.lit(1)).alias("added"))
            report = monitoring.client_report(monitoring.last_n(history)).join(added, "client").select(
                F.lit(month).alias("month"), "client", "added", "n_predictions", "avg_confidence", "avg_processing_time",
                "prediction_accuracy")
            store_batch(spark, target, month, {"pairs": pairs, "history": monitoring.last_n(history), "pending": pending,
                                               "reports": report})
            history.unpersist()
            done = finished_batches(spark, target)
        before = done[month]
    reports = read_batches(spark, target, "reports")
    return spark.createDataFrame([], MONTHLY_SCHEMA) if reports is None else reports


def _number_sql(col: str) -> tuple[str, str]:
    """DuckDB expressions: does ``col`` read as a float (Python's rules), and its value."""
    s = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    decimal = f"regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    special = f"regexp_full_match(lower({s}), '[+-]?(nan|inf|infinity)')"
    value = (f"CASE WHEN {decimal} THEN CAST({s} AS DOUBLE) "
             f"WHEN {special} AND lower({s}) LIKE '%nan' THEN 'nan'::DOUBLE "
             f"WHEN {special} AND starts_with({s}, '-') THEN '-inf'::DOUBLE WHEN {special} THEN 'inf'::DOUBLE END")
    return f"coalesce({decimal} OR {special}, false)", value


_CONF_OK, _CONF = _number_sql("confidence")
_PT_OK, _PT = _number_sql("processing_time")

# Reference SQL (DuckDB dialect, tables as views): valid records, the smallest seq per (client, ts).
DEDUPE_HISTORY_SQL = f"""
WITH valid AS (
  SELECT seq, client, ts, kind, predicted_label, {_CONF} AS confidence, {_PT} AS processing_time, original_prediction
  FROM prediction_log
  WHERE ts IS NOT NULL AND predicted_label IS NOT NULL AND {_CONF_OK} AND {_PT_OK}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client, ts ORDER BY seq) AS r FROM valid)
SELECT seq, client, ts, kind, predicted_label, confidence, processing_time, original_prediction
FROM ranked WHERE r = 1
"""

# Reference SQL (DuckDB dialect, tables as views): each counting validation with the client's latest counting
# prediction of smaller seq.
PAIR_ASOF_SQL = f"""
WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS r FROM prediction_log) WHERE r = 1),
counting AS (
  SELECT seq, client, kind, ts, predicted_label, {_CONF} AS confidence, {_PT} AS processing_time
  FROM once
  WHERE (kind = 'prediction' AND ts IS NOT NULL AND predicted_label IS NOT NULL AND {_CONF_OK} AND {_PT_OK})
     OR (kind = 'validation' AND predicted_label IS NOT NULL)),
marked AS (
  SELECT *, max(CASE WHEN kind = 'prediction' THEN seq END) OVER (
           PARTITION BY client ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_seq
  FROM counting)
SELECT v.seq AS validation_seq, p.seq AS prediction_seq, v.client, p.ts, p.predicted_label AS original_prediction,
       v.predicted_label, p.confidence, p.processing_time
FROM marked v JOIN counting p ON p.seq = v.p_seq
WHERE v.kind = 'validation'
"""

# Reference SQL (DuckDB dialect, tables as views): every logged row with its status, first failed check and
# parsed numbers (null unless valid).
VALIDATE_RECORDS_SQL = f"""
WITH checked AS (
  SELECT seq, kind, {_CONF} AS conf, {_PT} AS pt,
         CASE WHEN ts IS NULL THEN 'missing_ts' WHEN predicted_label IS NULL THEN 'missing_label'
              WHEN NOT {_CONF_OK} THEN 'bad_confidence' WHEN NOT {_PT_OK} THEN 'bad_processing_time' END AS reason
  FROM prediction_log)
SELECT seq, kind, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN conf END AS confidence, CASE WHEN reason IS NULL THEN pt END AS processing_time
FROM checked
"""
