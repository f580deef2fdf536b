"""Session helpers: defaults that suit the jobs, and a shared work folder."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lunette", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session; settings already present on the cluster win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write and read back.

    Taken from ``lunette.work.dir``, else the cluster's ``spark.checkpoint.dir``,
    else the SQL warehouse folder. A warehouse on a local disk serves only a
    local session: on a cluster every executor would write to its own disk.
    """
    for key in ("lunette.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/lunette" if key == "spark.checkpoint.dir" else "")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("/", "file:")) and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set lunette.work.dir or spark.checkpoint.dir to a folder that all executors share; "
                         f"the warehouse {warehouse} is on a local disk")
    return warehouse.rstrip("/") + "/lunette"


def new_run_name() -> str:
    """``run=<UTC time>-<random>``: sorts by time and is never reused."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run={stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{new_run_name()}"
