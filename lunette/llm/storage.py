"""Results that several branches or tasks read: tables in the shared work folder, models in broadcasts."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lunette.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared work root and read it back.

    This cuts the lineage at files that every executor can read, so losing an
    executor repeats only the tasks that ran on it.
    """
    path = new_run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Parcel:
    """Carries an object into a broadcast together with its classes, which executors need not have installed."""

    def __init__(self, content: Any):
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)
