"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``,
works on every document that its predecessor kept and returns a DataFrame; all
but the last return documents with the columns they were given. ``run`` writes
each result as Parquet to the shared work folder before the next stage reads
it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunette.llm import stages
from lunette.llm.storage import stored
from lunette.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
