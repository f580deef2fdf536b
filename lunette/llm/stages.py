"""Stages that turn raw documents into training sequences.

All take ``(spark, docs, root)``: documents with at least ``doc_id`` and
``text``, and the folder of the tables that go with them. Documents with a null
id are never dropped for what another document holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.llm import jaccard, leaks, packing, personal, queries
from lunette.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose toxicity score stays under the threshold."""
    kept = docs.select(F.struct("*").alias("_doc"), "text")
    return queries.learned_toxicity(spark, root).score(kept).where(F.col("score") < queries.TOXIC_FROM).select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share at least 80 % of their five-word shingles, directly or
    over other documents. A row that repeats another one's id and text goes too.
    """
    groups = jaccard.similar_texts(docs, size=5, percent=80)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark question."""
    found = leaks.find_leaks(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars``, where present, follows the new text."""
    found = personal.with_spans(docs.select(F.struct("*").alias("_doc"), "text"), keep_text=True)
    masked = found.select("_doc.*", personal.redact(F.col("text"), F.col("spans")).alias("_masked")).withColumn(
        "text", F.col("_masked"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("_masked").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return packing.pack_texts(docs, "doc_id", queries.word_tokenizer(), queries.END_ID)
