"""Jobs that apply the text preparation operators to the stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.llm import (codebooks, edits, jaccard, lcp, leaks, licences, negatives, packing, pages, personal, ppm, sharding,
                         toxicity, urls)
from lunette.llm.storage import stored
from lunette.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
END_ID = 2
TOXIC_FROM = 0.3


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by the classifier of the labelled sites."""
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    model = urls.train_url_filter(urls.labelled_sites(spark))
    return urls.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, root, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.slot_of(F.col("doc_id")).alias("virtual_slot"))
    records = stored(records, "shard_records")
    sizes = sharding.slot_sizes(records)
    slot_map = stored(sharding.plan_slots(sizes, shards), "slot_map")
    placed = sharding.place_records(records, slot_map, sizes, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def pack_documents(spark: SparkSession, root: str, limits: packing.Limits = packing.Limits()) -> DataFrame:
    """Pack every document's token ids into training sequences."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return packing.pack_texts(docs, "doc_id", word_tokenizer(), END_ID, limits)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document; nine tenths of them, by hash of the id, are the training texts."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn("held_out", held_out)
    counts = stored(ppm.count_training(docs.where(~F.col("held_out"))), "text_counts")
    return ppm.score_texts(docs, counts)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and its successor, with their likeness."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return edits.fingerprint_edits(docs).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        lcp.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        lcp.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def learned_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The model of the labelled documents outside the held-out quarter."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~_toxicity_held_out())
    return toxicity.train_toxicity(read_table(spark, root, "documents", ["doc_id", "text"]), labels)


def _toxicity_held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by hash of the id, is never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return learned_toxicity(spark, root).score(docs).select(
        "doc_id", _toxicity_held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its family and place."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return licences.find_licences(docs, licences.train_licences(docs))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark questions, also re-parameterised ones."""
    return leaks.find_leaks(read_table(spark, root, "documents", ["doc_id", "text"]),
                            read_table(spark, root, "benchmark", ["item_id", "text"]))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = personal.with_spans(read_table(spark, root, "documents", ["doc_id", "text"]).withColumn("text", text))
    kinds = F.transform("exact", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.span_text(F.col("exact")), 256).alias("base_sha256"),
                        personal.span_text(F.col("spans")).alias("spans"))


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85, and count their links."""
    return jaccard.similar_texts(read_table(spark, root, "documents", ["doc_id", "text"]), count_links=True)


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Replace every embedding by 16 entries of learned codebooks, with the error per vector and per label."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"])
    fitted = codebooks.learn_codebooks(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, fitted.books.ravel())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    coded = fitted.encode().select("row.vec_id", "row.label", code.alias("code"), "error")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mine_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh label is shifted, so some positives are far off."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"]).where(codebooks.finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_hard_negatives(vectors.select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("int")).alias("cells"),
        (F.col("vec_id") % 50 == 0).alias("is_anchor")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    found = pages.extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]), "html")
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
