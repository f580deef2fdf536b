"""Operators that learn from or compare whole tables, and the stages of the corpus pipeline, on made-up rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lunette.llm import leaks, sharding, stages, toxicity, urls
from tests.llm.conftest import prose

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
QUESTION = "A train leaves the old town at 9 with 120 people and stops after 30 km near the river"


def test_longest_url_rule_wins(spark):
    cases = {"http://example.com/en/1": "example.com/en/", "http://WWW.example.com/en/1": "www.example.com/en/",
             "http://a.www.example.com/en/": "www.example.com/en/", "http://example.com/enx": "com/", "http://notcom/en/": None,
             "x://u.com": None, "u.com/en/": None, "": None, None: None}
    pages = spark.createDataFrame(list(cases.items()), "url string, rule string").withColumnRenamed("rule", "wanted")
    judged = urls.judge_urls(pages, RULES, None)
    assert judged.where(~F.col("rule").eqNullSafe(F.col("wanted"))).count() == 0
    assert judged.where("rule is null and verdict != 'allow'").count() == 0


def test_url_classifier_on_unseen_names(spark):
    model = urls.train_url_filter(urls.labelled_sites(spark))
    pages = spark.createDataFrame([("http://casino-royal-bets.org/de/1", "block"), ("http://city-museum.org/de/1", "allow")],
                                  "url string, wanted string")
    assert urls.judge_urls(pages, {}, model).where("verdict != wanted").count() == 0


def test_questions_are_found_with_other_values(spark):
    changed = QUESTION.replace("120", "75").replace("30 km", "45 miles")
    mixed = f"{QUESTION[:50]} {prose(3, 30)}"
    rows = [(1, f"{prose(1, 50)}. {QUESTION}. {prose(2, 50)}", "x"), (2, f"{prose(4, 20)}. {changed}", "x"), (3, mixed, "x"),
            (4, None, "x"), (5, "", "x"), (6, prose(5, 5000), "x"), (None, prose(6, 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["changed"] for row in leaks.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 7), (2, 7)}
    assert found[1, 7] == 0 < found[2, 7]
    assert leaks.find_leaks(docs, benchmark.where("false")).count() == 0


def test_questions_are_found_with_other_names(spark):
    asked = {1: "On market day 3 friends share some apples. Anna gives away half of them",
             2: "The bus from Paris to the coast takes 4 hours and stops twice on its way", 3: "Name the largest planet", 4: "1789",
             5: "Two trains meet. Find the place where they pass each other on the long line",
             6: "Anna buys 5 pears and then Anna eats 2 of them on the way back home"}
    told = {1: asked[1].replace("Anna", "Ben"), 2: asked[2].replace("Paris", "New York"), 3: asked[3], 4: "in 1789 it began",
            5: asked[5].lower(), 6: "in 1790 it ended. Name the planet",
            7: f"Uncle {asked[6]}"}
    docs = spark.createDataFrame([(k, f"{prose(k, 30)}. {text}. {prose(-k, 30)}") for k, text in told.items()], "doc_id long, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(row["doc_id"], row["item_id"], row["changed"]) for row in found} == {(1, 1, 1), (2, 2, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (7, 6, 0)}


def test_slots_balance_and_move_little(spark):
    records = spark.range(20_000).select("id", (F.col("id") % 97 + 1).alias("size"), sharding.slot_of(F.col("id")).alias("virtual_slot"))
    sizes = sharding.slot_sizes(records).cache()
    first = sharding.plan_slots(sizes, 8).cache()
    placed = sharding.place_records(records, first, sizes, ["id"]).cache()
    loads = [row["bytes"] for row in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * max(loads)
    ends = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("position").alias("distinct"), F.max("position").alias("last"))
    assert ends.where("n != distinct or last != n - 1").count() == 0
    second = sharding.rebalance(first, sizes, 9).cache()
    both = first.select("virtual_slot", "shard").join(second.select("virtual_slot", F.col("shard").alias("after"), "version"), "virtual_slot")
    assert both.count() == first.count() and both.where("version != 2").count() == 0
    moved = both.where("shard != after").join(sizes, "virtual_slot").agg(F.sum("bytes")).first()[0]
    assert moved < 0.15 * sum(loads)  # the new shard's ninth, and little more


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled texts; toxic ones hold one of two invented insults."""
    rows = [(i, f"{prose(i, 30)} {'you are a grobnik' if i % 8 == 0 else 'you snarfle' if i % 8 == 4 else 'you see'} {prose(-i, 30)}",
             int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_unseen_texts(spark, insults):
    model = toxicity.train_toxicity(insults.drop("toxic"), insults.where("doc_id < 400").select("doc_id", "toxic"))
    judged = model.score(insults.where("doc_id >= 400"))
    assert judged.where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() == 0
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "word", "x")], "doc_id long, text string, score_note string")
    assert model.score(odd).where("score between 0 and 1").count() == 3


def test_toxicity_without_both_labels(insults):
    model = toxicity.train_toxicity(insults, insults.where("toxic = 0"))
    assert model.score(insults).where("score = 0").count() == 600


def test_stages_keep_columns_and_clean_documents(spark, docs, texts, tmp_path):
    spark.createDataFrame([(7, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    more = spark.createDataFrame([(500, f"{prose(41, 30)} {QUESTION}", "x"), (501, "write to a@b.example", "x")], docs.schema)
    kept = stages.drop_near_copies(spark, docs.unionByName(more), str(tmp_path))
    assert kept.columns == docs.columns
    ids = Counter(row["doc_id"] for row in kept.select("doc_id").collect())
    assert max(n for key, n in ids.items() if key is not None) == 1
    assert set(range(12)) <= ids.keys() and not {12, 13, 15, 16} & ids.keys()
    clean = stages.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert {row["doc_id"] for row in kept.select("doc_id").exceptAll(clean.select("doc_id")).collect()} == {500}
    masked = stages.mask_personal_data(spark, clean, str(tmp_path))
    assert masked.columns == docs.columns and masked.count() == clean.count()
    assert masked.where("doc_id = 501").first()["text"] == "write to [EMAIL]"


def test_pipeline_packs_whole_documents(spark):
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("held"), F.max("doc_tokens").alias("all"))
    assert whole.where("doc_id is not null and held != all").count() == 0
    assert whole.count() > 100
