"""Laws of the seeded per-class sampling jobs, on the whole image and vector tables."""

import math

import pytest
from pyspark.sql import functions as F

from lunette.operators import sampling
from lunette.plans import vision


def test_split_sizes_and_coverage(spark, tables):
    labelled = vision.read_labeled_images(spark, tables)
    split = vision.stratified_split(spark, tables)
    assert split.count() == labelled.count()
    assert split.select("image_id").distinct().count() == labelled.count()
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    per = {}
    for r in split.groupBy("label", "split").count().collect():
        per.setdefault(r.label, {})[r.split] = r["count"]
    for label, n in sizes.items():
        train, val = math.floor(n * 0.7), math.floor(n * 0.15)
        got = per[label]
        assert got.get("train", 0) == train and got.get("val", 0) == val and got.get("test", 0) == n - train - val


@pytest.mark.parametrize("n,sizes", [(80, (56, 12, 12)), (90, (62, 13, 15)), (3, (2, 0, 1)), (1, (0, 0, 1))])
def test_split_examples(spark, n, sizes):
    df = spark.createDataFrame([(i, "c") for i in range(n)], "image_id long, label string")
    counts = {r.split: r["count"] for r in sampling.stratified_split(df).groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("val", 0), counts.get("test", 0)) == sizes


def test_split_is_repeatable_and_independent_of_partitioning(spark, tables):
    a = vision.stratified_split(spark, tables)
    labelled = vision.read_labeled_images(spark, tables).repartition(7)
    b = sampling.stratified_split(labelled)
    assert sorted(a.collect()) == sorted(b.collect())


def test_oversample_law(spark, tables):
    out = vision.oversample_classes(spark, tables)
    labelled = vision.read_labeled_images(spark, tables).where(F.col("source") == "gravures")
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    rows = {r.label: (r.total, r.originals) for r in out.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"), F.sum((~F.col("is_copy")).cast("int")).alias("originals")).collect()}
    for label, n in sizes.items():
        assert rows[label] == (max(n, 80), n)
    copies = out.where("is_copy")
    assert copies.where(~F.col("file_name").rlike(r"_dup_[0-9]+\.png$")).count() == 0
    assert copies.join(labelled.select("image_id", F.col("label").alias("src_label")), "image_id").where(
        F.col("label") != F.col("src_label")).count() == 0


def test_oversample_small_classes(spark):
    rows = [(i, "a", f"a_{i}.png") for i in range(3)] + [(100 + i, "b", f"b_{i}.jpg") for i in range(95)]
    out = sampling.oversample(spark.createDataFrame(rows, "image_id long, label string, file_name string"))
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {"a": 80, "b": 95}
    names = {r.file_name for r in out.where("is_copy").collect()}
    assert {n.split("_dup_")[1] for n in names} == {f"{i}.png" for i in range(77)}


def test_cap_law(spark, tables):
    labelled = vision.read_labeled_images(spark, tables)
    kept = vision.cap_per_class(spark, tables)
    sizes = {(r.source, r.label): r["count"] for r in labelled.groupBy("source", "label").count().collect()}
    got = {(r.source, r.label): r["count"] for r in kept.groupBy("source", "label").count().collect()}
    assert got == {k: min(v, 10) for k, v in sizes.items()}
    assert kept.select("image_id").distinct().count() == kept.count()


def test_triplet_laws(spark, tables):
    t = vision.sample_triplets(spark, tables)
    rows = spark.read.parquet(f"{tables}/engraving_vectors.parquet").where(
        (F.col("split") == "train") & (F.col("model") == "triplet-b0-v3")).select("ref_id", "label")
    labels = {r.ref_id: r.label for r in rows.collect()}
    sizes = {}
    for label in labels.values():
        sizes[label] = sizes.get(label, 0) + 1
    out = t.collect()
    assert len(out) == sum(n for n in sizes.values() if n >= 2)
    for r in out:
        assert labels[r.positive_id] == labels[r.anchor_id] == r.label
        assert r.positive_id != r.anchor_id
        assert labels[r.negative_id] != r.label and sizes[labels[r.negative_id]] >= 2
