"""Stored search galleries against counts made in plain Python."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from lunette.operators import vectors
from lunette.plans import vision


def test_galleries_hold_their_vectors(spark, odd_tables):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/galleries"
    report = {tuple(r)[:3]: r["vectors"] for r in vision.publish_search_galleries(spark, odd_tables, target).collect()}
    paths = {r["image_id"]: r["path"] for r in spark.read.parquet(f"{odd_tables}/engraving_images.parquet").collect()}
    rows = {r["ref_id"]: r for r in spark.read.parquet(f"{odd_tables}/engraving_vectors.parquet").collect()}
    want, folders = Counter(), Counter()
    for r in rows.values():
        path = paths.get(r["image_id"])
        want["all", r["model"], r["label"]] += r["split"] == "train"
        want["canonical", r["model"], r["label"]] += path == f"gravures/{r['label']}/{r['label']}.png"
        if path is not None:
            folders[r["model"], r["label"], path.split("/")[0]] += 1
    for (model, label, _), n in folders.items():
        want["capped", model, label] += min(n, 10)
    assert report == {key: n for key, n in want.items() if n}
    stored = vision.read_gallery(spark, target).collect()
    assert len(stored) == sum(report.values())
    assert all(list(r["embedding"]) == list(rows[r["ref_id"]]["embedding"]) and r["model"] == rows[r["ref_id"]]["model"] for r in stored)
    # A stored gallery can be searched as it is: every vector finds one that is as similar as itself.
    gallery = vision.read_gallery(spark, target, "canonical")
    best = vectors.cosine_top_k(gallery.select(F.col("ref_id").alias("query_id"), "model", "embedding"), gallery, 1)
    assert best.where("score < 0.999999 and score != 0").count() == 0 and best.count() == gallery.count()


def test_reference_gallery_is_stored_with_vectors(spark, tables):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/gallery"
    rows = vision.build_reference_gallery(spark, tables, target)
    stored = spark.read.parquet(target)
    assert rows.columns == ["ref_id", "label", "model"] and stored.where("size(embedding) = 256").count() == rows.count() > 0
    missing = {r["label"] for r in vision.classes_without_reference(spark, tables).collect()}
    assert missing.isdisjoint({r["label"] for r in rows.collect()})
