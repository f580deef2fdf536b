"""Groups of related images: components, splits by group and the stored training set."""

import os
import random
import tempfile
from collections import Counter, defaultdict

from lunette.operators import groups
from lunette.plans import vision


def smallest_reachable(ids, links):
    group = {i: i for pair in links for i in pair} | {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: group[i] for i in ids}


def test_components_match_plain_walk(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7), (7, 7)]
    ids = [i for i in range(0, 600, 1) if i % 3]
    found = groups.connected(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["group"] for r in found.collect()} == smallest_reachable(ids, links)
    none = spark.createDataFrame([], "a long, b long")
    assert groups.connected(spark.createDataFrame([(3,)], "id long"), none).collect() == [(3, 3)]


def test_training_set_keeps_copies_together(spark, odd_tables):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/set"
    rows = {r["image_id"]: r for r in vision.leakfree_training_set(spark, odd_tables, target).collect()}
    images = spark.read.parquet(f"{odd_tables}/engraving_images.parquet").select("image_id", "origin_id").collect()
    labelled = {r["image_id"]: r["label"] for r in vision.read_labeled_images(spark, odd_tables).collect()}
    assert {i: r["label"] for i, r in rows.items()} == labelled
    group = smallest_reachable(list(labelled), [tuple(r) for r in images if r["origin_id"] is not None])
    members, splits = defaultdict(list), defaultdict(set)
    for i, name in group.items():
        members[name].append(i)
        splits[name].add(rows[i]["split"])
    assert max(map(len, splits.values())) == 1 < max(map(len, members.values()))
    sizes, largest = Counter(), Counter()
    for name, ids in members.items():
        label = labelled[min(ids)]
        sizes[label, rows[ids[0]]["split"]] += len(ids)
        largest[label] = max(largest[label], len(ids))
    for label in largest:
        n = sum(sizes[label, split] for split in ("train", "val", "test"))
        want = {"train": int(0.7 * n), "val": int(0.15 * n)}
        want["test"] = n - want["train"] - want["val"]
        assert all(abs(sizes[label, split] - count) <= largest[label] for split, count in want.items())
    trained, copies = Counter(), Counter()
    for r in rows.values():
        trained[r["label"]] += r["split"] == "train"
        copies[r["label"]] += r["copies"]
        assert r["split"] == "train" or r["copies"] == 0
    assert all(copies[label] == (max(80 - m, 0) if m else 0) for label, m in trained.items())
    stored = spark.read.parquet(target)
    assert stored.where("content is not null").count() == len(rows) + sum(copies.values())
    folders = [os.path.join(at, name) for at, _, names in os.walk(target) for name in names if name.endswith(".parquet")]
    assert len(folders) == stored.select("split", "label").distinct().count()
