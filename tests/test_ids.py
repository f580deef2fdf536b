"""Dense ids and per-group ranks against a plain sort."""

from pyspark.sql import functions as F

from lunette.functions.hashing import uniform
from lunette.operators.ids import assign_ids, rank_in_groups


def test_ids_follow_order_for_clustered_keys(spark):
    # Keys made up for the test: most rows crowd into a narrow range, a few lie far away.
    keys = [(k, k % 3) for k in range(2000)] + [(10 ** 15 + k, 0) for k in range(5)] + [(-(10 ** 12), 1)]
    df = spark.createDataFrame(keys, "key long, pos int")
    got = assign_ids(df, ["key", "pos"], start=1, buckets=16).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(keys) + 1))
    assert [r.key for r in got] == sorted(k for k, _ in keys)


def test_ids_break_ties_by_second_key(spark):
    df = spark.createDataFrame([(5, 2), (5, 1), (1, 9), (5, 0)], "a long, b long")
    got = [(r.a, r.b) for r in assign_ids(df, ["a", "b"], start=0).orderBy("id").collect()]
    assert got == [(1, 9), (5, 0), (5, 1), (5, 2)]


def test_ids_of_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert assign_ids(df, ["a"]).count() == 0


def test_group_ranks_match_sort(spark):
    # One group holds most rows, as a hot class would.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string").withColumn("u", uniform(1, "t", F.col("id")))
    ranked = rank_in_groups(df, ["grp"], "u", "id", buckets=8).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.grp, []).append(r)
    for grp, members in by_group.items():
        members.sort(key=lambda r: (r.u, r.id))
        assert [r["rank"] for r in members] == list(range(len(members)))
