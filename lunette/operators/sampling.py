"""Training-set sampling per class: split, oversample, cap and triplets.

Every draw is a seeded hash of the row (``lunette.functions.hashing``), so a
rerun or a retried task picks the same rows. Ranks inside a class come from
``rank_in_groups``, which spreads a large class over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.functions.hashing import draw, uniform
from lunette.functions.paths import file_stem
from lunette.operators.ids import rank_in_groups


def _ranked(df: DataFrame, group_cols: list[str], seed: int, salt: str, id_col: str) -> DataFrame:
    keyed = df.withColumn("_u", uniform(seed, salt, F.col(id_col)))
    return rank_in_groups(keyed, group_cols, "_u", id_col, "_rank").drop("_u")


def stratified_split(labelled: DataFrame, ratios=(0.7, 0.15, 0.15), seed: int = 42, id_col: str = "image_id",
                     label_col: str = "label") -> DataFrame:
    """``(image_id, label, split)``: per class, floor(0.7 n) train, floor(0.15 n) val, the rest test.

    Sizes are computed in double arithmetic; which rows go where is a uniform
    seeded draw.
    """
    if abs(sum(ratios) - 1.0) > 1e-9:
        raise ValueError("split ratios must total 1")
    sizes = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _ranked(labelled, [label_col], seed, "split", id_col).join(sizes, label_col)
    n = F.col("_n").cast("double")
    n_train = F.floor(n * F.lit(float(ratios[0])))
    n_val = F.floor(n * F.lit(float(ratios[1])))
    split = (F.when(F.col("_rank") < n_train, F.lit("train"))
             .when(F.col("_rank") < n_train + n_val, F.lit("val")).otherwise(F.lit("test")))
    return ranked.select(id_col, label_col, split.alias("split"))


def oversample(labelled: DataFrame, min_count: int = 80, seed: int = 42) -> DataFrame:
    """Every image once, plus named copies filling each class below ``min_count``.

    Copy i of a class draws one of the class's images uniformly with
    replacement and is named ``<stem>_dup_<i>.png``. Larger classes are untouched.
    """
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    originals = labelled.select("label", "image_id", "file_name", F.lit(False).alias("is_copy"))
    short = sizes.where(F.col("_n") < min_count).select(
        "label", "_n", F.explode(F.sequence(F.lit(0), F.lit(min_count) - F.col("_n") - 1)).alias("_i"))
    picks = short.select("label", "_i", F.pmod(draw(seed, "oversample", F.col("label"), F.col("_i")), F.col("_n"))
                         .alias("_rank"))
    ranked = _ranked(labelled, ["label"], seed, "order", "image_id")
    copies = picks.join(ranked, ["label", "_rank"]).select(
        "label", "image_id", F.concat(file_stem(F.col("file_name")), F.lit("_dup_"), F.col("_i").cast("string"),
                                      F.lit(".png")).alias("file_name"), F.lit(True).alias("is_copy"))
    return originals.unionByName(copies)


def draw_per_group(df: DataFrame, group_cols: list[str], n: int, seed: int = 42, id_col: str = "image_id") -> DataFrame:
    """At most ``n`` whole rows per group, chosen uniformly without replacement."""
    return _ranked(df, group_cols, seed, "cap", id_col).where(F.col("_rank") < n).drop("_rank")


def cap_per_class(labelled: DataFrame, n: int = 10, seed: int = 42, group_cols=("source", "label")) -> DataFrame:
    """At most ``n`` images per group, chosen uniformly without replacement."""
    return draw_per_group(labelled, list(group_cols), n, seed).select("image_id", *group_cols)


def sample_triplets(rows: DataFrame, seed: int = 42, epoch: int = 0, id_col: str = "ref_id") -> DataFrame:
    """One ``(anchor, positive, negative)`` per row of a class with at least two rows.

    Positive: another row of the anchor's class, uniform. Negative: a uniform
    row of a uniformly drawn other eligible class. All picks are equi-joins on
    (class, rank); there is no pairing of rows inside a class.
    """
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    # One row per eligible class: numbering classes needs only that small table.
    classes = sizes.select("label", "_n", (F.row_number().over(Window.orderBy("label")) - 1).alias("_c"))
    n_classes = classes.agg(F.count(F.lit(1)).alias("k")).withColumn("_one", F.lit(1))
    ranked = _ranked(rows.join(classes.select("label"), "label", "left_semi"), ["label"], seed, f"rank{epoch}", id_col)
    anchors = ranked.join(classes, "label").withColumn("_one", F.lit(1)).join(n_classes, "_one").drop("_one")
    anchors = anchors.where(F.col("k") >= 2)
    ep = F.lit(epoch)
    pos_rank = F.pmod(F.col("_rank") + 1 + F.pmod(draw(seed, "positive", ep, F.col(id_col)), F.col("_n") - 1),
                      F.col("_n"))
    neg_class = F.pmod(F.col("_c") + 1 + F.pmod(draw(seed, "negative-class", ep, F.col(id_col)), F.col("k") - 1),
                       F.col("k"))
    picks = anchors.select(F.col(id_col).alias("anchor_id"), "label", pos_rank.alias("_pos_rank"),
                           neg_class.alias("_neg_c"), draw(seed, "negative-row", ep, F.col(id_col)).alias("_neg_draw"))
    positives = ranked.select(F.col("label"), F.col("_rank").alias("_pos_rank"), F.col(id_col).alias("positive_id"))
    with_pos = picks.join(positives, ["label", "_pos_rank"])
    neg_classes = classes.select(F.col("_c").alias("_neg_c"), F.col("label").alias("_neg_label"),
                                 F.col("_n").alias("_neg_n"))
    with_neg_class = with_pos.join(neg_classes, "_neg_c").withColumn("_neg_rank",
                                                                     F.pmod(F.col("_neg_draw"), F.col("_neg_n")))
    negatives = ranked.select(F.col("label").alias("_neg_label"), F.col("_rank").alias("_neg_rank"),
                              F.col(id_col).alias("negative_id"))
    return with_neg_class.join(negatives, ["_neg_label", "_neg_rank"]).select(
        "anchor_id", "positive_id", "negative_id", "label")
