"""Retrieval metrics and triplet losses, computed as table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retrieval_outcomes(queries: DataFrame, top: DataFrame, ks=(1, 3, 5)) -> DataFrame:
    """Per query: top-1 label and score, and whether its label is among the first k gallery labels.

    ``queries`` has ``query_id, true_label``; ``top`` is a ranked result with
    at least max(ks) ranks. Queries without any gallery row miss every k.
    """
    answer = F.struct("rank", "label", "score")
    # One row per query holds all that is asked of ``top``, so the search behind it runs once.
    answers = top.groupBy("query_id").agg(F.sort_array(F.collect_list(answer)).alias("_top"))
    out = queries.join(answers, "query_id", "left").withColumn(
        "_hit_rank", F.array_min(F.filter("_top", lambda a: a["label"] == F.col("true_label"))["rank"]))
    first = F.get("_top", F.lit(0))
    return out.select("query_id", "true_label", first["label"].alias("predicted_label"), first["score"].alias("score"),
                      *[F.coalesce(F.col("_hit_rank") <= k, F.lit(False)).alias(f"hit_at_{k}") for k in ks])


def top_k_accuracy(outcomes: DataFrame, ks=(1, 3, 5)) -> DataFrame:
    """``(k, queries, hits, accuracy)`` from per-query outcomes."""
    agg = outcomes.agg(F.count(F.lit(1)).alias("queries"),
                       *[F.sum(F.col(f"hit_at_{k}").cast("long")).alias(f"h{k}") for k in ks])
    rows = agg.select("queries", F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits"))
                                                      for k in ks])).alias("r"))
    return rows.select(F.col("r.k").cast("int").alias("k"), F.col("queries").cast("long").alias("queries"),
                       F.coalesce(F.col("r.hits"), F.lit(0)).cast("long").alias("hits"),
                       F.try_divide(F.col("r.hits").cast("double"), F.col("queries")).alias("accuracy"))


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """``(true_label, predicted_label, n)`` over every label pair, zero cells included.

    Queries without a prediction are left out. The label grid is the square of
    the label domain, which is as small as the number of classes.
    """
    predicted = outcomes.where(F.col("predicted_label").isNotNull())
    counts = predicted.groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    domain = predicted.select(F.col("true_label").alias("l")).union(
        predicted.select(F.col("predicted_label").alias("l"))).distinct()
    labels = domain.agg(F.sort_array(F.collect_list("l")).alias("_all"))
    grid = domain.crossJoin(labels).select(F.col("l").alias("true_label"),
                                           F.explode("_all").alias("predicted_label"))
    return grid.join(counts, ["true_label", "predicted_label"], "left").select(
        "true_label", "predicted_label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def _sq_distance(a: str, b: str):
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (
        x.cast("double") - y.cast("double"))), F.lit(0.0), lambda acc, v: acc + v)


def score_triplets(triplets: DataFrame, vectors: DataFrame, margin: float = 0.3, id_col: str = "ref_id") -> DataFrame:
    """Triplets with ``dp``, ``dn`` (squared distances from the anchor) and their margin ``loss``."""
    v = vectors.select(id_col, "embedding")
    t = (triplets.join(v.select(F.col(id_col).alias("anchor_id"), F.col("embedding").alias("_a")), "anchor_id")
         .join(v.select(F.col(id_col).alias("positive_id"), F.col("embedding").alias("_p")), "positive_id")
         .join(v.select(F.col(id_col).alias("negative_id"), F.col("embedding").alias("_n")), "negative_id"))
    t = t.withColumn("dp", _sq_distance("_a", "_p")).withColumn("dn", _sq_distance("_a", "_n"))
    return t.drop("_a", "_p", "_n").withColumn("loss", F.greatest(F.lit(0.0), F.col("dp") - F.col("dn") + margin))


def triplet_loss(scored: DataFrame) -> DataFrame:
    """``(triplets, loss)``: count and mean margin loss."""
    return scored.agg(F.count(F.lit(1)).alias("triplets"), F.avg("loss").alias("loss"))


def mine(scored: DataFrame, mode: str = "semi-hard", margin: float = 0.3, batch_col: str = "batch") -> DataFrame:
    """Keep the triplets a batch trains on.

    ``semi-hard`` keeps dp < dn < dp + margin, or the whole batch when none
    qualifies; ``hard`` and ``all`` keep every triplet.
    """
    if mode in ("hard", "all"):
        return scored
    if mode != "semi-hard":
        raise ValueError(f"unknown mining mode {mode}")
    mask = (F.col("dp") < F.col("dn")) & (F.col("dn") < F.col("dp") + margin)
    flagged = scored.withColumn("_keep", mask).withColumn(
        "_any", F.max(F.col("_keep").cast("int")).over(Window.partitionBy(batch_col)))
    return flagged.where(F.col("_keep") | (F.col("_any") == 0)).drop("_keep", "_any")


def epoch_loss(scored: DataFrame, margin: float = 0.3, batch_col: str = "batch") -> DataFrame:
    """``(batches, loss_all, loss_semi_hard)``: unweighted means of per-batch mean losses."""
    plain = scored.groupBy(batch_col).agg(F.avg("loss").alias("_l"))
    mined = mine(scored, "semi-hard", margin, batch_col).groupBy(batch_col).agg(F.avg("loss").alias("_m"))
    per_batch = plain.join(mined, batch_col, "left")
    return per_batch.agg(F.count(F.lit(1)).alias("batches"), F.avg("_l").alias("loss_all"),
                         F.avg("_m").alias("loss_semi_hard"))
