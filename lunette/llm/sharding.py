"""Shards of nearly equal size through a fixed number of virtual slots.

Each record hashes into one of thousands of slots. Bytes are summed per slot
and a versioned map places the slots on shards, the largest first on the
lightest shard. Rebalancing edits the map: only the slots that have to move
change their shard, and records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys share the slot of the null hash."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """``virtual_slot, bytes, records`` of records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def _place(waiting: Column, loads: Column) -> Column:
    """Greedy placement: each waiting slot, largest first, goes to the lightest shard so far."""
    largest_first = F.reverse(F.array_sort(waiting))
    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def step(state: Column, slot: Column) -> Column:
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["placed"], F.array(F.struct(
            slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard")))).alias("placed"))

    return F.aggregate(largest_first, start, step, lambda state: state["placed"])


def _slots_in_one_row(sizes: DataFrame, *more: str) -> Column:
    return F.collect_list(F.struct("bytes", "virtual_slot", *more))


def plan_slots(sizes: DataFrame, shards: int, version: int = 1) -> DataFrame:
    """A first slot-to-shard map: ``version, virtual_slot, shard``.

    The map has one row per slot in use, so the single row that holds all of
    them while placing is bounded by the number of slots, not by the data.
    """
    loads = F.array_repeat(F.lit(0).cast("long"), shards)
    placed = sizes.agg(_slots_in_one_row(sizes).alias("slots")).select(
        F.explode(_place(F.col("slots"), loads)).alias("at"))
    return placed.select(F.lit(version).alias("version"), "at.virtual_slot", "at.shard")


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int, slack: float = 0.02) -> DataFrame:
    """The next version of ``slot_map`` for current sizes and a possibly different shard count.

    A shard keeps its slots, largest first, while they fit the mean load plus
    ``slack``; the rest, the slots of shards that no longer exist and slots
    new to the map are placed on the lightest shards.
    """
    known = sizes.join(slot_map.select("virtual_slot", "shard"), "virtual_slot", "left")
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    total = known.agg(F.sum("bytes").alias("total"), F.max(F.lit(1)).alias("_one"))
    judged = known.crossJoin(F.broadcast(total)).withColumn(
        "stays", F.coalesce(F.col("shard") < shards, F.lit(False))
        & (F.sum("bytes").over(filled) <= F.col("total") / shards * (1 + slack)))
    row = judged.agg(F.collect_list(F.struct("bytes", "virtual_slot", "shard", "stays")).alias("all"),
                     F.max(F.lit(1)).alias("_one"))
    stay, move = F.filter("all", lambda s: s["stays"]), F.filter("all", lambda s: ~s["stays"])
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.aggregate(
        stay, F.lit(0).cast("long"), lambda load, s: load + F.when(s["shard"] == i, s["bytes"]).otherwise(0)))
    kept = F.transform(stay, lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard")))
    moved = _place(F.transform(move, lambda s: F.struct(s["bytes"].alias("bytes"),
                                                        s["virtual_slot"].alias("virtual_slot"))), loads)
    version = slot_map.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    return row.select(F.explode(F.concat(kept, moved)).alias("at")).crossJoin(F.broadcast(version)).select(
        "version", "at.virtual_slot", "at.shard")


def place_records(records: DataFrame, slot_map: DataFrame, sizes: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``, the record's gap-free place from 0 inside its shard.

    Records are numbered inside their virtual slot and shifted by the records
    of the shard's earlier slots, so no task holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order_by))
    # One row per slot: bounded by the slot count.
    return records.withColumn("_inside", inside).join(F.broadcast(starts), "virtual_slot").withColumn(
        "position", (F.col("_start") + F.col("_inside") - 1).cast("long")).drop("_start", "_inside")
