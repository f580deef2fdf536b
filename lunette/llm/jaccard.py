"""Exact similarity join of texts on word shingles: groups of texts joined by Jaccard links.

Shingles are ordered rare first. Two sets that overlap enough must share a
shingle in their short prefixes, so only texts that share one there are
candidates. Length, position and a parity bitmap of the whole set rule out
most of them; the rest are verified once per pair on the full sets.

Groups of many near copies are not compared pair by pair. First each text is
compared with the most typical text of every prefix shingle it shares (the
one with the fewest rarer shingles); afterwards only pairs of texts from
different components are candidates. No link between components is lost.

All links lie inside the components found this way. They are counted there,
block by block against the full sets, so each text gets its exact number of
links and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunette.llm.components import components
from lunette.llm.scan import Chunk, mixed, text_chunks, text_shingles, words
from lunette.llm.storage import stored
from lunette.llm.tables import Tally

RARITY_BITS = 18
#: 64-bit words of the parity bitmap that candidates carry; the full one grows with the set, up to ``MOST_WORDS``.
PARITY_WORDS = 8
MOST_WORDS = 2048
#: Size of the bitmap that marks the texts whose full sets are needed.
FILTER_BITS = 23
#: Rows of one shingle or component compared in one piece; larger ones are compared block by block.
BLOCK = 4096
#: Shingles of one block of a component, for long texts.
BLOCK_SHINGLES = 1 << 20


def shingle_sets(chunk: Chunk, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    values, bounds = text_shingles(words(chunk), size)
    for first, last in zip(bounds, bounds[1:], strict=False):
        yield np.unique(values[first:last])


def set_id(items: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mixed(mixed(items * np.uint64(3)).sum(keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def parity(items: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of shingles falls on each bit, in a power of two of 64-bit words.

    A bitmap twice as long folds onto a shorter one by exclusive or.
    """
    size = min(max(PARITY_WORDS, 1 << int(len(items) // 32).bit_length()), MOST_WORDS) * 64
    bits = np.bincount((items >> np.uint64(40)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def _rarity(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur: a fixed number of counters over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                tally.add(text_shingles(words(chunk), size)[0] & np.uint64((1 << RARITY_BITS) - 1))
        for keys, n in tally.take(last=True):
            yield pa.record_batch({"bucket": keys.astype(np.int32), "n": n.astype(np.int64)})

    counts = docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(1 << RARITY_BITS, dtype=np.int64)
    rarity[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return rarity


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection of sets of sizes ``a`` and ``b`` whose Jaccard similarity reaches ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


def _described(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``key, n_shingles, set_id``, parities and ``prefix`` of every text; equal sets have equal ids."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, text, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = rarity.value
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sizes, ids, parities, prefixes = [], [], [], []
                for items in shingle_sets(chunk, size):
                    n = len(items)
                    kept = n - -(-percent * n // 100) + 1 if n else 0
                    rank = counts[(items & np.uint64((1 << RARITY_BITS) - 1)).astype(np.int64)]
                    order = np.argsort(rank, kind="stable")
                    sizes.append(n)
                    ids.append(set_id(items))
                    parities.append(parity(items))
                    prefixes.append(items[order[:kept]].view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.record_batch({
                    key: batch.column(0).slice(chunk.first_row, chunk.rows), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(ids, pa.int64()), "parity": pa.array(parities, pa.list_(pa.int64())),
                    "short_parity": pa.array([np.bitwise_xor.reduce(p.reshape(-1, PARITY_WORDS)) for p in parities],
                                             pa.list_(pa.int64())),
                    "prefix": pa.ListArray.from_arrays(ends, np.concatenate(prefixes))})

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        describe, f"`{key}` long, n_shingles long, set_id long, parity array<long>, short_parity array<long>, prefix array<long>")


def _full_sets(docs: DataFrame, key: str, text: str, size: int, wanted: DataFrame) -> DataFrame:
    """``set_id, items``: the whole sets of the texts whose key is in ``wanted.doc``, and perhaps a few more.

    The wanted keys are marked in a bitmap of fixed size that every task
    checks, so texts are neither shuffled nor expanded without need.
    """
    bit = F.pmod(F.xxhash64("doc"), F.lit(1 << FILTER_BITS)) + 1  # bitmap functions count from 1
    marks = wanted.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in marks:
        at = (row["part"] - 1) * 4096
        bits[at:at + 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    marked = docs.sparkSession.sparkContext.broadcast(bits)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((marked.value[bit >> 3] >> (bit & 7)) & 1 == 1))
            for chunk in text_chunks(batch.column(1)):
                sets = list(shingle_sets(chunk, size))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.record_batch({
                    "set_id": pa.array([set_id(s) for s in sets], pa.int64()),
                    "items": pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))})

    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return texts.select((bit - 1).alias("bit"), "text").mapInArrow(expand, "set_id long, items array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, size: int,
              percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs ``a, b`` of set ids whose sets are similar enough, and the full sets read to tell.

    Every shingle that only one of two sets holds flips one bit between their
    parities, so pairs whose parities differ too much are out before the full
    sets are read.
    """
    light = [sets.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"_n{s}"), F.col("parity").alias(f"_p{s}"),
                         F.col("doc").alias(f"_d{s}")) for s in "ab"]
    words = F.least(F.size("_pa"), F.size("_pb"))

    def folded(side: str, i: Column) -> Column:
        # Similar sets differ in size by less than two, so at most one fold is needed.
        return F.get(side, i).bitwiseXOR(F.coalesce(F.get(side, i + words), F.lit(0)))

    apart = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda n, i: n + F.bit_count(
        folded("_pa", i).bitwiseXOR(folded("_pb", i))))
    alike = 100 * F.least("_na", "_nb") >= percent * F.greatest("_na", "_nb")
    need = F.ceil(percent * (F.col("_na") + F.col("_nb")) / F.lit(100 + percent))
    likely = stored(pairs.join(light[0], "a").join(light[1], "b").where(alike).where(
        F.col("_na") + F.col("_nb") - apart >= 2 * need).select("a", "b", "_da", "_db"), "likely_pairs")
    wanted = likely.select(F.explode(F.array("_da", "_db")).alias("doc")).where("doc is not null").distinct()
    full = stored(_full_sets(docs, key, text, size, wanted), "full_sets")
    left, right = (full.select(F.col("set_id").alias(side), F.col("items").alias(f"_{side}")) for side in "ab")
    both = likely.select("a", "b").join(left, "a").join(right, "b").select(
        "a", "b", (F.size("_a") + F.size("_b")).alias("total"), F.size(F.array_intersect("_a", "_b")).alias("shared"))
    alike = both.where((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b").distinct()
    return stored(alike, "links"), full


def _crossing(postings: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a, b`` of different components that share a prefix shingle and pass all filters."""
    blocks = F.ceil(F.col("holders") / BLOCK).cast("int")
    dealt = postings.withColumn("_mine", F.pmod(F.xxhash64("set_id"), blocks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("shingle", F.least("_mine", "_other").alias("low"), F.greatest("_mine", "_other").alias("high"),
                         "_mine", "set_id", "n_shingles", "place", "component", "short_parity")

    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        mine, ids, n, place, component = (table[c].to_numpy() for c in (
            "_mine", "set_id", "n_shingles", "place", "component"))
        same_block = table["low"][0].as_py() == table["high"][0].as_py()
        parities = table["short_parity"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        a, b = [], []
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            need = least_overlap(n[i], n[rest], percent)
            ahead = np.minimum(place[i], place[rest]) + np.minimum(n[i] - place[i], n[rest] - place[rest])
            passed = (component[rest] != component[i]) & (ahead >= need) & (np.minimum(n[i], n[rest]) >= need)
            passed &= same_block | (mine[rest] != mine[i])
            at = np.flatnonzero(passed)
            apart = np.bitwise_count(parities[rest][at] ^ parities[i]).sum(axis=1)
            at = at[n[i] + n[rest][at] - apart >= 2 * need[at]]
            a.append(np.full(len(at), ids[i]))
            b.append(ids[rest][at])
        return np.concatenate(a), np.concatenate(b)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in groups(batches, ("shingle", "low", "high")):
            found = [compare(table) for table in tables if len(table) > 1]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.record_batch({"a": np.minimum(a, b).astype(np.int64), "b": np.maximum(a, b).astype(np.int64)})

    n = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = dealt.repartition(n, "shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
    return grouped.mapInArrow(pair, "a long, b long").distinct()


def groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[list[pa.Table]]:
    """The groups of rows with equal integer ``keys``, as many at a time as a batch ends; rows arrive sorted by them."""
    waiting = None
    for batch in chain(batches, [None]):
        parts = [part for part in (waiting, None if batch is None else pa.Table.from_batches([batch])) if part is not None]
        table = pa.concat_tables(parts) if parts else None
        if table is None or not table.num_rows:
            continue
        values = np.column_stack([table[c].to_numpy() for c in keys])
        first = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
        ends = np.append(first[1:], len(values))
        whole = len(first) if batch is None else len(first) - 1  # the last group may go on in the next batch
        waiting = table.slice(first[-1]) if batch is not None else None
        yield [table.slice(x, y - x) for x, y in zip(first[:whole], ends[:whole], strict=True)]


def _links_inside(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The set ids of a pair of blocks, and how many texts of the other sets each is linked with there."""
    table = table.take(np.argsort(table["n_shingles"].to_numpy(), kind="stable"))
    ids, n, copies, mine = (table[c].to_numpy() for c in ("set_id", "n_shingles", "copies", "_mine"))
    same_block = table["low"][0].as_py() == table["high"][0].as_py()
    codes = np.unique(table["items"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(n)])
    held = np.zeros(len(codes), dtype=np.uint8)
    linked = np.zeros(len(ids), dtype=np.int64)
    ends = np.searchsorted(n, 100 * n // percent, side="right")  # sets beyond are too large to be similar
    for i, end in enumerate(ends):
        if end <= i + 1:
            continue
        own, rest = codes[starts[i]:starts[i + 1]], slice(i + 1, end)
        held[own] = 1
        shared = np.add.reduceat(held[codes[starts[i + 1]:starts[end]]], starts[rest] - starts[i + 1], dtype=np.int64)
        held[own] = 0
        alike = (shared >= least_overlap(n[i], n[rest], percent)) & (same_block | (mine[rest] != mine[i]))
        linked[i] += copies[rest][alike].sum()
        linked[rest] += alike * copies[i]
    return ids, linked


def _link_counts(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``set_id, linked``: with how many texts of other sets each set of ``members`` is linked.

    ``members`` has ``set_id, component, n_shingles, copies``. A component is
    cut into blocks of bounded size, and every two blocks meet in one group.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    large = members.groupBy("component").agg(blocks.alias("_blocks")).where("_blocks > 1")
    of = F.coalesce("_blocks", F.lit(1))
    dealt = members.join(large, "component", "left").withColumn("_mine", F.pmod(F.xxhash64("set_id"), of).cast("int"))
    items = full.join(members.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
    met = dealt.join(items, "set_id").withColumn("_other", F.explode(F.sequence(F.lit(0), of - 1))).select(
        "component", F.least("_mine", "_other").alias("low"), F.greatest("_mine", "_other").alias("high"),
        "_mine", "set_id", "n_shingles", "copies", "items")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in groups(batches, ("component", "low", "high")):
            found = [_links_inside(table, percent) for table in tables if len(table) > 1]
            if found:
                ids, linked = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.record_batch({"set_id": ids, "linked": linked})

    keys = ["component", "low", "high"]
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = met.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(count, "set_id long, linked long")
    return counted.groupBy("set_id").agg(F.sum("linked").alias("linked"))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85,
                  count_links: bool = False) -> DataFrame:
    """``key, n_shingles, component_id`` for every row, and ``n_links`` if asked for.

    Two texts are linked when the Jaccard similarity of their sets of
    ``size``-word shingles reaches ``percent``; the component id is the
    smallest key that links reach. A text with fewer words has one shingle,
    its whole word sequence. Null and empty texts have none and are linked
    with nothing. Rows with the same key are described each; texts that only
    rows with a null key hold are linked with nothing. ``n_links`` is the number
    of other rows with a key whose text is linked with the row's, equal texts
    included.
    """
    rows = stored(_described(docs, key, text, size, percent), "shingle_sets")
    distinct = rows.where("n_shingles > 0").groupBy("set_id")
    light = [F.min(key).alias("doc"), F.count(key).alias("copies"), *[F.first(c).alias(c) for c in ("n_shingles", "parity", "short_parity")]]
    sets = stored(distinct.agg(*light), "distinct_sets")
    shingle = Window.partitionBy("shingle")
    postings = distinct.agg(F.first("n_shingles").cast("int").alias("n_shingles"), F.first("prefix").alias("prefix")).select(
        "set_id", "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    postings = stored(postings.withColumns({
        "holders": F.count(F.lit(1)).over(shingle),
        "typical": F.min(F.struct("place", "set_id", "n_shingles")).over(shingle)}).where("holders > 1"), "postings")

    hub = F.col("typical.set_id")
    sizes = F.least("n_shingles", F.col("typical.n_shingles")) * 100 >= percent * F.greatest(
        "n_shingles", F.col("typical.n_shingles"))
    first = postings.where(sizes & (hub != F.col("set_id"))).select(
        F.least("set_id", hub).alias("a"), F.greatest("set_id", hub).alias("b")).distinct()
    links, full = _verified(first, sets, docs, key, text, size, percent)
    known = components(links)
    labelled = postings.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    mixed_up = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("shingle")
    crossing = _crossing(labelled.join(mixed_up, "shingle").join(sets.select("set_id", "short_parity"), "set_id"), percent)
    more, more_full = _verified(crossing, sets, docs, key, text, size, percent)
    grouped = components(links.union(more)).withColumnRenamed("node", "set_id")
    smallest = sets.select("set_id", "doc").join(grouped, "set_id").groupBy("component").agg(F.min("doc").alias("component_id"))
    found = grouped.join(smallest, "component").select("set_id", "component_id").unionByName(
        sets.join(grouped, "set_id", "left_anti").select("set_id", F.col("doc").alias("component_id")))
    described = [key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id")]
    if count_links:
        members = grouped.join(sets.select("set_id", "n_shingles", "copies"), "set_id")
        counts = stored(_link_counts(members, full.union(more_full), percent), "link_counts")
        found = found.join(sets.select("set_id", "copies"), "set_id").join(counts, "set_id", "left")
        others = F.col("copies") - F.col(key).isNotNull().cast("long") + F.coalesce("linked", F.lit(0))
        described.append(F.when(F.col("n_shingles") > 0, others).otherwise(0).alias("n_links"))
    return rows.join(found, "set_id", "left").select(*described)
