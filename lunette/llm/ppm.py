"""Text likelihood by partial matching over byte contexts.

A trie of byte contexts up to five bytes long holds how often each byte
followed. A byte is coded in its longest known context; if it never followed
there, the code escapes to the context one byte shorter, where the symbols
already ruled out no longer count (symbol exclusion). Each distinct symbol
gives half a count to the escape (method D). Beside it stands a plain word
unigram score of the same text.

Every count of the training texts takes part in the scores. Tasks hold the
values of the most frequent words and grams, at most ``IN_MEMORY`` of each, so
they may be broadcast whatever the corpus. The other words and grams of a text
are joined in Spark: contexts that end in the same three bytes meet in one
task, which builds its part of the trie from all their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.llm.scan import Chunk, text_chunks, words
from lunette.llm.storage import Parcel, stored
from lunette.llm.tables import Lookup, Tally, counted

ORDER = 5
BEFORE, END = 0xFE, 0xFF  # never bytes of UTF-8: the place before a text, and its end
#: Contexts up to this long are few whatever the corpus; longer ones are dealt out by their last bytes.
SHORT = 2
IN_MEMORY = 1 << 20
#: Bytes of text scanned at once: every byte takes some hundred bytes of arrays.
SCAN_BYTES = 1 << 18
#: Distinct words or grams that a task gathers before it passes on their counts.
GATHERED = 1_000_000
WORD, GRAM = 0, 1
END_WORD = np.uint64(0xFFFFFFFFFFFFFFFF)


def scanned(texts: pa.Array) -> Iterator[Chunk]:
    """The texts in runs short enough to be held with all their grams."""
    return text_chunks(texts, SCAN_BYTES)


def grams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and text end with its ``ORDER`` preceding bytes, packed in one integer, and where texts start."""
    sizes = np.diff(chunk.bounds)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER + 1)])
    padded = np.full(starts[-1], BEFORE, dtype=np.uint8)
    padded[np.arange(len(chunk.data)) + np.repeat(starts[:-1] + ORDER - chunk.bounds[:-1], sizes)] = chunk.data
    padded[starts[1:] - 1] = END
    coded = np.zeros(len(padded) - ORDER, dtype=np.uint64)
    for k in range(ORDER + 1):
        coded = (coded << np.uint64(8)) | padded[k:len(padded) - ORDER + k]
    real = np.ones(len(padded), dtype=bool)
    real[(starts[:-1, None] + np.arange(ORDER)).ravel()] = False
    return coded[real[ORDER:]], np.concatenate([[0], np.cumsum(sizes + 1)])


def count_training(docs: DataFrame, text: str = "text") -> DataFrame:
    """``kind, key, n``: how often each word (and text end) and each gram of ``ORDER`` + 1 bytes occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {WORD: Tally(GATHERED), GRAM: Tally(GATHERED)}

        def ready(last: bool = False) -> Iterator[pa.RecordBatch]:
            for kind, tally in tallies.items():
                for keys, n in tally.take(last):
                    yield pa.record_batch({"kind": pa.array(np.full(len(keys), kind, dtype=np.int32)),
                                           "key": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})

        for batch in batches:
            for chunk in scanned(batch.column(0)):
                tallies[WORD].add(np.concatenate([words(chunk).hash, np.full(chunk.rows, END_WORD)]))
                tallies[GRAM].add(grams(chunk)[0])
                yield from ready()
        yield from ready(last=True)

    counts = docs.select(text).mapInArrow(count, "kind int, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Contexts of one length: their symbols, and what an escape costs."""

    symbols: Lookup
    top: np.ndarray
    log_count: np.ndarray
    contexts: Lookup
    escape: np.ndarray
    total_below: np.ndarray
    escape_below: np.ndarray


class Trie:
    """The context trie as one ``Level`` per order; scores are log10 probabilities."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts[k]``: packed context and symbol of order ``k``, ascending, and how often it occurs."""
        self.levels: list[Level] = []
        before = None
        for order, (keys, n) in enumerate(counts):
            context = keys >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else []
            first = np.asarray(first, dtype=np.int64)
            total = np.add.reduceat(n, first) if len(keys) else n
            kinds = np.diff(np.append(first, len(keys)))
            of = np.repeat(np.arange(len(first)), kinds)
            below, escape_below = np.zeros(len(first)), np.zeros(len(first))
            if before is not None and len(keys):
                shorter, (last_n, last_total, last_kinds) = self.levels[-1], before
                mask = np.uint64((1 << (8 * order)) - 1)
                same = last_n[shorter.symbols.find(keys & mask)]
                parent = shorter.contexts.find(context[first] & (mask >> np.uint64(8)))
                left = last_total[parent] - np.add.reduceat(same, first)
                new = last_kinds[parent] - kinds
                below = np.log10(np.maximum(2 * left, 1))
                escape_below = np.where(new > 0, np.log10(np.maximum(new, 1)) - below, 0.0)
            self.levels.append(Level(
                Lookup(keys), np.log10((n - 0.5) / total[of]).astype(np.float32), np.log10(2 * n - 1).astype(np.float32),
                Lookup(context[first]), *(x.astype(np.float32) for x in (np.log10(kinds / (2 * total)), below, escape_below))))
            before = (n, total, kinds)
        self.unseen = -np.log10(max(1, 256 - len(counts[0][0])))

    def score(self, coded: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each packed gram."""
        out = np.zeros(len(coded))
        todo, longer = np.arange(len(coded)), np.full(len(coded), -1)
        for order in range(ORDER, -1, -1):
            if not len(todo):
                return out
            level, mask = self.levels[order], np.uint64((1 << (8 * (order + 1))) - 1)
            key = coded[todo] & mask
            at = level.symbols.find(key)
            fresh, hit = longer < 0, at >= 0
            take = hit & fresh
            out[todo[take]] += level.top[at[take]]
            if not fresh.all():
                above = self.levels[order + 1]
                take = hit & ~fresh
                out[todo[take]] += level.log_count[at[take]] - above.total_below[longer[take]]
                take = ~hit & ~fresh
                out[todo[take]] += above.escape_below[longer[take]]
            todo, key, fresh = todo[~hit], key[~hit], fresh[~hit]
            longer = level.contexts.find(key >> np.uint64(8))
            take = fresh & (longer >= 0)
            out[todo[take]] += level.escape[longer[take]]
        out[todo] += self.unseen
        return out


def least_kept(counts: DataFrame, by: str) -> dict[int, int]:
    """Per value of ``by``, the smallest count such that at most ``IN_MEMORY`` entries reach it.

    Read from a histogram over steps of an eighth of a doubling, a few hundred rows.
    """
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(by, step.alias("step")).agg(F.count(F.lit(1)).alias("entries"), F.min("n").alias("least"))
    least, held = {}, {}
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        held[row[by]] = held.get(row[by], 0) + row["entries"]
        if held[row[by]] <= IN_MEMORY:
            least[row[by]] = row["least"]
    return {of: 1 if entries <= IN_MEMORY else least.get(of, 1 << 62) for of, entries in held.items()}


def _arrays(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [rows.column(c).to_numpy() for c in columns]


def frequent_grams(grams: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams that occur ``least`` times or more, and their log10 probabilities under the whole trie.

    A gram seen in training is coded in its longest context, so the count of that context is all it needs.
    """
    total = F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))
    rows = grams.withColumn("total", total).where(F.col("n") >= least).select(
        "key", F.log10((F.col("n") - 0.5) / F.col("total")).alias("score")).toArrow()
    keys, score = _arrays(rows, "key", "score")
    return keys.view(np.uint64), score


def score_grams(asked: DataFrame, grams: DataFrame) -> DataFrame:
    """``key, score`` of every asked gram (``key``, distinct) under the trie of all counts ``key, n``."""
    short = grams.groupBy(F.col("key").bitwiseAND((1 << (8 * (SHORT + 1))) - 1).alias("key")).agg(F.sum("n").alias("n"))
    keys, n = _arrays(short.toArrow(), "key", "n")
    few = grams.sparkSession.sparkContext.broadcast(
        [counted(keys.view(np.uint64) & np.uint64((1 << (8 * (k + 1))) - 1), n) for k in range(SHORT + 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trie = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))], None
        for batch in batches:
            keys, n = _arrays(pa.Table.from_batches([batch]), "key", "n")
            keys, known = keys.view(np.uint64), n > 0
            held.append((keys[known], n[known]))
            if known.all():
                continue
            if trie is None:  # the counts come first
                keys_held, n_held = (np.concatenate(x) for x in zip(*held, strict=True))
                trie = Trie(few.value + [counted(keys_held & np.uint64((1 << (8 * (k + 1))) - 1), n_held)
                                         for k in range(SHORT + 1, ORDER + 1)])
            yield pa.record_batch({"key": pa.array(keys[~known].view(np.int64)), "score": pa.array(trie.score(keys[~known]))})

    parts = max(int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-grams.count() // IN_MEMORY))
    ending = F.shiftright("key", 8).bitwiseAND((1 << (8 * (SHORT + 1))) - 1)
    both = grams.select("key", "n").unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
    return both.repartition(parts, ending).sortWithinPartitions(F.col("n") == 0).mapInArrow(score, "key long, score double")


def score_texts(docs: DataFrame, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text under the counts of ``count_training`` (stored, as it is read several times).

    Adds to the columns of ``docs`` other than the text: ``n_tokens`` (words
    and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under the smoothed word unigram) and
    ``score`` (under the trie of all counts). Null and empty texts hold the end alone.
    Repeated rows are scored each on its own.
    """
    spark = docs.sparkSession
    tokens, seen = (counts.where(F.col("kind") == kind).select("key", "n") for kind in (WORD, GRAM))
    total, kinds = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = least_kept(counts, "kind")
    keys, n = _arrays(tokens.where(F.col("n") >= least.get(WORD, 1)).toArrow(), "key", "n")
    gram_keys, gram_scores = frequent_grams(seen, least.get(GRAM, 1))
    model = spark.sparkContext.broadcast(Parcel(
        (Lookup(gram_keys), np.append(gram_scores, 0.0), Lookup(keys.view(np.uint64)), np.log10(n + 0.1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_grams, gram_value, common, value = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for chunk in scanned(batch.column(0)):
                found = words(chunk)
                tokens = np.insert(found.hash, found.bounds[1:], END_WORD)
                bounds = found.bounds + np.arange(chunk.rows + 1)
                at = common.find(tokens)
                known = np.concatenate([[0], np.cumsum(at >= 0)])
                worth = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, value[at] if len(value) else 0.0, 0.0))])
                coded, starts = grams(chunk)
                place = common_grams.find(coded)
                other = np.concatenate([[0], np.cumsum(place < 0)])[starts]
                rare = np.concatenate([[0], np.cumsum(at < 0)])[bounds]
                part = batch.slice(chunk.first_row, chunk.rows)
                columns = {c: part.column(c) for c in part.schema.names[1:]}
                yield pa.record_batch({
                    "_row": pa.array(row + np.arange(chunk.rows)), **columns,
                    "n_tokens": pa.array(np.diff(bounds)), "_known": pa.array(np.diff(known[bounds])),
                    "_worth": pa.array(np.diff(worth[bounds])),
                    # Place -1, a gram to be joined, holds zero.
                    "_score": pa.array(np.add.reduceat(gram_value[place], starts[:-1])),
                    "_grams": pa.ListArray.from_arrays(pa.array(other.astype(np.int32)),
                                                       pa.array(coded[place < 0].view(np.int64))),
                    "_rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)),
                                                      pa.array(tokens[at < 0].view(np.int64)))})
                row += chunk.rows

    others = docs.select(text, *[c for c in docs.columns if c != text])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema.fields[1:])
    scored = stored(others.mapInArrow(
        score, f"_row long, {kept}, n_tokens long, _known long, _worth double, _score double, _grams array<long>, "
               "_rare array<long>"),
        "text_scores")
    rest = scored.select("_row", F.explode("_rare").alias("key")).join(tokens, "key", "left")
    rest = rest.groupBy("_row").agg(F.count("n").alias("_more"),
                                    F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_rest"))
    further = scored.select("_row", F.explode("_grams").alias("key"))
    coded = further.join(score_grams(further.select("key").distinct(), seen), "key").groupBy("_row").agg(
        F.sum("score").alias("_later"))
    share = np.log10(total + 0.1 * (kinds + 1))
    return scored.join(rest, "_row", "left").join(coded, "_row", "left").select(
        *others.columns[1:], "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_worth") + F.coalesce("_rest", F.lit(0.0)) - F.col("n_tokens") * float(share)).alias("base_score"),
        (F.col("_score") + F.coalesce("_later", F.lit(0.0))).alias("score"))
