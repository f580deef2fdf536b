"""Toxicity scores: boosted trees over a few dense features of a text, calibrated.

The lexicon is learned: word starts that labelled toxic texts use and others do
not, so inflected forms of one stem count together in any language. Features
are the densities of lexicon words, how often they stand near a second-person
word, and the rates of capitals, punctuation and obfuscated words. Gradient
boosted trees score them, and isotonic regression turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunette.llm.scan import Chunk, hash_text, text_chunks, words
from lunette.llm.storage import stored
from lunette.llm.tables import Lookup, counted

#: Lengths in bytes of the word starts that may enter the lexicon; 0 stands for the whole word.
STEMS = (0, 4, 5, 6)
LEXICON_WORDS = 2048
NEAR = 4
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "vosotros")
FEATURES = ("lexicon_words", "lexicon_density", "strong_words", "strong_density", "near_second_person",
            "second_person_density", "capitals", "punctuation", "exclamations", "obfuscated", "log_words")


def _stems(found, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with a start of ``size`` bytes, and the hashes of those starts, distinct for each size."""
    if not size:
        return np.arange(len(found.start)), found.hash
    long = np.flatnonzero(found.end - found.start >= size)
    return long, found.range_hash(found.start[long], found.start[long] + size) ^ np.uint64(size)


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic",
                  size: int = LEXICON_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word starts that mark toxic texts, ascending, and the log-odds of each.

    Counts the texts of either label that hold each start. The strongest
    ``size`` starts used by at least three toxic texts and ten times
    as often by toxic texts as by others are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(0)):
                found = words(chunk)
                owner = np.repeat(np.arange(chunk.rows), np.diff(found.bounds))
                for length in STEMS:
                    at, hashes = _stems(found, length)
                    order = np.lexsort((hashes, owner[at]))
                    hashes, owners = hashes[order], owner[at][order]
                    new = np.ones(len(hashes), dtype=bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                    toxic = labels[chunk.first_row + owners[new]]
                    keys, n = counted(hashes[new], np.ones(int(new.sum()), dtype=np.int64))
                    marked = counted(hashes[new], toxic.astype(np.int64))[1]
                    yield pa.record_batch({"stem": keys.view(np.int64), "n": n, "toxic": marked})

    totals = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    counts = labelled.select(text, F.col(label).cast("long")).mapInArrow(count, "stem long, n long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1.0)) - F.log(
        (F.col("n") - F.col("toxic") + 0.5) / (totals[0] - totals[1] + 1.0))
    best = counts.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(
        F.col("toxic") >= 3).withColumn("odds", odds).where(F.col("odds") >= float(np.log(10)))
    kept = best.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "stem").limit(size).toPandas()
    kept = kept.sort_values("stem", key=lambda s: s.to_numpy().view(np.uint64))
    return kept["stem"].to_numpy(np.int64).view(np.uint64), kept["odds"].to_numpy(float)


def text_features(chunk: Chunk, lexicon: Lookup, odds: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; rates of an empty text are 0."""
    found, data = words(chunk), chunk.data
    weight = np.zeros(len(found.start))
    for size in STEMS:
        at, hashes = _stems(found, size)
        place = lexicon.find(hashes)
        hit = place >= 0
        np.maximum.at(weight, at[hit], odds[place[hit]])
    you = np.isin(found.hash, second)
    owner = np.repeat(np.arange(chunk.rows), np.diff(found.bounds))
    near = np.zeros(len(weight), dtype=bool)
    for gap in range(1, NEAR + 1):
        same = owner[gap:] == owner[:-gap]
        near[gap:] |= you[:-gap] & same
        near[:-gap] |= you[gap:] & same
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    mark = (data > 32) & ~letter & ~((data >= 48) & (data <= 57))
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = ~letter[1:-1] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45) & letter[:-2] & letter[2:]

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(flags, dtype=float)])[bounds])

    n = np.diff(found.bounds)
    size, tokens = np.maximum(np.diff(chunk.bounds), 1), np.maximum(n, 1)
    hits, strong = per_text(weight > 0, found.bounds), per_text(weight > 4, found.bounds)
    return np.column_stack([
        hits, hits / tokens, strong, strong / tokens, per_text((weight > 0) & near, found.bounds),
        per_text(you, found.bounds) / tokens, per_text((data >= 65) & (data <= 90), chunk.bounds) / size,
        per_text(mark, chunk.bounds) / size, per_text(data == 33, chunk.bounds) / size,
        per_text(inner, chunk.bounds) / tokens, np.log1p(n)])


@dataclass
class ToxicityModel:
    """``trees`` and ``calibration`` are None where the labels did not hold both classes; the score is then ``prior``."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float = 0.0

    def features(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without the text, with the array column ``_dense``."""
        keys, odds = self.lexicon
        second = np.array([hash_text(word) for word in SECOND_PERSON], dtype=np.uint64)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lookup(keys)
            for batch in batches:
                for chunk in text_chunks(batch.column(0)):
                    dense = text_features(chunk, lexicon, odds, second)
                    part = batch.slice(chunk.first_row, chunk.rows)
                    at = np.arange(chunk.rows + 1, dtype=np.int32) * len(FEATURES)
                    yield pa.record_batch({**{c: part.column(c) for c in part.schema.names[1:]},
                                           "_dense": pa.ListArray.from_arrays(at, dense.ravel())})

        rows = docs.select(text, *[c for c in docs.columns if c != text])
        kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
        dense = rows.mapInArrow(add, f"{kept}_dense array<double>")
        return VectorAssembler(inputCols=["_dense_vector"], outputCol="features").transform(
            dense.withColumn("_dense_vector", _vector("_dense"))).drop("_dense_vector", "_dense")

    def score(self, docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
        """Add ``score``, the probability that a text is toxic; empty and null texts get one too.

        The text itself is dropped unless ``keep_text``; a column ``score`` of the input is replaced.
        """
        kept = [c for c in docs.columns if c != "score" and (keep_text or c != text)]
        rows = docs.select(text, F.struct(*kept).alias("_row"))
        if self.trees is None:
            return rows.select("_row.*", F.lit(self.prior).alias("score"))
        margins = self.trees.transform(self.features(rows, text)).select(
            "_row", vector_to_array("rawPrediction")[1].alias("_margin"))
        return self.calibration.transform(margins).select(
            "_row.*", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _vector(column: str):
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.col(column))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_rows: int = 200_000, lexicon_words: int = LEXICON_WORDS) -> ToxicityModel:
    """Fit the model on the ``docs`` that ``labels`` marks 0 or 1.

    Of more than about ``max_rows`` labels, an even share is taken by hash of
    the key, so the broadcast labels and the texts to learn from stay bounded.
    Two fifths of them give the lexicon, two fifths fit the trees and the rest
    calibrates the scores. Labels that are null, or whose key is, are left out;
    repeated rows count as often as they occur. Where too few labels leave a
    part without both classes, all of them take its place.
    """
    marked = labels.select(key, F.col(label).cast("int").alias("_label")).dropna()
    share = min(1.0, max_rows / max(marked.count(), 1))
    taken = marked.where(F.pmod(F.xxhash64(key, F.lit("taken")), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = stored(docs.select(key, text).join(F.broadcast(taken), key).select(
        text, "_label", F.pmod(F.xxhash64(key), F.lit(5)).alias("_part")), "toxicity_training")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0))).first()
    if toxic in (0, total):
        return ToxicityModel((np.zeros(0, np.uint64), np.zeros(0)), None, None, toxic / max(total, 1))

    def part(df: DataFrame, condition: str) -> DataFrame:
        chosen = df.where(condition)
        return chosen if chosen.select("_label").distinct().count() == 2 else df

    model = ToxicityModel(learn_lexicon(part(rows, "_part < 2"), text, "_label", lexicon_words), None, None)
    dense = stored(model.features(rows, text), "toxicity_features")
    trees = GBTClassifier(labelCol="_label", maxDepth=4, maxIter=15, stepSize=0.3, seed=7, predictionCol="").fit(
        part(dense, "_part in (2, 3)"))
    margins = trees.transform(part(dense, "_part = 4")).select(
        F.col("_label").cast("double").alias("label"), vector_to_array("rawPrediction")[1].alias("_margin"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_score").fit(margins)
    return ToxicityModel(model.lexicon, trees, calibration)
