"""Licence notices in documents, found by a trained paragraph classifier.

A softmax regression over hashed word unigrams and bigrams tells licence
families apart. It learns from the notices below and from ordinary paragraphs
of the corpus, which form the unknown class; the confidence needed is set where
held-out ordinary paragraphs stay below it.

Notices are often wrapped over lines, in comments too, so consecutive lines form
one paragraph, without comment marks; blank lines part paragraphs. Runs of words
as long as a notice, and whole lines, are judged where they hold most of the
word pairs of that notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunette.llm.scan import Chunk, text_chunks, words

#: Short public notices by family; version numbers may vary.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.", "Released under the Apache 2.0 license."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", "Licensed under the GPL v3."),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    "BSD": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    "MPL": ("Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "CC-BY": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."),
}
BUCKETS = 1 << 15
UNKNOWN = "unknown"
TRIMMED = np.zeros(256, dtype=bool)
TRIMMED[np.frombuffer(b".,;:!?()[]{}\"'*#/-", dtype=np.uint8)] = True
#: Words of these bytes alone are comment marks or rules.
MARKS = TRIMMED.copy()
MARKS[np.frombuffer(b"<>%=|+~_\\", dtype=np.uint8)] = True
#: Part of a notice's word pairs that a passage must hold.
SHARE = 0.6


@dataclass
class Terms:
    """Word and word-pair hashes of ``count`` passages; ``passage`` says whose each is."""

    hashes: np.ndarray
    passage: np.ndarray
    count: int


@dataclass
class Passages:
    """The words of a chunk without comment marks, with the line, paragraph and text of each."""

    hashes: np.ndarray
    pairs: np.ndarray
    line: np.ndarray
    paragraph: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def terms(self, first: np.ndarray, last: np.ndarray) -> Terms:
        """Terms of the words ``first`` to ``last``, both included, of each passage."""
        words, pairs = (np.concatenate([np.arange(a, b + more) for a, b in zip(first, last, strict=True)]).astype(np.int64)
                        for more in (1, 0))
        owner = np.arange(len(first))
        return Terms(np.concatenate([self.hashes[words], self.pairs[pairs]]),
                     np.concatenate([np.repeat(owner, last - first + 1), np.repeat(owner, last - first)]), len(first))


def passages(chunk: Chunk) -> Passages:
    """Words by line and paragraph; digits in words do not matter, and words of marks alone are left out."""
    plain = chunk.data.copy()
    plain[(plain >= 48) & (plain <= 57)] = 48
    found = words(Chunk(chunk.first_row, plain, chunk.bounds))
    marks = np.concatenate([[0], np.cumsum(~MARKS[plain])])
    real = marks[found.end] > marks[found.start]
    starts, ends = found.start[real], found.end[real]
    start, end = starts.copy(), ends.copy()
    for _ in range(3):
        end -= (end - start > 1) & TRIMMED[plain[end - 1]]
        start += (end - start > 1) & TRIMMED[plain[start]]
    text = np.repeat(np.arange(chunk.rows), np.diff(found.bounds))[real]
    breaks = np.concatenate([[0], np.cumsum(plain == 10)])[starts]
    other = text[1:] != text[:-1]
    line, paragraph = (np.concatenate([[0], np.cumsum(other | (np.diff(breaks) > n))]) if len(starts) else breaks for n in (0, 1))
    hashes = found.range_hash(start, end)
    return Passages(hashes, hashes[:-1] * np.uint64(3) + hashes[1:], line, paragraph, text, starts, ends)


@dataclass
class LicenceModel:
    """Class weights per term bucket, the least confidence, and the word pairs of each notice."""

    families: list[str]
    weights: np.ndarray
    least: float
    notices: list[tuple[int, np.ndarray]]

    def chances(self, terms: Terms) -> np.ndarray:
        return _softmax(_logits(self.weights, terms))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def _logits(weights: np.ndarray, terms: Terms) -> np.ndarray:
    n = terms.count
    bucket, size = _bucket(terms.hashes), np.maximum(np.bincount(terms.passage, minlength=n), 1)
    sums = [np.bincount(terms.passage, weights=w[bucket], minlength=n) for w in weights]
    return np.column_stack(sums) / np.sqrt(size)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def _passages_of(texts: list[str]) -> Passages:
    return passages(next(text_chunks(pa.array(texts), limit=1 << 40)))


def _terms_of(texts: list[str]) -> Terms:
    """Terms of whole texts, each of one line with words."""
    found = _passages_of(texts)
    first = np.searchsorted(found.text, np.arange(len(texts)))
    return found.terms(first, np.append(first[1:], len(found.text)) - 1)


def train_licences(docs: DataFrame, text: str = "text", ordinary: int = 4000, rounds: int = 150) -> LicenceModel:
    """Fit the classifier; ``ordinary`` corpus paragraphs, the first by hash, form the unknown class.

    Lines that hold most of a notice, or consist mostly of one, are no examples. Every second
    ordinary paragraph is held out to set the least confidence.
    """
    lines = docs.select(F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line")).where("line rlike '[a-z]'")
    sample = [row["line"] for row in lines.orderBy(F.xxhash64("line"), "line").limit(ordinary).collect()]
    families = [*NOTICES, UNKNOWN]
    known = [(families.index(f), notice) for f, notices in NOTICES.items() for notice in notices]
    notices = [(family, np.unique(_passages_of([notice]).pairs)) for family, notice in known]
    model = LicenceModel(families, np.zeros((len(families), BUCKETS)), 0.5, notices)
    sample = [line for line in sample for own in [np.unique(_passages_of([line]).pairs)] if not any(
        len(np.intersect1d(own, pairs, assume_unique=True)) >= SHARE * max(min(len(own), len(pairs)), 1)
        for _, pairs in notices)] or ["an ordinary line of text"]
    texts = [notice for _, notice in known] + sample[::2]
    target = np.array([family for family, _ in known] + [len(NOTICES)] * len(sample[::2]))
    terms = _terms_of(texts)
    weight = 1.0 / np.bincount(target, minlength=len(families))[target] / len(families)
    bucket, scale = _bucket(terms.hashes), 1 / np.sqrt(np.bincount(terms.passage))
    for _ in range(rounds):
        error = model.chances(terms)
        error[np.arange(len(texts)), target] -= 1
        error *= (weight * scale)[:, None]
        for k in range(len(families)):
            slope = np.bincount(bucket, weights=error[terms.passage, k], minlength=BUCKETS)
            model.weights[k] -= 20.0 * (slope + 1e-5 * model.weights[k])
    held_out = model.chances(_terms_of(sample[1::2] or sample))[:, :-1].max(axis=1)
    model.least = float(max(0.5, min(0.95, np.quantile(held_out, 0.999))))
    return model


def _candidates(found: Passages, model: LicenceModel) -> list[tuple[bool, float, int, int, int]]:
    """Passages that hold most of a notice: whether a whole line, minus the share held, family, first and last word."""
    known = np.unique(np.concatenate([pairs for _, pairs in model.notices]))
    likely = np.zeros(BUCKETS, dtype=bool)
    likely[_bucket(known)] = True
    hits = np.flatnonzero(likely[_bucket(found.pairs)] & (found.paragraph[1:] == found.paragraph[:-1]))
    hits = hits[np.isin(found.pairs[hits], known)]
    out = []
    for family, pairs in model.notices:
        at = hits[np.isin(found.pairs[hits], pairs)]
        need, order = SHARE * len(pairs), np.arange(len(at))
        inside = (found.line[at] == found.line[at + 1])
        for whole, places, stop in (
                (False, at, np.searchsorted(at, at + len(pairs))),
                (True, at[inside], np.searchsorted(found.line[at[inside]], found.line[at[inside]], side="right"))):
            for i in np.flatnonzero(stop - order[:len(places)] >= need):
                held = places[i:stop[i]]
                held = held[found.paragraph[held] == found.paragraph[held[0]]]
                share = len(np.unique(found.pairs[held])) / len(pairs)
                if share < SHARE:
                    continue
                first, last = held[0], held[-1] + 1
                if whole:
                    first, last = (np.searchsorted(found.line, found.line[first], side=s) for s in ("left", "right"))
                    last -= 1
                out.append((whole, -share, family, int(first), int(last)))
    return sorted(set(out))


def find_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: ``key, start, end, family, confidence``.

    ``start`` and ``end`` are the byte offsets, in the UTF-8 text, of the lines that state it. Null and empty
    texts hold none; repeated rows are reported each.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = passages(chunk)
                candidates = _candidates(found, model) if len(found.text) > 1 else []
                if not candidates:
                    continue
                family, first, last = (np.array(x) for x in list(zip(*candidates, strict=True))[2:])
                chances = model.chances(found.terms(first, last))
                sure = chances[np.arange(len(family)), family]
                taken, kept = np.zeros(len(found.text), dtype=bool), []
                for i in np.flatnonzero((chances.argmax(axis=1) == family) & (sure >= model.least)):
                    if not taken[first[i]:last[i] + 1].any():
                        taken[first[i]:last[i] + 1] = True
                        kept.append(i)
                kept = np.array(sorted(kept, key=lambda i: first[i]), dtype=np.int64)
                row = found.text[first[kept]]
                begin = found.starts[np.searchsorted(found.line, found.line[first[kept]])]
                end = found.ends[np.searchsorted(found.line, found.line[last[kept]], side="right") - 1]
                yield pa.record_batch({
                    key: batch.column(0).take(pa.array(chunk.first_row + row)),
                    "start": begin - chunk.bounds[row], "end": end - chunk.bounds[row],
                    "family": pa.array([model.families[k] for k in family[kept]], pa.string()),
                    "confidence": sure[kept]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        find, f"`{key}` {kind}, start long, end long, family string, confidence double")
