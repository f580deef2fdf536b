"""Vector bin packing of tokenised texts into training sequences.

A sequence has simultaneous limits: tokens, segments and loss-bearing tokens.
Each task packs the texts it reads, a bounded pool at a time. The open
sequence takes the piece whose demand has the largest dot product with the
room left, so pieces rich in the scarcer resource are placed while it lasts.
When nothing whole fits, a piece is cut to fill the sequence. What remains at
the end of a task leaves in sequences whose lengths are powers of two, which
need no padding, as does a sequence that runs out of segments or loss-bearing
tokens first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunette.llm.scan import Words, text_chunks, words, worker_state
from lunette.llm.tables import Lookup

#: Words whose ids a worker keeps, about 60 bytes each.
WORD_CACHE = 2_000_000
END_MARKS = frozenset(".,;:!?")
IS_END_MARK = np.isin(np.arange(256), [ord(mark) for mark in END_MARKS])
#: Latin letters that stay one character under Unicode normalisation.
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
CASED = LETTERS | {letter.upper() for letter in LETTERS - {"ß", "ÿ"}} | END_MARKS

PIECES = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """Limits of one sequence; ``pool`` is how many texts are packed together."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096
    pool: int = 2000


class WordIds:
    """Token ids of the words seen so far, found by the hash of the word."""

    def __init__(self):
        self.words = Lookup(np.zeros(0, dtype=np.uint64))
        self.ids, self.ends = np.zeros(1 << 16, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def add(self, keys: np.ndarray, found: list[list[int]]) -> None:
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found])
        if len(ends) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.ends[-1]], np.zeros(2 * int(ends[-1]), dtype="<u4")])
        if len(ends):
            self.ids[self.ends[-1]:ends[-1]] = np.fromiter(chain.from_iterable(found), dtype="<u4")
        self.words.add(keys)
        self.ends = np.concatenate([self.ends, ends])

    def spread(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, one after the other, and where each word's end."""
        first, size = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.cumsum(size)
        return self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends


class WordTokenizer:
    """Token ids of texts under a tokenizer that lower-cases and never joins characters across white space.

    Words are hashed for a whole chunk of texts at once, and only words not
    seen before are tokenised; the cache is emptied when it is full. The
    tokenizer parts a mark from the letters before it, so an end mark counts as
    a word of its own. Words of Latin letters go straight to the byte-pair
    model, as the steps before it would only spell out their bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {ord(letter): spell(letter)[0][0] for letter in LETTERS}
        self.cache = worker_state(f"words of {path}")

    def tokenize(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        found = [[token.id for token in self.model.tokenize(word.translate(self.spelled))] if LETTERS.issuperset(word) else None
                 for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(others), 256):
            part = others[first:first + 256]
            encoded = self.tokenizer.encode(" ".join(words[i] for i in part), add_special_tokens=False)
            starts = np.array([at for at, _ in encoded.offsets], dtype=np.int64)
            cuts = np.searchsorted(starts, np.cumsum([0, *(len(words[i]) + 1 for i in part)])).tolist()
            for i, a, b in zip(part, cuts, cuts[1:], strict=False):
                found[i] = encoded.ids[a:b]
        return found

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for chunk in text_chunks(texts):
            found = words(chunk)
            start, end, bounds = part_end_marks(chunk.data, found)
            keys = found.range_hash(start, end)
            known = self.cache.get("ids")
            if known is None or known.words.held > WORD_CACHE:
                known = self.cache["ids"] = WordIds()
            places = known.words.find(keys)
            missing = np.flatnonzero(places < 0)
            if len(missing):
                new, at = np.unique(keys[missing], return_index=True)
                data, at = chunk.data.tobytes(), missing[at]
                spelled = [data[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                known.add(new, self.tokenize([word.lower() if CASED.issuperset(word) else word for word in spelled]))
                places[missing] = known.words.find(keys[missing])
            ids, ends = known.spread(places)
            cuts = np.concatenate([[0], ends])[bounds].tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False))


def part_end_marks(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's bounds, with an end mark after a Latin letter as its own word."""
    last, before, lead = (data[np.maximum(found.end - back, 0)] for back in (1, 2, 3))
    letter = (before | 32 >= 97) & (before | 32 <= 122) & (before < 128)
    # Latin letters beyond ASCII are 0xC3 and a byte that is neither of the signs for times and division.
    letter |= (lead == 0xC3) & (before >= 0x80) & (before < 0xC0) & (before != 0x97) & (before != 0xB7)
    size = found.end - found.start
    marked = IS_END_MARK[last] & letter & (size > 1 + (before >= 128))
    copies = 1 + marked
    at = np.cumsum(copies) - copies
    start, end = np.repeat(found.start, copies), np.repeat(found.end, copies)
    end[at[marked]] -= 1
    start[at[marked] + 1] = found.end[marked] - 1
    return start, end, np.concatenate([at, [len(start)]])[found.bounds]


@dataclass
class Piece:
    """Part of a text's ids; the first ``prompt`` of them bear no loss."""

    key: int
    start: int
    ids: np.ndarray
    prompt: int
    doc_tokens: int

    @property
    def loss_tokens(self) -> int:
        return len(self.ids) - self.prompt


class Packer:
    """Packs pieces into sequences and collects one output row per placed piece."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id, self.rows = limits, first_id, []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.rows.append((p.key, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens,
                              p.loss_tokens, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1

    @staticmethod
    def cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
        silent = min(piece.prompt, length)
        return (Piece(piece.key, piece.start, piece.ids[:length], silent, piece.doc_tokens),
                Piece(piece.key, piece.start + length, piece.ids[length:], piece.prompt - silent, piece.doc_tokens))

    def pack(self, pieces: list[Piece]) -> list[Piece]:
        """Fill sequences; return the pieces of the last one, which the pool could not fill."""
        lim = self.limits
        whole = np.array([lim.tokens, lim.segments, lim.loss_tokens], dtype=float)
        pool = list(pieces)
        need = np.array([[len(p.ids), 1, p.loss_tokens] for p in pool], dtype=float).reshape(-1, 3)
        free = np.ones(len(pool), dtype=bool)
        room, here = whole.copy(), []
        while free.any():
            fits = free & (need <= room).all(axis=1)
            if fits.any():
                gain = np.where(fits, (need / whole) @ (room / whole), -1.0)
                best = int(gain.argmax())
                here.append(pool[best])
                room -= need[best]
                free[best] = False
            elif room[1] < 1 or room[2] < 1:
                self.finish(here)
                room, here = whole.copy(), []
                continue
            else:
                best = int(np.where(free, need[:, 0], -1).argmax())
                fit = min(int(room[0]), pool[best].prompt + int(room[2]), len(pool[best].ids))
                head, tail = self.cut(pool[best], fit)
                here.append(head)
                room -= [len(head.ids), 1, head.loss_tokens]
                pool[best], need[best] = tail, [len(tail.ids), 1, tail.loss_tokens]
            if room[0] < 1:
                self.close(here)
                room, here = whole.copy(), []
        return here

    def finish(self, pieces: list[Piece]) -> None:
        """Close what is left as sequences whose lengths are powers of two."""
        left = sum(len(p.ids) for p in pieces)
        while left:
            size, here = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                head, tail = self.cut(pieces[0], min(size, len(pieces[0].ids)))
                pieces = [tail, *pieces[1:]] if len(tail.ids) else pieces[1:]
                here.append(head)
                size -= len(head.ids)
            self.close(here)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in PIECES]
        self.rows = []
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=PIECES)


def pack_texts(docs: DataFrame, key: str, tokenizer_file: str, end_id: int, limits: Limits = Limits(),
               text: str = "text", no_loss_tokens: str | None = None) -> DataFrame:
    """One row per piece: where its ids lie in the text and in which sequence.

    Each text's ids are those of ``tokenizer_file`` followed by ``end_id``; a
    null or empty text has that id alone. ``no_loss_tokens`` names a column
    with the number of leading tokens (a prompt) that bear no loss. Repeated
    keys are packed as rows of their own, and a null key stays null. Sequence
    ids are unique, not dense: a task numbers its own from its partition
    number times 2**33.
    """
    prompt = F.coalesce(F.col(no_loss_tokens).cast("long"), F.lit(0)) if no_loss_tokens else F.lit(0).cast("long")
    read = docs.select(F.col(key).cast("long").alias("row_key"), F.col(text).alias("text"), prompt.alias("prompt"))
    end = np.array([end_id], dtype="<u4")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        left: list[Piece] = []
        for batch in batches:
            for first in range(0, batch.num_rows, limits.pool):
                part = batch.slice(first, limits.pool)
                keys, prompts = part.column(0).to_pylist(), part.column(2).to_pylist()
                pieces = left
                for row, prompt_tokens, ids in zip(keys, prompts, tokenizer.encode(part.column(1)), strict=True):
                    ids = np.concatenate([ids, end])
                    rest = Piece(row, 0, ids, min(max(prompt_tokens, 0), len(ids)), len(ids))
                    while len(rest.ids) > limits.tokens:
                        head, rest = packer.cut(rest, limits.tokens)
                        pieces.append(head)
                    pieces.append(rest)
                left = packer.pack(pieces)
                yield packer.take()
        packer.finish(left)
        yield packer.take()

    schema = "row_key long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, " \
             "sequence_id long, offset long"
    return read.mapInArrow(packed, schema).withColumnRenamed("row_key", key)
