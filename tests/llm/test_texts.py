"""Per-document operators against direct computations on made-up rows."""

import math
import os
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lunette.llm import edits, jaccard, lcp, licences, packing, personal, ppm
from lunette.llm.scan import text_chunks
from lunette.llm.tables import counted
from tests.llm.conftest import prose


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def expected_groups(rows, size, percent):
    """Component of every id, from all pairs."""
    sets = {}
    for key, text, *_ in rows:
        if key is not None:
            w = words(text)
            sets[key] = {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if g == old else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_similar_texts_match_all_pairs(docs, texts):
    found = jaccard.similar_texts(docs.select("doc_id", "text")).collect()
    assert len(found) == len(texts)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found if row["doc_id"] is not None}
    assert got == expected_groups(texts, 4, 85)


def test_similar_texts_of_no_rows(docs):
    assert jaccard.similar_texts(docs.where("false"), count_links=True).count() == 0


@pytest.mark.parametrize("block", [4096, 3])
def test_links_are_counted_like_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    base = prose(7, 80).split()
    # A chain of made-up copies: each starts two words later than the one before, so only near ones are similar.
    chain = [(100 + i, " ".join(base[2 * i:] + prose(8, 2 * i).split()), "x") for i in range(12)]
    rows = [*texts, *chain, (200, chain[0][1], "x"), (201, chain[0][1].upper(), "x")]
    sets = []
    for key, text, _ in rows:
        w = words(text)
        sets.append((key, {tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()))
    want = Counter()
    for i, (key, mine) in enumerate(sets):
        linked = sum(1 for j, (other, theirs) in enumerate(sets) if i != j and other is not None and mine
                     and 100 * len(mine & theirs) >= 85 * len(mine | theirs))
        want[key, len(mine), linked] += 1
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string, n_links string"), count_links=True)
    assert Counter((row["doc_id"], row["n_shingles"], row["n_links"]) for row in found.collect()) == want


def test_personal_data_by_format(spark):
    # All addresses and numbers here are made up for the test.
    samples = ["a.b@c.example, x@y@z.example", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 or 4111 1111 1111 1112",
               "call +1 (555) 010-9999 now", "é a@b.example", "", None, "+1 2" + " " * 500]
    rows = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    got = {row[0]: row[1] for row in rows.select("doc_id", personal.span_text(personal.exact_spans(F.col("text")))).collect()}
    # A run of digits and single spaces is one match, so the second card number spoils nothing: "or" parts them.
    assert got == {0: "email:0:13,email:17:28", 1: "ip:0:7,ip:8:15", 2: "card:0:19", 3: "phone:5:22", 4: "email:2:13",
                   5: "", 6: "", 7: ""}


def test_redaction_replaces_accepted_spans(spark):
    # The address is made up for the test.
    rows = spark.createDataFrame([(1, "write to a@b.example today"), (2, None), (3, "")], "doc_id long, text string")
    found = personal.with_spans(rows, keep_text=True)
    got = {row[0]: row[1] for row in found.select("doc_id", personal.redact(F.col("text"), F.col("spans"))).collect()}
    assert got == {1: "write to [EMAIL] today", 2: None, 3: ""}


def test_labelers_that_agree_are_trusted():
    patterns = [((1, 1, 1, 1), 50), ((2, 2, 2, 1), 50), ((2, 2, 2, 2), 50), ((1, 1, 1, 2), 50)]
    _, weights = personal.labeler_weights(patterns)
    assert weights[0][personal.YES] > 2 > abs(weights[3][personal.YES])


def test_next_byte_chances_sum_to_one():
    grams = ppm.grams(next(text_chunks(pa.array(["the cat sat on the mat", "the dog sat", "a cat and a dog"]))))[0]
    trie = ppm.Trie([counted(grams & np.uint64((1 << (8 * (k + 1))) - 1)) for k in range(ppm.ORDER + 1)])
    for context in (b"e cat", b"zzzzz", b"the c", b" a do"):
        codes = np.array([(int.from_bytes(context, "big") << 8) | b for b in range(256)], dtype=np.uint64)
        assert math.isclose((10 ** trie.score(codes)).sum(), 1, rel_tol=1e-5)


def test_likelihood_counts_and_order_of_scores(spark, docs, texts):
    training = docs.where("doc_id < 12")
    counts = ppm.count_training(training)
    known = Counter(w for key, text, _ in set(texts) if key is not None and key < 12 for w in words(text))
    known.update(w for w in words(texts[3][1]))  # its row is repeated
    total, kinds = sum(known.values()) + 13, len(known) + 1
    known[None] = 13
    probe = spark.createDataFrame([(1, texts[0][1]), (2, texts[0][1][::-1]), (3, None)], "doc_id long, text string")
    got = {row["doc_id"]: row for row in ppm.score_texts(probe, counts).collect()}
    for key, text in ((1, texts[0][1]), (2, texts[0][1][::-1]), (3, "")):
        tokens = [*words(text), None]
        base = sum(math.log10((known[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert (got[key]["n_tokens"], got[key]["train_tokens"]) == (len(tokens), total)
        assert got[key]["n_known"] == sum(known[t] > 0 for t in tokens)
        assert math.isclose(got[key]["base_score"], base, rel_tol=1e-9)
    assert got[1]["score"] > got[2]["score"]


def test_likelihood_uses_every_context(spark, docs, texts, monkeypatch):
    counts = ppm.count_training(docs.where("doc_id < 12")).cache()
    held = counts.where(F.col("kind") == ppm.GRAM).toPandas()
    keys, n = held["key"].to_numpy().astype(np.uint64), held["n"].to_numpy()
    trie = ppm.Trie([counted(keys & np.uint64((1 << (8 * (k + 1))) - 1), n) for k in range(ppm.ORDER + 1)])
    monkeypatch.setattr(ppm, "IN_MEMORY", 40)
    samples = [texts[0][1], texts[5][1][::-1], prose(77, 50), "é?", None]
    probe = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    got = {row["doc_id"]: row["score"] for row in ppm.score_texts(probe, counts).collect()}
    for key, text in enumerate(samples):
        want = trie.score(ppm.grams(next(text_chunks(pa.array([text], pa.string()))))[0]).sum()
        assert math.isclose(got[key], want, rel_tol=1e-5)


def test_fingerprints_recognise_shared_text(spark):
    a, b = prose(1, 900), prose(2, 900)
    rows = spark.createDataFrame([(a, a, 1.0, 1.0), (a, f"shifted {a}", 0.9, 1.0), (a, b, 0.0, 0.1), (None, "", 1.0, 1.0)],
                                 "a string, b string, low double, high double")
    both = lcp.add_fingerprint(lcp.add_fingerprint(rows, "a", "fa"), "b", "fb")
    assert both.where(~lcp.likeness(F.col("fa"), F.col("fb")).between(F.col("low"), F.col("high"))).count() == 0


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_edited_copies_take_the_next_text(spark, partitions):
    """Rows with repeated ids follow by text; the one without an id comes last."""
    rows = [(i, prose(i, i * 7 % 23)) for i in range(40)] + [(40, None), (41, ""), (7, "a repeated id"), (7, "a repeated id"),
                                                             (None, "no id at all")]
    ordered = sorted(((key, text or "") for key, text in rows), key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    want = []
    for at, (key, text) in enumerate(ordered):
        third = len(text) // 3
        want.append((key, text[:len(text) - third] + ordered[(at + 1) % len(ordered)][1][:third]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = edits.fingerprint_edits(docs).collect()
        assert edits.fingerprint_edits(docs.where("false")).count() == 0
        unnamed = edits.fingerprint_edits(docs.select(F.lit(None).cast("long").alias("doc_id"), "text"))
        assert unnamed.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(((row["doc_id"], row["edited_text"]) for row in got), key=str) == sorted(want, key=str)


def test_licence_notices_are_named(spark):
    lines = [prose(seed, 12) for seed in range(300)]
    rows = [(1, "\n".join([*lines[:150], "Released under the MIT License."])), (2, "\n".join(lines[150:])), (3, None), (4, ""),
            (5, "Licensed under the Apache License, Version 2.0.\nmore text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train_licences(docs)).collect()
    assert {(row["doc_id"], row["family"]) for row in found} == {(1, "MIT"), (5, "Apache")}


def test_wrapped_licence_notices_are_named(spark):
    lines = [prose(seed, 12) for seed in range(300)]
    wrapped = {family: textwrap.wrap(max(licences.NOTICES[family], key=len), 60) for family in ("MIT", "BSD", "GPL", "LGPL")}
    rows = [(i, family, "\n".join([lines[i], "", "/*", *[f" * {line}" for line in notice], " */", *lines[50 * i:50 * i + 50]]))
            for i, (family, notice) in enumerate(wrapped.items())]
    rows.append((9, "Apache", f"{prose(901, 80)} Licensed under the Apache License, Version 2.0. {prose(902, 80)}"))
    docs = spark.createDataFrame(rows, "doc_id long, wanted string, text string")
    found = licences.find_licences(docs, licences.train_licences(docs)).collect()
    assert sorted((row["doc_id"], row["family"]) for row in found) == [(key, family) for key, family, _ in rows]
    texts = {key: text.encode() for key, _, text in rows}
    assert texts[0][found[0]["start"]:found[0]["end"]].startswith(b"Permission is hereby granted")


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200)
    rows = packing.pack_texts(docs.where("doc_id is not null and doc_id != 3"), "doc_id", path, 2, limits).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for key, text, _ in texts:
        if key is None or key == 3:
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for piece in sorted(pieces[key], key=lambda p: p["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(ids[at:at + piece["length"]].tobytes())
            at += piece["length"]
        assert at == len(ids)
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == [sum(q["length"] for q in held[:i]) for i in range(len(held))]
        assert len(held) <= 8 and sum(p["loss_tokens"] for p in held) <= 200


def test_words_share_ids_with_their_plain_forms():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    samples = ["Hello, WORLD. hello; Été ÉTÉ. straße! don't Don't. x's, 'll. a.. b., İstanbul ﬁn 12. 3, ...", "é \x1c a", "", "."]
    samples += ["2×. 4÷, naïve. Ÿ. x\u00a0y. \u2028 „q“. …. a…, ñ?", None]
    want = [Tokenizer.from_file(path).encode(s or "", add_special_tokens=False).ids for s in samples]
    assert [ids.tolist() for ids in packing.WordTokenizer(path).encode(pa.array(samples))] == want


def test_likelihood_scans_texts_in_little_memory():
    batch = pa.array([prose(seed, 300) for seed in range(40)] * 100)
    tracemalloc.start()
    total = sum(len(ppm.grams(chunk)[0]) for chunk in ppm.scanned(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == sum(len(text) + 1 for text in batch.to_pylist())
    assert peak < 32 << 20
